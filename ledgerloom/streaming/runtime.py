"""Sources and sinks of the streaming jobs."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, ceil
from pyspark.sql.streaming import DataStreamWriter

from ledgerloom.session import STATE_SETTINGS, is_local
from ledgerloom.sources.sinks import Output
from ledgerloom.sources.storage import (
    join_path,
    is_committed,
    is_folder,
    writer_with_success_marker,
    read_metadata_file,
    write_metadata_file,
)
from ledgerloom.sources.tables import SCHEMAS, files_digest, read_table, table_location

# Maximum input per micro-batch regardless of backlog. This also limits the work lost when a job is interrupted.
BATCH_BYTES = 16 * 2**30
_MIN_BATCHES = 3


def read_table_stream(
    input_dir: str, table: str, output: Output, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream an input table in micro-batches of ``batch_bytes``, or in three smaller ones if it cannot fill three.

    A directory is read in place, and new files are picked up by later runs. A single-file table would be
    read in one batch, so its rows are first staged in the output's ``inbox``.
    """
    spark = output.spark
    location = table_location(input_dir, table)
    if not is_folder(spark, location):
        location = _stage_new_rows(input_dir, table, output)
    files = spark.read.load(location, "binaryFile", recursiveFileLookup=True)
    target_bytes = (
        files.select(ceil(F.sum("length") / _MIN_BATCHES + avg("length"))).first()[0]
        or 1
    )
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxBytesPerTrigger", min(target_bytes, batch_bytes)
    )
    return reader.option(
        "recursiveFileLookup", location != table_location(input_dir, table)
    ).parquet(location)


def build_update_writer(
    updates: DataFrame,
    output: Output,
    name: str,
    write_batch: Callable[[DataFrame], None],
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch's updated rows to ``write_batch``, which must be idempotent."""
    return (
        _build_checkpointed_writer(updates, output, name)
        .outputMode("update")
        .foreachBatch(lambda batch, _: write_batch(batch))
    )


def build_append_writer(df: DataFrame, output: Output, name: str) -> DataStreamWriter:
    """Build a writer that appends to the Parquet output ``name``. The sink's log ensures exactly-once writes."""
    return (
        _build_checkpointed_writer(df, output, name)
        .format("parquet")
        .option("path", output.path(name))
    )


def run_until_caught_up(spark: SparkSession, *writers: DataStreamWriter) -> None:
    """Run the queries concurrently until all available input is processed. All queries are stopped on failure."""
    queries = []
    try:
        with _stream_defaults(spark):
            queries.extend(
                writer.trigger(availableNow=True).start() for writer in writers
            )
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def _stage_new_rows(input_dir: str, table: str, output: Output) -> str:
    """If the table's file has changed, stage its new rows in a new directory of small files. Return the inbox path."""
    spark = output.spark
    staging_dir = output.path("inbox", table)
    digest = files_digest(spark, input_dir, table)
    digest_path = join_path(staging_dir, "_delivered")
    if read_metadata_file(spark, digest_path) == digest:
        return staging_dir
    staged_paths = list(
        takewhile(
            partial(is_committed, spark),
            (join_path(staging_dir, str(index)) for index in count()),
        )
    )
    df = read_table(spark, input_dir, table)
    if staged_paths:
        staged_df = spark.read.schema(SCHEMAS[table]).parquet(*staged_paths)
        if not staged_df.exceptAll(df).isEmpty():
            raise ValueError(
                f"Rows of {table} that were streamed have changed or gone. Use a new output folder."
            )
        df = df.exceptAll(staged_df)
    rows_per_file = math.ceil(
        df.count() / (_MIN_BATCHES * spark.sparkContext.defaultParallelism)
    )
    writer = (
        writer_with_success_marker(df)
        .mode("overwrite")
        .option("maxRecordsPerFile", rows_per_file)
    )
    writer.parquet(join_path(staging_dir, str(len(staged_paths))))
    write_metadata_file(spark, digest_path, digest)
    return staging_dir


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily default to RocksDB state and, in local mode, one state store per core, unless already configured.

    State partitions are never coalesced, so Spark's default would commit 200 stores in every batch.
    """
    local_defaults = (
        {"spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism}
        if is_local(spark)
        else {}
    )
    missing_settings = {
        name: value
        for name, value in (STATE_SETTINGS | local_defaults).items()
        if not spark.conf.get(name, None)
    }
    for name, value in missing_settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in missing_settings:
            spark.conf.unset(name)


def _build_checkpointed_writer(
    df: DataFrame, output: Output, name: str
) -> DataStreamWriter:
    return df.writeStream.option(
        "checkpointLocation", output.path("_checkpoints", name)
    )
