"""Reader for published scores, stored as JSON Lines or as a single JSON array per file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    lit,
    split,
    transform,
    when,
)

from ledgerloom.figures import RATIOS
from ledgerloom.functions.json_text import json_object
from ledgerloom.functions.reshape import with_optimizer_barrier
from ledgerloom.operators.skew import join_lookup
from ledgerloom.session import create_small_dataframe
from ledgerloom.sources.storage import exists, is_empty_file, materialize
from ledgerloom.sources.text_files import SplitConfig, TextFiles

_METRICS_SCHEMA = ", ".join(f"{ratio} double" for ratio in RATIOS)
_RECORD_SCHEMA = f"symbol string, name string, health_score double, risk_level string, metrics struct<{_METRICS_SCHEMA}>"


def read_score_json(
    spark: SparkSession, location: str, splitting: SplitConfig = SplitConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return the scores in a file or folder, with metrics flattened into columns, and the unreadable files.

    Extra keys are ignored. A file with any malformed JSON or a record without a symbol is rejected entirely. A
    zero-byte file is reported only if it is ``location`` itself: within a folder, that is how Spark writes empty output.
    """
    if not exists(spark, location) or is_empty_file(spark, location):
        errors = [(str(location), "empty" if exists(spark, location) else "missing")]
        return _flatten_metrics(
            create_small_dataframe(spark, _RECORD_SCHEMA, [])
        ), create_small_dataframe(spark, "file_path string, reason string", errors)

    parts = TextFiles(spark, location, splitting, recursiveFileLookup=True).json_parts()
    array_records = json_object(
        concat(lit('{"all":'), "text", lit("}")), f"all array<struct<{_RECORD_SCHEMA}>>"
    )["all"]
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(r"\S"))
    parsed_records = when(col("is_array"), array_records).otherwise(
        transform(lines, lambda line: json_object(line, _RECORD_SCHEMA))
    )
    record_or_null = explode(coalesce(parsed_records, array(lit(None)))).alias("record")
    records = parts.withColumn("text", with_optimizer_barrier(col("content"))).select(
        "file_path", record_or_null
    )
    records = materialize(records.select("file_path", "record.*"), "score-records")
    invalid_files = materialize(
        records.where("symbol IS NULL").select("file_path").distinct(), "broken-files"
    )
    return _flatten_metrics(
        join_lookup(records, invalid_files, ["file_path"], "anti")
    ), invalid_files.withColumn("reason", lit("broken"))


def _flatten_metrics(records: DataFrame) -> DataFrame:
    return records.select("symbol", "name", "health_score", "risk_level", "metrics.*")
