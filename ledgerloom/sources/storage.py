"""Locations on any Hadoop-compatible file system, and the shared scratch space."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from ledgerloom.session import is_local

_MATERIALIZED_FOLDERS: ContextVar[list["OwnFolder"]] = ContextVar("working_copies")
# Parquet looks at the size of a page only every hundred rows, and a reader takes up to a whole row group at once.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": 2**24,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 8,
}


def join_path(location: str, *names: str) -> str:
    """A location below another one."""
    return "/".join([str(location).rstrip("/"), *names])


def exists(spark: SparkSession, location: str) -> bool:
    """Whether a file or folder is there."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.exists(path)


def is_folder(spark: SparkSession, location: str) -> bool:
    """Whether an existing location is a folder rather than a file."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.getFileStatus(path).isDirectory()


def is_empty_file(spark: SparkSession, location: str) -> bool:
    """Whether an existing location is a file of zero bytes."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return (
        not is_folder(spark, location) and not file_system.getFileStatus(path).getLen()
    )


def writer_with_success_marker(rows: DataFrame) -> DataFrameWriter:
    """A writer that leaves the mark :func:`is_committed` looks for, even where the cluster turns it off."""
    return rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)


class OwnFolder:
    """Parquet written to a location where nothing was. Only by making a folder does one get the means to remove it."""

    def __init__(self, rows: DataFrame, location: str, *, large_rows: bool = False):
        writer_with_success_marker(rows).options(
            **(_LARGE_ROW_PARQUET_OPTIONS if large_rows else {})
        ).mode("errorifexists").parquet(location)
        self._file_system, self._path = _get_filesystem_and_path(
            rows.sparkSession, location
        )

    def remove(self) -> None:
        """Delete the folder again."""
        self._file_system.delete(self._path, True)


def is_committed(spark: SparkSession, location: str) -> bool:
    """Whether a Spark write to this folder ran to its end."""
    return exists(spark, join_path(location, "_SUCCESS"))


def list_names(spark: SparkSession, location: str) -> list[str]:
    """The sorted names in a folder; none if the folder is absent."""
    file_system, path = _get_filesystem_and_path(spark, location)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def absolute_uri(spark: SparkSession, location: str) -> str:
    """The location as Spark spells it in the paths of the files it reads."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return (
        spark._jvm.org.apache.hadoop.fs.Path(file_system.makeQualified(path).toString())
        .toUri()
        .toString()
    )


def write_metadata_file(spark: SparkSession, location: str, text: str) -> None:
    """Write a few bytes of bookkeeping without starting a Spark job."""
    write_bytes(spark, location, text.encode())


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write one small file without starting a Spark job."""
    file_system, path = _get_filesystem_and_path(spark, location)
    stream = file_system.create(path, True)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def read_metadata_file(spark: SparkSession, location: str) -> str:
    """What :func:`write_note` wrote, or the empty string."""
    file_system, path = _get_filesystem_and_path(spark, location)
    if not file_system.exists(path):
        return ""
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Make a new folder under ``spark.checkpoint.dir``. It is removed when the application ends."""
    location = join_path(
        _get_checkpoint_dir(spark), f"ledgerloom-{purpose}-{uuid.uuid4().hex}"
    )
    file_system, path = _get_filesystem_and_path(spark, location)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return location


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Make a new folder in ``parent`` that Spark's readers pass over, give its name, and remove it afterwards."""
    name = f"_staging-{uuid.uuid4().hex}"
    file_system, path = _get_filesystem_and_path(spark, join_path(parent, name))
    file_system.mkdirs(path)
    try:
        yield name
    finally:
        file_system.delete(path, True)


def materialize(
    rows: DataFrame, purpose: str, *, large_rows: bool = False
) -> DataFrame:
    """Compute ``rows`` once, for several readers.

    The copy is Parquet in shared storage, so it outlives any executor, readers prune its columns, and
    the planner knows its true size. ``large_rows`` keeps memory low for rows of about a megabyte.
    """
    spark = rows.sparkSession
    location = join_path(create_scratch_folder(spark, purpose), "rows")
    _MATERIALIZED_FOLDERS.get([]).append(
        OwnFolder(rows, location, large_rows=large_rows)
    )
    return spark.read.schema(rows.schema).parquet(location)


def keeps_only_its_result(
    operator: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Decorate an operator of many steps: its result is materialized, and the copies made on the way are removed."""

    @wraps(operator)
    def run(*arguments: object, **options: object) -> DataFrame:
        copies: list[OwnFolder] = []
        outer = _MATERIALIZED_FOLDERS.set(copies)
        try:
            rows = operator(*arguments, **options)
        finally:
            _MATERIALIZED_FOLDERS.reset(outer)
        result = materialize(rows, operator.__name__)
        for copy in copies:
            copy.remove()
        return result

    return run


def _get_checkpoint_dir(spark: SparkSession) -> str:
    context = spark.sparkContext
    if (
        configured := spark.conf.get("spark.checkpoint.dir", None)
        or context.getCheckpointDir()
    ):
        return configured
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerloom-"))
    return context.getCheckpointDir()


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
