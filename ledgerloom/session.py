"""Spark session setup and concurrent execution of independent actions."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Streaming queries keep state for every key seen, which quickly outgrows Spark's default on-heap state store.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

SETTINGS = {
    **STATE_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Most reports start with the same stages, so reuse the generated code instead of recompiling it for each.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # The application is single-user. A per-session class loader would resolve every name in generated code remotely.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every expression takes longer than query planning for the wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_ACTIONS = 16

ARROW_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def build_session(
    app_name: str = "ledgerloom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Set the master and cluster size through ``spark-submit`` or ``settings``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode (a single JVM)."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def limit_arrow_batches(spark: SparkSession, max_bytes: int) -> None:
    """Limit Arrow batches sent to Python to about ``max_bytes``, unless the session already sets a limit.

    Rows larger than the limit are not split. Spark reads the limit at execution time, so it stays set on the session.
    """
    if not spark.conf.get(ARROW_BATCH_LIMIT, None):
        spark.conf.set(ARROW_BATCH_LIMIT, max_bytes)


def create_small_dataframe(
    spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a small DataFrame via Arrow, so that reading it does not start a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order.

    This keeps the cluster busy while an action waits on a straggler task or commits its files. If an action
    fails, its exception is raised after the actions already running have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        return list(
            pool.map(
                lambda fn: fn(),
                [inheritable_thread_target(spark)(action) for action in actions],
            )
        )
