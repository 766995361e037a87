"""Deterministic partitioning of training data."""

import math

from pyspark.sql import DataFrame

_FEW_TASKS = 8
_MAX_ROWS_PER_TASK = 250_000


def repartition_deterministically(
    df: DataFrame, key_col: str, n_rows: int, min_rows_per_task: int = 1_000
) -> DataFrame:
    """Repartition and sort ``n_rows`` rows by the unique ``key_col``, so the layout depends only on the data.

    MLlib's random sampling depends on partitioning and row order. Fixing both makes task retries deterministic,
    and the same data and seed produce the same model on any cluster.
    """
    n_partitions = max(
        min(_FEW_TASKS, math.ceil(n_rows / min_rows_per_task)),
        math.ceil(n_rows / _MAX_ROWS_PER_TASK),
    )
    return df.repartition(n_partitions, key_col).sortWithinPartitions(key_col)
