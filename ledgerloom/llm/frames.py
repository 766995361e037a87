"""DataFrame helpers shared by the corpus operators. None of them runs Python on executors."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    transform,
    xxhash64,
)

from ledgerloom.operators.skew import (
    estimate_broadcast_bytes,
    bloom_anti_join,
    bloom_semi_join,
)

# A word is a run of any characters except ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

BROADCAST_BYTES = 32 * 2**20


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once per row no matter how often or where it is referenced.

    A column from an earlier projection has no such guarantee: the optimizer may inline its expression into a
    filter, or into a lambda that re-evaluates it for every array element.
    """
    return transform(array(value), lambda x: body(x))[0]


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a top-level column, overwriting any existing column of the same name."""
    temp_col = unique_column_name(rows, "record")
    rows = rows.withColumn(temp_col, struct_col)
    return rows.withColumns(
        {field: col(temp_col)[field] for field in rows.schema[temp_col].dataType.names}
    ).drop(temp_col)


def join_few(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a materialized lookup that matches only some of them. Supports ``left``, ``inner`` and ``semi``.

    If the lookup is too large to broadcast, a Bloom filter of its keys is broadcast instead, and only rows that pass
    the filter are shuffled. The join key must have the same type on both sides.
    """
    if estimate_broadcast_bytes(lookup) <= BROADCAST_BYTES:
        return rows.join(broadcast(lookup), key, how)
    joined = bloom_semi_join(rows, lookup.select(key)).join(lookup, key, how)
    if how != "left":
        return joined
    return joined.unionByName(
        bloom_anti_join(rows, lookup.select(key)), allowMissingColumns=True
    )


def bounded_sample(rows: DataFrame, key: str, size: int, n_rows: int) -> DataFrame:
    """Sample at most ``size`` distinct rows out of ``n_rows``, based on the hash of ``key``.

    A pre-filter keeps about ``2 * size`` rows, so the input to the final sort and limit does not grow with the table.
    """
    hash_fraction = shiftrightunsigned(xxhash64(key), 11) / float(2**53)
    return (
        rows.where(hash_fraction * n_rows < 2 * size)
        .distinct()
        .orderBy(hash_fraction)
        .limit(size)
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
