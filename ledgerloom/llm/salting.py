"""Broadcast-free aggregations and joins on potentially skewed keys. Rows are salted by ``doc_id``."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from ledgerloom.llm.frames import get_shuffle_partitions


def with_salted_aggregates(
    df: DataFrame,
    key: str,
    condition: str,
    **aggregates: tuple[Callable[[Column], Column], str]
) -> DataFrame:
    """Add per-key min, max or sum columns, keeping only the keys whose aggregates satisfy ``condition``.

    Each key is spread over as many salts as there are shuffle partitions, so only its partial aggregates are
    combined in a single task.
    """
    df = _with_salt(df)
    partial_aggs = df.groupBy(key, "salt").agg(
        *(
            agg_fn(F.expr(expr)).alias(name)
            for name, (agg_fn, expr) in aggregates.items()
        )
    )
    final_aggs = {
        name: agg_fn(col(name)).over(Window.partitionBy(key))
        for name, (agg_fn, _) in aggregates.items()
    }
    return df.join(
        partial_aggs.withColumns(final_aggs).where(condition), [key, "salt"]
    ).drop("salt")


def join_salted(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join on a key that may be skewed in ``df``, replicating each lookup row only for the salts its key uses."""
    df = _with_salt(df)
    return df.join(
        df.select(key, "salt").distinct().join(lookup, key), [key, "salt"], how
    ).drop("salt")


def find_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``doc_id`` is above the minimum for their key, with that minimum as ``pivot``."""
    duplicate_groups = with_salted_aggregates(
        df, key, "pivot < last", pivot=(F.min, "doc_id"), last=(F.max, "doc_id")
    )
    return duplicate_groups.where("doc_id != pivot").drop("last")


def _with_salt(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "salt", pmod(F.hash("doc_id"), lit(get_shuffle_partitions(df)))
    )
