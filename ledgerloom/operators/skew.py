"""Skew-resistant joins and window operations for data with hot keys."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    col,
    count,
    desc,
    expr,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from ledgerloom.sources.storage import materialize

# Keys with more rows than this are split across multiple tasks.
HOT_KEY_ROWS = 50_000
BROADCAST_BYTES = 64 * 2**20
# At most half of BROADCAST_BYTES when broadcast. The false positive rate is about 5% at five million keys.
BLOOM_WORDS = 2**19

_SALTED_KEYS = 10_000
_STREAM_SALTS = 16
_SLICES_PER_PARTITION = 4


def estimate_broadcast_bytes(lookup: DataFrame) -> int:
    """Estimate a flat table's broadcast size. Per row: string bytes, 16 bytes per column and 32 for the hash table."""
    string_sizes = [
        f"coalesce(octet_length({name}), 0)"
        for name, dtype in lookup.dtypes
        if dtype == "string"
    ]
    row_bytes = " + ".join([str(32 + 16 * len(lookup.columns)), *string_sizes])
    return lookup.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0]


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    *,
    broadcast_bytes: int = BROADCAST_BYTES,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Join distinct ``rows`` to a flat ``lookup`` with one row per key, avoiding skew from hot keys.

    The lookup is scanned first to estimate its size, so prefer a materialized table. Up to ``broadcast_bytes``
    it is broadcast and ``rows`` is not shuffled. Otherwise, the hottest keys are salted and only their
    lookup rows are replicated. ``how`` is ``left``, ``inner``, ``semi`` or ``anti``.

    If ``rows`` is a streaming DataFrame, hot keys are not known in advance, so all keys are salted.
    """
    if estimate_broadcast_bytes(lookup) <= broadcast_bytes:
        return rows.join(broadcast(lookup), list(join_keys), how)

    salt_counts = (
        None
        if rows.isStreaming
        else _hot_key_salt_counts(rows, join_keys, hot_key_rows)
    )

    def with_salt_count(df: DataFrame) -> DataFrame:
        if salt_counts is None:
            return df.withColumn("_salts", lit(_STREAM_SALTS))
        hashed_df = df.withColumn("_key_hash", xxhash64(*join_keys))
        return hashed_df.join(broadcast(salt_counts), "_key_hash", "left").fillna(
            {"_salts": 1}
        )

    row_salt = pmod(xxhash64(*rows.columns), "_salts").alias("_salt")
    exploded_salts = expr("explode(sequence(0L, _salts - 1))").alias("_salt")
    return (
        with_salt_count(rows)
        .select(*rows.columns, row_salt)
        .join(
            with_salt_count(lookup).select(*lookup.columns, exploded_salts),
            [*join_keys, "_salt"],
            how,
        )
        .drop("_salt")
    )


def bloom_semi_join(
    rows: DataFrame, keys: DataFrame, num_words: int = BLOOM_WORDS
) -> DataFrame:
    """Return the rows that match ``keys``, plus some false positives, without shuffling ``rows``.

    Uses a Bloom filter of at most ``num_words`` 64-bit words, where each key sets three bits in one word. The filter
    is always broadcast: more keys only raise the false positive rate. Use it to prefilter wide rows at the scan,
    then apply an exact join once they are narrow.
    """
    return _join_bloom_filter(rows, keys, num_words, "semi")


def bloom_anti_join(
    rows: DataFrame, keys: DataFrame, num_words: int = BLOOM_WORDS
) -> DataFrame:
    """Return the exact complement of :func:`bloom_semi_join`."""
    return _join_bloom_filter(rows, keys, num_words, "anti")


def fill_gaps(
    rows: DataFrame,
    key: str,
    order_by: Sequence[str],
    columns: Sequence[str],
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Forward-fill nulls in ``columns`` within each key, then backward-fill any leading nulls.

    Hot keys are filled per slice. A slice's leading nulls use one fallback value per column, taken
    from a summary of the first and last non-null values of every slice.
    """
    order_sql = ", ".join(order_by)

    def forward_fill(
        df: DataFrame, partition_by: str, fallbacks: dict[str, str]
    ) -> DataFrame:
        exprs = {
            c: f"coalesce({_last_non_null_sql(c, partition_by, order_sql)}, {fallbacks[c]})"
            for c in columns
        }
        return df.selectExpr(*(f"{exprs.get(c, c)} AS {c}" for c in rows.columns))

    cold_df, hot_df = _split_hot_keys(rows, key, order_by, hot_key_rows)
    result = forward_fill(
        cold_df, key, {c: _first_non_null_sql(c, key, order_sql) for c in columns}
    )
    if hot_df is None:
        return result

    boundary_aggs, fallback_exprs = [], []
    for c in columns:
        sort_key = f"if({c} IS NULL, NULL, struct({order_sql}))"
        boundary_aggs += [
            f"min_by({c}, {sort_key}) AS _opening_{c}",
            f"max_by({c}, {sort_key}) AS _closing_{c}",
        ]
        previous_value = _last_non_null_sql(
            f"_closing_{c}", key, "_slice", until="1 PRECEDING"
        )
        first_value = _first_non_null_sql(f"_opening_{c}", key, "_slice")
        fallback_exprs.append(
            f"coalesce({previous_value}, {first_value}) AS _borrowed_{c}"
        )
    summary = (
        hot_df.groupBy(key, "_slice")
        .agg(*map(expr, boundary_aggs))
        .selectExpr(key, "_slice", *fallback_exprs)
    )
    slices = _with_summary(hot_df, summary, key)
    return result.union(
        forward_fill(slices, f"{key}, _slice", {c: f"_borrowed_{c}" for c in columns})
    )


def with_row_number(
    rows: DataFrame,
    key: str,
    order_by: Sequence[str],
    output_column: str,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Add a 1-based row number within each key. Hot keys are numbered per slice using cumulative offsets."""

    def row_number_sql(partition_by: str) -> str:
        return f"bigint(row_number() OVER (PARTITION BY {partition_by} ORDER BY {', '.join(order_by)}))"

    cold_df, hot_df = _split_hot_keys(rows, key, order_by, hot_key_rows)
    result = cold_df.selectExpr(
        *rows.columns, f"{row_number_sql(key)} AS {output_column}"
    )
    if hot_df is None:
        return result

    offsets = (
        hot_df.groupBy(key, "_slice")
        .agg(count("*").alias("_size"))
        .selectExpr(
            key,
            "_slice",
            f"sum(_size) OVER (PARTITION BY {key} ORDER BY _slice) - _size AS _offset",
        )
    )
    slices = _with_summary(hot_df, offsets, key)
    return result.union(
        slices.selectExpr(
            *rows.columns, f"_offset + {row_number_sql(f'{key}, _slice')}"
        )
    )


def _join_bloom_filter(
    rows: DataFrame, keys: DataFrame, num_words: int, how: str
) -> DataFrame:
    key_hash = f"xxhash64({', '.join(keys.columns)})"
    word_idx = expr(f"pmod(shiftright({key_hash}, 18), {num_words})")
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom = keys.groupBy(word_idx.alias("_word")).agg(bit_or(mask).alias("_bits"))
    return rows.join(
        broadcast(bloom),
        (word_idx == col("_word")) & (mask.bitwiseAND(col("_bits")) == mask),
        how,
    )


def _hot_key_salt_counts(
    rows: DataFrame, join_keys: Sequence[str], hot_key_rows: int
) -> DataFrame:
    """Return the salt count for each hot key. Keys are hashed and capped in number, so the table stays under 1 MB."""
    salt_count = least(ceil(col("count") / hot_key_rows), lit(_slice_count(rows)))
    hot_keys = (
        rows.groupBy(xxhash64(*join_keys).alias("_key_hash"))
        .count()
        .where(col("count") > hot_key_rows)
        .orderBy(desc("count"), "_key_hash")
        .limit(_SALTED_KEYS)
    )
    return materialize(
        hot_keys.select("_key_hash", salt_count.alias("_salts")), "heavy-keys"
    )


def _split_hot_keys(
    rows: DataFrame, key: str, order_by: Sequence[str], hot_key_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the cold-key rows and the hot-key rows (or None), the latter range-partitioned with a ``_slice`` ID.

    Capping the hot keys at the slice count is sufficient: any less frequent key has fewer rows than an even
    share of the table. Range bounds are sampled and could differ on a retry, so the slices are materialized.
    Spark collects on the order of a hundred sort keys per range, so only as many ranges as needed are created.
    """
    key_counts = (
        rows.where(isnotnull(key))
        .groupBy(key)
        .count()
        .where(col("count") > hot_key_rows)
    )
    hot_keys = dict(key_counts.orderBy(desc("count")).take(_slice_count(rows)))
    if not hot_keys:
        return rows, None
    is_hot = col(key).isin(list(hot_keys))
    num_ranges = min(
        _slice_count(rows),
        math.ceil(_SLICES_PER_PARTITION * sum(hot_keys.values()) / hot_key_rows),
    )
    # Sampling range bounds takes up to two extra scans, so materialize first to avoid recomputation.
    ranges = materialize(rows.where(is_hot), "hot-rows").repartitionByRange(
        num_ranges, key, *order_by
    )
    slices = materialize(
        ranges.withColumn("_slice", spark_partition_id()), "hot-slices"
    )
    return rows.where(~is_hot | isnull(key)), slices


def _with_summary(hot_df: DataFrame, summary: DataFrame, key: str) -> DataFrame:
    """Join the per-slice summary to the hot-key rows.

    The partition count is fixed because repeated rows compress so well that Spark would coalesce their slices.
    """
    return hot_df.repartition(_slice_count(hot_df), key, "_slice").join(
        summary, [key, "_slice"]
    )


def _last_non_null_sql(
    column: str, partition_by: str, order_by: str, until: str = "CURRENT ROW"
) -> str:
    return (
        f"last({column}, true) OVER ({_window_spec_sql(partition_by, order_by, until)})"
    )


def _first_non_null_sql(column: str, partition_by: str, order_by: str) -> str:
    return f"first({column}, true) OVER ({_window_spec_sql(partition_by, order_by, 'UNBOUNDED FOLLOWING')})"


def _window_spec_sql(partition_by: str, order_by: str, until: str) -> str:
    return f"PARTITION BY {partition_by} ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND {until}"


def _slice_count(rows: DataFrame) -> int:
    """Return the slice count: several per shuffle partition, because slices are hash-partitioned and can collide."""
    return _SLICES_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
