"""All-pairs Hamming search over 64-bit fingerprints, using multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Each fingerprint is split into two segments, each the key of a hash table. If two fingerprints differ in at most r
bits, then either their first segments differ in at most r // 2 bits or their second segments in at most (r - 1) // 2.
Each fingerprint therefore probes every key in a small Hamming ball around each segment, and the resulting candidates
are verified against the full Hamming distance.

A hot bucket, one with too many entries and probes, is not joined directly. The bits outside its key are split in two
in the same way, and it is searched through two sub-tables with the remaining distance budget. Each level halves the
bits in which a bucket's entries can differ, which bounds the work per fingerprint without missing any pair.
"""

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from ledgerloom.operators.skew import join_lookup
from ledgerloom.sources.storage import materialize

MAX_BUCKET_ENTRIES = 256

_SEGMENT_BITS = (32, 16, 8, 4)
_BUCKET_KEYS = ["shift", "key"]


def find_hamming_pairs(
    fingerprints: DataFrame,
    max_distance: int,
    max_bucket_size: int = MAX_BUCKET_ENTRIES,
) -> DataFrame:
    """Return ``doc_id, other_id`` for each pair of rows whose ``fingerprint`` differs in 1 to ``max_distance`` bits.

    ``fingerprints`` should be deduplicated by fingerprint and ideally materialized. A pair may appear more than once
    and in either order. Raises ValueError unless ``max_distance`` is 0 to 7; beyond that the Hamming balls are too large.
    """
    if not 0 <= max_distance <= 7:
        raise ValueError(f"The distance must be from 0 to 7 bits, not {max_distance}.")
    visits = fingerprints.selectExpr(
        "doc_id", "fingerprint", "0L AS flips", "0 AS shift"
    )
    pair_dfs = []
    for bits in _SEGMENT_BITS:
        visits = _expand_hamming_balls(visits, bits, max_distance)
        if bits == _SEGMENT_BITS[-1]:
            break
        bucket_stats = visits.groupBy(_BUCKET_KEYS).agg(
            count("*").alias("n"), expr("bool_or(flips = 0) AS has_entry")
        )
        hot_buckets = materialize(
            bucket_stats.where(col("n") > max_bucket_size), "crowded-buckets"
        )
        if hot_buckets.isEmpty():
            break
        pair_dfs.append(
            _verified(
                join_lookup(
                    visits, hot_buckets.select(_BUCKET_KEYS), _BUCKET_KEYS, "anti"
                ),
                max_distance,
            )
        )
        visits = materialize(
            join_lookup(
                visits,
                hot_buckets.where("has_entry").select(_BUCKET_KEYS),
                _BUCKET_KEYS,
                "semi",
            ),
            "crowds",
        )
    return reduce(DataFrame.union, pair_dfs, _verified(visits, max_distance))


def _expand_hamming_balls(visits: DataFrame, bits: int, max_distance: int) -> DataFrame:
    """Extend the key with each half of the ``2 * bits`` bits at ``shift``, emitting all variants within the distance budget.

    ``flips`` is the XOR mask between a key and its fingerprint: rows with ``flips = 0`` are table entries and the rest
    are probes. An entry only probes keys below its own, so two entries from the same bucket are not matched twice.
    """
    ball_sql = ", ".join(
        f"({half}, {sum(1 << bit for bit in flipped_bits)}L, {2 * weight + half})"
        for half in (0, 1)
        for weight in range((max_distance - half) // 2 + 1)
        for flipped_bits in combinations(range(bits), weight)
    )
    return (
        visits.selectExpr("*", f"inline(array({ball_sql})) AS (half, pattern, needed)")
        .withColumn("flipped", expr(f"shiftleft(pattern, shift + half * {bits})"))
        .where(f"bit_count(flips) + needed <= {max_distance}")
        .where("flips != 0 OR (fingerprint ^ flipped) <= fingerprint")
        .selectExpr(
            "doc_id",
            "fingerprint",
            "flips | flipped AS flips",
            f"shift + (1 - half) * {bits} AS shift",
        )
        .withColumn(
            "key", expr(f"(fingerprint ^ flips) & ~shiftleft({2**bits - 1}L, shift)")
        )
    )


def _verified(visits: DataFrame, max_distance: int) -> DataFrame:
    entries = visits.where("flips = 0").selectExpr(
        *_BUCKET_KEYS, "doc_id AS other_id", "fingerprint AS other"
    )
    is_match = f"bit_count(fingerprint ^ other) <= {max_distance} AND (flips != 0 OR other < fingerprint)"
    return (
        visits.join(entries, _BUCKET_KEYS).where(is_match).select("doc_id", "other_id")
    )
