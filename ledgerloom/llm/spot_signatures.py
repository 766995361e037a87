"""SpotSigs fingerprints (Theobald, Siddharth and Paepcke, 2008).

Stop words are frequent in prose and rare in boilerplate such as menus and ads, so they make good anchors. A
signature is an anchor plus a short chain of the content words that follow it, and a fingerprint is the set of a
text's signatures. The Jaccard similarity of two sets is bounded by the ratio of their sizes, so sets are
partitioned by size and only compared within the same or adjacent partitions.
"""

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log,
    monotonically_increasing_id,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from ledgerloom.llm.batches import map_text_batches, sizes_to_offsets
from ledgerloom.llm.frames import join_few, let
from ledgerloom.llm.linking import threshold_to_fraction, similarity_classes
from ledgerloom.llm.stop_words import STOP_WORDS
from ledgerloom.llm.words import (
    Words,
    hash_strings,
    hash_windows,
    splitmix64_finalize,
    sorted_sets,
)
from ledgerloom.sources.storage import materialize

_PUNCTUATION = string.punctuation + "¡«»¿–—‘’“”„…"


@dataclass(frozen=True)
class SpotSigs:
    """Configurable SpotSigs signature extractor.

    A chain has ``chain_length`` content words: the first after its anchor, then every ``spot_distance``-th.

    Fallback anchors keep texts without stop words distinguishable. A text's first word is always an anchor. More
    than ``longest_gap`` words past the last anchor, one word in ``stand_in_rate`` is sampled as an anchor by hash.
    """

    anchors: frozenset[str] = STOP_WORDS
    chain_length: int = 3
    spot_distance: int = 1
    longest_gap: int = 12
    stand_in_rate: int = 3

    def fingerprint(self, text: Column | str) -> Column:
        """Return the sorted, distinct 64-bit signatures of the full text."""
        return map_text_batches(
            text, self.signatures, "array<long>", shares_worker=True
        )

    def signatures(self, texts: pa.Array) -> pa.ListArray:
        """Extract signatures, ignoring case and punctuation around words. Chains are truncated at the end of a text."""
        words = Words.of(texts)
        trimmed = pc.utf8_trim(pc.utf8_lower(words.distinct), _PUNCTUATION)
        normalized = pc.if_else(pc.equal(trimmed, ""), words.distinct, trimmed)
        hashes = hash_strings(normalized)[words.codes]
        anchors = pa.array(sorted(self.anchors), pa.string())
        is_stop_word = pc.is_in(normalized, anchors).to_numpy(zero_copy_only=False)[
            words.codes
        ]

        offsets = sizes_to_offsets(words.counts())
        positions = np.arange(len(hashes))
        is_anchor = is_stop_word | (positions == offsets[words.owners])
        gaps = positions - np.maximum.accumulate(positions * is_anchor)
        anchor_positions = np.flatnonzero(
            is_anchor | (gaps > self.longest_gap) & (hashes % self.stand_in_rate == 0)
        )

        content_offsets = sizes_to_offsets(~is_stop_word)
        starts = content_offsets[anchor_positions + 1]
        ends = content_offsets[offsets[words.owners[anchor_positions] + 1]]
        chains = hash_windows(
            hashes[~is_stop_word], starts, ends, self.chain_length, self.spot_distance
        )
        return sorted_sets(
            splitmix64_finalize(chains + hashes[anchor_positions]),
            words.owners[anchor_positions],
            len(texts),
        )


def with_fingerprint(
    docs: DataFrame,
    text_col: str = "text",
    name: str = "fingerprint",
    extractor: SpotSigs = SpotSigs(),
) -> DataFrame:
    """Add or replace the column ``name`` with the fingerprint of the full text.

    The fingerprint depends only on the text, so identical texts and duplicate rows get the same one. It has no size
    limit, and is empty if and only if the text is null, empty or blank. Empty input gives empty output. Other columns
    pass through unchanged.
    """
    return docs.withColumn(name, extractor.fingerprint(text_col))


def length_partition(size: Column, threshold: float) -> Column:
    """Map a set size to a log-scale partition, so sets that can reach ``threshold`` are at most one partition apart."""
    return floor(log(greatest(size, lit(1))) / (1e-6 - math.log(threshold)))


def jaccard_similarity(
    left: Column | str, right: Column | str, min_similarity: float = 0.05
) -> Column:
    """Return the Jaccard similarity of two fingerprints, or 0 if it is below ``min_similarity``.

    The intersection is skipped when the length partitions or sizes already rule out a match. Two empty fingerprints
    have similarity 1, and a null fingerprint always gives 0.
    """
    threshold = float(threshold_to_fraction(min_similarity))
    min_size = least(F.size(left), F.size(right))
    max_size = greatest(F.size(left), F.size(right))
    within_one_partition = (
        length_partition(max_size, threshold) - length_partition(min_size, threshold)
        <= 1
    )

    def jaccard(intersection_size: Column) -> Column:
        similarity = intersection_size / (min_size + max_size - intersection_size)
        return when(similarity >= threshold, similarity).otherwise(0.0)

    return (
        when(isnull(left) | isnull(right), 0.0)
        .when(max_size == 0, 1.0)
        .when(
            within_one_partition & (min_size / max_size >= threshold),
            let(F.size(array_intersect(left, right)), jaccard),
        )
        .otherwise(0.0)
    )


def cluster_by_fingerprint(
    docs: DataFrame, threshold: float = 0.8, extractor: SpotSigs = SpotSigs()
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_signatures`` and ``component_id`` for each input row.

    Candidates come from prefix filtering: fingerprints with a Jaccard similarity of at least ``threshold`` share one
    of their rarest signatures and are at most one length partition apart. The inverted index therefore stores only
    those signatures, under the set's partition and the next, without missing any match.

    ``component_id`` is the smallest id in the connected component. Texts are never truncated. Rows with a null id or
    no words match nothing, and rows sharing an id form one document. Empty input gives empty output. Other columns
    are ignored.
    """
    threshold_fraction = threshold_to_fraction(threshold)
    fingerprints = docs.select(
        col("doc_id").cast("long"), extractor.fingerprint("text").alias("elements")
    )
    fingerprints = materialize(
        fingerprints.withColumn("set_no", monotonically_increasing_id()), "fingerprints"
    )
    size = col("size")
    shared = coalesce("shared", array())
    # Signatures unique to one set are the rarest. They count towards the prefix length but need no posting.
    prefix_length = (
        F.size(shared)
        - ceil(size * threshold_fraction.numerator / threshold_fraction.denominator)
        + 1
    )
    prefix = F.slice(shared, 1, greatest(prefix_length, lit(0)).cast("int"))

    def build_postings(partition: Column) -> Column:
        return transform(prefix, lambda signature: xxhash64(partition, signature))

    buckets = let(
        length_partition(size, threshold),
        lambda partition: concat(
            build_postings(partition), build_postings(partition + 1)
        ),
    )
    digest = unhex(sha2(col("elements").cast("string"), 256))
    sketches = (
        fingerprints.select(
            "set_no",
            "doc_id",
            F.size("elements").cast("long").alias("size"),
            digest.alias("digest"),
        )
        .join(_shared_signatures(fingerprints), "set_no", "left")
        .select("doc_id", "size", "digest", buckets.alias("buckets"))
    )

    def get_fingerprints(ids: DataFrame) -> DataFrame:
        return join_few(fingerprints.drop("set_no"), ids, "doc_id", "semi").distinct()

    return similarity_classes(sketches, get_fingerprints, threshold).withColumnRenamed(
        "size", "n_signatures"
    )


def _shared_signatures(fingerprints: DataFrame) -> DataFrame:
    """For each ``set_no``, collect the signatures that also occur in another set as ``shared``, rarest first.

    In any other order, a boilerplate phrase would land in many prefixes and make every text that uses it a candidate.
    """
    exploded = fingerprints.select("set_no", explode("elements").alias("signature"))
    counts = materialize(
        exploded.groupBy("signature").count().where("count > 1"), "signature-counts"
    )
    rarest_first = sort_array(collect_list(struct("count", "signature")))["signature"]
    return (
        exploded.join(counts, "signature")
        .repartition("set_no")
        .groupBy("set_no")
        .agg(rarest_first.alias("shared"))
    )
