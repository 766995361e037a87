"""Near-duplicate detection: SuperMinHash signatures, LSH banding, verification on full sets, and union-find.

The first scan reduces each text to a few band keys, and only those are shuffled for the whole corpus. A second scan
builds the full shingle sets of documents that share a band, for :mod:`linking` to verify.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from ledgerloom.llm import superminhash
from ledgerloom.llm.batches import (
    flatten_list_array,
    list_array,
    map_text_batches,
    sizes_to_offsets,
    struct_array,
)
from ledgerloom.llm.frames import join_few, with_struct_fields
from ledgerloom.llm.linking import BLOCK_SETS, set_digests, similarity_classes
from ledgerloom.llm.words import Words, hash_windows, sorted_sets
from ledgerloom.sources.storage import materialize


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching settings. Texts are near duplicates if their shingles' Jaccard similarity is at least ``threshold``.

    The band count is chosen so that a pair exactly at the threshold is missed with probability at most ``miss_rate``.
    Every link is verified, so there are no false positives.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    band_width: int = 6
    miss_rate: float = 1e-6

    def shingles(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's shingle set as sorted 64-bit hashes."""
        words = Words.of(pc.ascii_lower(texts))
        offsets = sizes_to_offsets(words.counts())
        positions = np.arange(len(words.owners))
        doc_starts = offsets[words.owners]
        doc_ends = offsets[words.owners + 1]
        shingle_starts = np.flatnonzero(
            (positions + self.shingle_words <= doc_ends) | (positions == doc_starts)
        )
        hashes = hash_windows(
            words.hashes(), shingle_starts, doc_ends[shingle_starts], self.shingle_words
        )
        return sorted_sets(hashes, words.owners[shingle_starts], len(texts))

    def sketches(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's shingle count, shingle set digest and LSH band keys."""
        sets = self.shingles(texts)
        offsets, elements = flatten_list_array(sets)
        n_bands = superminhash.band_count(
            self.threshold, self.band_width, self.miss_rate
        )
        signatures = superminhash.signatures(
            offsets, elements, n_bands * self.band_width
        )
        keys = superminhash.band_keys(signatures, self.band_width)
        buckets = list_array(np.arange(len(texts) + 1) * n_bands, keys.ravel())
        return struct_array(
            size=np.diff(offsets), digest=set_digests(sets), buckets=buckets
        )


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id) and ``kept`` for each row.

    ASCII letters are lowercased and words are split on ASCII whitespace. Texts are never truncated. A text shorter
    than a shingle counts as one shingle; a null, empty or blank text has no shingles and is never linked.

    Rows with the same ``doc_id`` form one document that has the links of all its texts, and each gets an output row.
    A row with a null id is never linked, has a null ``component_id`` and is kept. Empty input yields empty output.
    Other columns are ignored.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")

    def build_shingle_sets(ids: DataFrame) -> DataFrame:
        candidates = join_few(texts, ids, "doc_id", "semi").distinct()
        return candidates.select(
            "doc_id",
            map_text_batches("text", similarity.shingles, "array<long>").alias(
                "elements"
            ),
        )

    sketch = map_text_batches(
        "text", similarity.sketches, "size long, digest binary, buckets array<long>"
    )
    components = similarity_classes(
        with_struct_fields(texts, sketch).drop("text"),
        build_shingle_sets,
        similarity.threshold,
        block_sets,
    )
    return components.selectExpr(
        "doc_id",
        "size AS n_shingles",
        "component_id",
        "doc_id <=> component_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that :func:`near_duplicate_groups` marks as kept, with their columns unchanged.

    Kept rows with the same non-null id and the same text are deduplicated.
    """
    status_counts = (
        near_duplicate_groups(docs, similarity).groupBy("doc_id", "kept").count()
    )
    affected = materialize(
        status_counts.where("doc_id IS NOT NULL AND (NOT kept OR count > 1)"),
        "duplicates",
    )
    rows = docs.select(col("doc_id").cast("long"), struct("*").alias("whole"))
    deduplicated = (
        join_few(rows, affected.select("doc_id", "kept"), "doc_id")
        .where("kept IS NULL")
        .select("whole")
    )
    if not (duplicate_ids := affected.where("kept").select("doc_id")).isEmpty():
        duplicate_rows = join_few(rows, duplicate_ids, "doc_id", "semi").withColumn(
            "text", col("whole.text")
        )
        deduplicated = deduplicated.union(
            duplicate_rows.dropDuplicates(["doc_id", "text"]).select("whole")
        )
    return deduplicated.select("whole.*")
