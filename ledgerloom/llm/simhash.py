"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get fingerprints that differ in few bits.

Texts are read once and never shuffled. Fingerprints are deduplicated first, so any number of copies takes a single
entry in the tables that :mod:`hamming` searches.
"""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, monotonically_increasing_id
from xxhash import xxh64_intdigest

from ledgerloom.llm.batches import map_text_batches, sizes_to_offsets
from ledgerloom.llm.hamming import MAX_BUCKET_ENTRIES, find_hamming_pairs
from ledgerloom.llm.salting import find_duplicates
from ledgerloom.llm.union_find import connected_components
from ledgerloom.llm.words import Words
from ledgerloom.operators.skew import join_lookup
from ledgerloom.sources.storage import keeps_only_its_result, materialize

SHINGLE_WORDS = 3
SEED = 42

_SHINGLES_PER_BATCH = 2**16


def simhashes(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> pa.Array:
    """Compute each text's SimHash as a signed integer: the bits set in more than half of its XXH64 shingle hashes."""
    words = Words.of(pc.ascii_lower(texts))
    offsets = sizes_to_offsets(words.counts())
    positions = np.arange(len(words.owners))
    doc_starts = offsets[words.owners]
    doc_ends = offsets[words.owners + 1]
    shingle_starts = np.flatnonzero(
        (positions + shingle_words <= doc_ends) | (positions == doc_starts)
    )

    votes = np.zeros((len(texts), 64), np.int64)
    for batch in (
        shingle_starts[i : i + _SHINGLES_PER_BATCH]
        for i in range(0, len(shingle_starts), _SHINGLES_PER_BATCH)
    ):
        hashes = _shingle_hashes(words, batch, doc_ends[batch], shingle_words)
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        doc_indices, first_indices, counts = np.unique(
            words.owners[batch], return_index=True, return_counts=True
        )
        votes[doc_indices] += (
            2 * np.add.reduceat(bits, first_indices, dtype=np.int32) - counts[:, None]
        )
    return pa.array(np.packbits(votes > 0, bitorder="little").view("<i8"))


def with_simhash(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add or replace the ``fingerprint`` column with the 64-bit SimHash of the full ``text``.

    Text is ASCII-lowercased and split on ASCII whitespace, and every occurrence of a shingle counts. A text shorter
    than one shingle is treated as a single shingle. Null, empty or blank text gets fingerprint 0. Tied bits are 0.
    """
    return docs.withColumn(
        "fingerprint",
        map_text_batches(
            "text", partial(simhashes, shingle_words=shingle_words), "long"
        ),
    )


@keeps_only_its_result
def simhash_classes(
    docs: DataFrame,
    max_distance: int = 2,
    shingle_words: int = SHINGLE_WORDS,
    bucket_visits: int = MAX_BUCKET_ENTRIES,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Documents match if their :func:`with_simhash` fingerprints differ in at most ``max_distance`` bits, and no match
    is missed. ``component_id`` is the smallest id in the connected component. Texts are never truncated, and all
    texts without words match each other.

    Rows sharing a ``doc_id`` form one document with the matches of all its texts, but each still gets an output row.
    A row with a null id matches nothing and has a null ``component_id``. Empty input gives empty output. Other
    columns are ignored.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")
    # The row id lets the final join spread even identical rows across tasks.
    with_row_ids = with_simhash(texts, shingle_words).withColumn(
        "row", monotonically_increasing_id()
    )
    fingerprints = materialize(with_row_ids.drop("text"), "simhashes")
    valid_docs = fingerprints.where("doc_id IS NOT NULL").drop("row")
    representatives = materialize(
        valid_docs.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")),
        "originals",
    )
    duplicate_edges = find_duplicates(valid_docs.distinct(), "fingerprint").select(
        "doc_id", "pivot"
    )
    components = connected_components(
        duplicate_edges.union(
            find_hamming_pairs(representatives, max_distance, bucket_visits)
        )
    )
    clustered = join_lookup(fingerprints, components, ["doc_id"])
    return clustered.select(
        "doc_id",
        "fingerprint",
        coalesce("component_id", "doc_id").alias("component_id"),
    )


def _shingle_hashes(
    words: Words, starts: np.ndarray, doc_ends: np.ndarray, shingle_words: int
) -> np.ndarray:
    vocabulary = words.distinct.cast(pa.binary())
    columns = (
        vocabulary.take(
            pa.array(
                words.codes.take(starts + offset, mode="clip"),
                mask=starts + offset >= doc_ends,
            )
        )
        for offset in range(shingle_words)
    )
    shingles = pc.binary_join_element_wise(
        *columns, b" ", null_handling="skip"
    ).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(shingles)
    )
