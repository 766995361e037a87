"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its n-grams, and all filters use the same hash functions. Each slot stores one
bit per language, so the AND of an n-gram's three slots is a bitmask of the languages that contain it. A text's hits
are counted per language and corrected for each filter's false positive rate. The highest-scoring language is the
prediction.

Training counts n-grams over all labelled texts and shuffles only the counts. Prediction requires no shuffle.
"""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgerloom.llm.batches import (
    map_text_batches,
    ship_package,
    iter_text_slices,
    struct_array,
)
from ledgerloom.llm.frames import text_or_empty, with_struct_fields
from ledgerloom.llm.words import STRIDE, Words, splitmix64_finalize
from ledgerloom.operators.skew import join_lookup
from ledgerloom.sources.storage import materialize

UNDETERMINED = "und"
LONGEST_NGRAM = 4
# Fits 512 languages at the maximum filter size.
MODEL_BYTES = 128 * 2**20
# Minimum relative frequency for an n-gram to enter a language's filter. This bounds the filter's load.
MIN_RATE = 2e-6
# Minimum ratio to the n-gram's highest relative frequency in any language. This excludes quoted foreign text.
MIN_RELATIVE_RATE = 0.25

_PROBES = 3
_PROBE_BITS = 21
_SLICE_BYTES = 2 * 2**20
_LOOKUPS_PER_BATCH = 2**17
_FILTER_SCHEMA = "lang string, total double, bits binary"
_PREDICTION_SCHEMA = "lang_pred string, score double"
_MARK, _LETTER = 1, 2


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters. Bit ``i`` of each slot is for ``languages[i]``, sorted by descending training size."""

    languages: tuple[str, ...]
    slots: np.ndarray

    @cached_property
    def false_positive_rates(self) -> np.ndarray:
        """Per-language probability that every probe hits a set bit for an n-gram that is not in the filter."""
        byte_counts = np.array(
            [np.bincount(column, minlength=256) for column in self.slots.T]
        )
        n_set_bits = (
            byte_counts @ (np.arange(256)[:, None] >> np.arange(8) & 1)
        ).ravel()[: len(self.languages)]
        return (n_set_bits / len(self.slots)) ** _PROBES

    def masks(self, ngrams: np.ndarray) -> np.ndarray:
        """Return a bitmask of the matching languages for each n-gram."""
        return np.bitwise_and.reduce(
            [
                self.slots.take(probe, axis=0)
                for probe in compute_probe_slots(ngrams, len(self.slots))
            ]
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Predict each text's language and score. Hits are counted once per distinct word, then summed per text."""
        words = Words.of(texts)
        code_points, word_ids = _extract_code_points(words.distinct)
        n_ngrams = np.zeros(len(words.distinct))
        hits = np.zeros((len(self.languages), len(words.distinct)), np.int32)
        for ngrams, positions in _iter_ngram_hashes(code_points):
            ngram_word_ids = word_ids[positions]
            masks = self.masks(ngrams)
            word_starts = np.flatnonzero(np.diff(ngram_word_ids, prepend=-1))
            n_ngrams[ngram_word_ids[word_starts]] += np.diff(
                word_starts, append=len(ngram_word_ids)
            )
            for bit, counts in enumerate(hits):
                counts[ngram_word_ids[word_starts]] += np.add.reduceat(
                    self._has(masks, bit), word_starts, dtype=np.int32
                )

        def sum_per_text(word_values: np.ndarray) -> np.ndarray:
            return np.bincount(words.owners, word_values[words.codes], len(texts))

        totals = np.maximum(sum_per_text(n_ngrams), 1)
        fp_rates = np.minimum(self.false_positive_rates, 1 - 1e-9)
        scores = [
            (sum_per_text(counts) / totals - rate) / (1 - rate)
            for counts, rate in zip(hits, fp_rates, strict=True)
        ]
        scores = np.clip([*scores, np.zeros(len(texts))], 0, 1)
        n_letters = np.bincount(
            word_ids,
            _build_character_classes()[code_points] == _LETTER,
            len(words.distinct),
        )
        best_indices = np.where(
            sum_per_text(n_letters) > 0, scores.argmax(axis=0), len(self.languages)
        )
        predictions = pa.array([*self.languages, UNDETERMINED]).take(best_indices)
        return struct_array(
            lang_pred=predictions, score=scores[best_indices, np.arange(len(texts))]
        )

    @staticmethod
    def _has(masks: np.ndarray, bit: int) -> np.ndarray:
        return masks[:, bit // 8] >> bit % 8 & 1


def compute_probe_slots(ngrams: np.ndarray, n_slots: int) -> list[np.ndarray]:
    """Derive each n-gram's slot indices from disjoint bit ranges of its hash. ``n_slots`` must be a power of two."""
    return [
        (ngrams >> _PROBE_BITS * probe & n_slots - 1).view(np.int64)
        for probe in range(_PROBES)
    ]


def train_language_filters(
    docs: DataFrame, slot_bits: int = _PROBE_BITS, model_bytes: int = MODEL_BYTES
) -> LanguageFilters:
    """Train one Bloom filter per language on the full ``text`` of every row with a non-null ``lang``.

    The model uses ``2 ** slot_bits`` bits per language, up to 256 KB. No language is dropped to fit ``model_bytes``:
    all filters are halved until they fit, and the usual false positive correction applies. Rows are not
    deduplicated. Languages whose texts contain no letters are skipped, and empty input produces a model with no
    languages.
    """
    spark = docs.sparkSession
    ship_package(spark.sparkContext)
    labelled_df = docs.where("lang IS NOT NULL").select(
        col("lang").cast("string"), text_or_empty().alias("text")
    )
    partial_counts_df = labelled_df.mapInArrow(
        _count_ngrams, "lang string, ngram long, n double"
    )
    counts_df = materialize(
        partial_counts_df.groupBy("lang", "ngram").agg(F.sum("n").alias("n")), "ngrams"
    )
    totals_df = materialize(
        counts_df.groupBy("lang").agg(F.sum("n").alias("total")), "languages"
    )
    max_slots = max(model_bytes // _mask_bytes(totals_df.count()), 1)
    n_slots = 2 ** min(slot_bits, _PROBE_BITS, max_slots.bit_length() - 1)

    def build_bloom_filter(group: pa.Table) -> pa.Table:
        bits = np.zeros(n_slots, bool)
        bits[
            np.concatenate(
                compute_probe_slots(group["ngram"].to_numpy().view(np.uint64), n_slots)
            )
        ] = True
        return pa.table(
            {
                "lang": group["lang"][:1],
                "total": group["total"][:1],
                "bits": [np.packbits(bits).tobytes()],
            }
        )

    rate = col("n") / col("total")
    frequent_ngrams_df = (
        join_lookup(counts_df, totals_df, ["lang"], "inner")
        .withColumn("highest", F.max(rate).over(Window.partitionBy("ngram")))
        .where((rate >= MIN_RATE) & (rate >= MIN_RELATIVE_RATE * col("highest")))
    )
    filters_df = (
        frequent_ngrams_df.select("lang", "total", "ngram")
        .groupBy("lang")
        .applyInArrow(build_bloom_filter, _FILTER_SCHEMA)
    )
    filters = sorted(filters_df.collect(), key=lambda row: (-row.total, row.lang))
    slots = np.zeros((n_slots, _mask_bytes(len(filters))), np.uint8)
    for bit, row in enumerate(filters):
        slots[
            np.flatnonzero(np.unpackbits(np.frombuffer(row.bits, np.uint8)).view(bool)),
            bit // 8,
        ] |= (
            1 << bit % 8
        )
    return LanguageFilters(tuple(row.lang for row in filters), slots)


def with_language(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the estimated fraction of all n-grams in ``text`` found in that language.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages.
    Ties resolve to the language with the most training text, as do texts in an unknown script, which score near 0.
    Predictions depend only on ``text``, and empty input produces empty output. Other columns may contain anything,
    but existing ``lang_pred`` and ``score`` columns are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(filters)
    # Each slice needs a hit count per word and language, so use smaller slices when there are many languages.
    slice_bytes = _SLICE_BYTES // (1 + len(filters.languages) // 64) + 1
    return with_struct_fields(
        docs,
        map_text_batches(
            "text",
            lambda texts: broadcast_model.value.predict(texts),
            _PREDICTION_SCHEMA,
            slice_bytes,
        ),
    )


def _mask_bytes(n_languages: int) -> int:
    return max(-(-n_languages // 8), 1)


@cache
def _build_character_classes() -> np.ndarray:
    class_by_category = {"L": _LETTER, "M": _MARK}
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    return np.fromiter(
        (class_by_category.get(category[0], 0) for category in categories), np.uint8
    )


def _extract_code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercase code points of all words and the word index of each code point.

    Each word is padded with 0 on both sides. Characters other than letters and combining marks also become 0.
    """
    padded = pc.binary_join_element_wise(" ", pc.utf8_lower(words), " ", "")
    code_points = np.frombuffer(
        "".join(padded.to_numpy(zero_copy_only=False)).encode("utf-32-le"), np.uint32
    )
    word_ids = np.repeat(np.arange(len(words)), pc.utf8_length(padded).to_numpy())
    return code_points * (_build_character_classes()[code_points] > 0), word_ids


def _iter_ngram_hashes(
    code_points: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of n-gram hashes and their ascending start positions. A word boundary counts as a character."""
    for start in range(0, len(code_points), _LOOKUPS_PER_BATCH):
        window = code_points[start : start + _LOOKUPS_PER_BATCH + LONGEST_NGRAM].astype(
            np.uint64
        )
        size = min(len(window), _LOOKUPS_PER_BATCH)
        window = np.pad(window, (0, LONGEST_NGRAM))
        rolling_hash = np.zeros(size, np.uint64)
        has_letter = np.zeros(size, bool)
        is_within_word = np.ones(size, bool)
        for offset in range(LONGEST_NGRAM):
            last_chars = window[offset : offset + size]
            rolling_hash = rolling_hash * STRIDE + last_chars + 1
            has_letter = has_letter | (last_chars > 0)
            positions = np.flatnonzero(has_letter & is_within_word)
            yield splitmix64_finalize(rolling_hash[positions]), start + positions
            is_within_word &= (last_chars > 0) | (offset == 0)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield n-gram counts per slice and language. Spark's partial aggregation sums them before the shuffle."""
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for text_slice in iter_text_slices(texts, _SLICE_BYTES):
                words = Words.of(texts[text_slice])
                code_points, word_ids = _extract_code_points(words.distinct)
                word_frequencies = np.bincount(
                    words.codes, minlength=len(words.distinct)
                )[word_ids]
                for ngrams, positions in _iter_ngram_hashes(code_points):
                    encoded = pa.array(ngrams.view(np.int64)).dictionary_encode()
                    counts = np.bincount(
                        encoded.indices.to_numpy(), word_frequencies[positions]
                    ).astype(float)
                    labels = pa.repeat(language, len(counts))
                    yield pa.record_batch(
                        {"lang": labels, "ngram": encoded.dictionary, "n": counts}
                    )
