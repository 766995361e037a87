"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The features are unigrams and bigrams of words and word shapes. Shapes capture all-caps text, symbol spam and
consecutive repeats, even for unseen words. Training runs follow-the-regularised-leader (McMahan et al., 2013) on
each shard of the labelled rows, then averages the weights in Spark. Scoring broadcasts the weights and computes one
sparse dot product per text, with no shuffle.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, lit, pmod, xxhash64

from ledgerloom.llm.batches import (
    flatten_list_array,
    list_array,
    map_text_batches,
    sizes_to_offsets,
    struct_array,
)
from ledgerloom.llm.frames import bounded_sample, text_or_empty, with_struct_fields
from ledgerloom.llm.logistic import sigmoid
from ledgerloom.llm.words import STRIDE, Words, hash_strings, splitmix64_finalize
from ledgerloom.sources.storage import materialize

FEATURE_BITS = 20
BIAS = 2**FEATURE_BITS
MAX_LABELLED_ROWS = 20_000
ROWS_PER_SHARD = 2_000

_LENGTH_CLASSES = (2, 4, 7, 11, 20)


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL settings: per-feature learning rate ``alpha / (beta + sqrt(sum(gradient**2)))``, and L1/L2 penalties."""

    alpha: float = 2.0
    beta: float = 0.5
    l1: float = 0.01
    l2: float = 0.01
    passes: int = 4

    def fit(
        self,
        offsets: np.ndarray,
        features: np.ndarray,
        values: np.ndarray,
        labels: np.ndarray,
    ) -> np.ndarray:
        """Fit weights with an online update per sparse row. Feature indices must be unique within a row."""
        z = np.zeros(BIAS + 1)
        grad_sq_sum = np.zeros(BIAS + 1)
        for _ in range(self.passes):
            for start, end, label in zip(
                offsets[:-1], offsets[1:], labels, strict=True
            ):
                indices = features[start:end]
                row_values = values[start:end]
                row_z = z[indices]
                row_sq_sum = grad_sq_sum[indices]
                weights = self._leader(row_z, row_sq_sum)
                gradient = (sigmoid(weights @ row_values) - label) * row_values
                grad_sq_sum[indices] = new_sq_sum = row_sq_sum + gradient**2
                z[indices] = (
                    row_z
                    + gradient
                    - weights * (np.sqrt(new_sq_sum) - np.sqrt(row_sq_sum)) / self.alpha
                )
        return self._leader(z, grad_sq_sum)

    def _leader(self, z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        """Compute the closed-form FTRL weights from the accumulators. A weight is exactly 0 when ``|z| <= l1``."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        )


def hashed_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashed n-gram features as sparse ``(row, feature, value)`` arrays, sorted by row and feature.

    Each value is the square root of the n-gram's relative frequency, so long and short texts have comparable norms.
    """
    words = Words.of(texts)
    word_hashes = hash_strings(pc.utf8_lower(words.distinct))[words.codes]
    bigram_ends = np.flatnonzero(words.owners[1:] == words.owners[:-1]) + 1
    shape_hashes = _hash_word_shapes(words.distinct)[words.codes]
    shape_hashes[bigram_ends] += (
        word_hashes[bigram_ends] == word_hashes[bigram_ends - 1]
    )

    keys = [np.arange(len(texts)) * 2 * BIAS + BIAS]
    for unigrams in (word_hashes, shape_hashes):
        bigrams = unigrams[bigram_ends - 1] * STRIDE + unigrams[bigram_ends]
        for row_indices, ngrams in (
            (words.owners, unigrams),
            (words.owners[bigram_ends], bigrams),
        ):
            keys.append(
                row_indices * 2 * BIAS
                + (splitmix64_finalize(ngrams) >> (64 - FEATURE_BITS)).view(np.int64)
            )
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    row_indices, features = np.divmod(unique_keys, 2 * BIAS)
    return (
        row_indices,
        features,
        np.where(
            features == BIAS,
            1.0,
            np.sqrt(counts / np.maximum(words.counts(), 1)[row_indices]),
        ),
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    optimizer: FtrlConfig = FtrlConfig(),
    max_rows: int = MAX_LABELLED_ROWS,
) -> np.ndarray:
    """Train weights that predict ``quality`` (0 or 1) in ``labels`` from the full ``text``, joined on ``doc_id``.

    At most ``max_rows`` labelled documents are sampled by id hash. Null labels and labels without a matching
    document are ignored, and multiple labels for one id are averaged. If an id has multiple texts, the first in
    sort order is used. If there are no valid labels, all weights are 0.
    """
    valid_labels = (
        labels.where("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    valid_labels = valid_labels.join(
        docs.select("doc_id").distinct(), "doc_id"
    ).withColumn("draw", xxhash64("doc_id"))
    sample = materialize(
        bounded_sample(valid_labels, "doc_id", max_rows, valid_labels.count()),
        "labelled",
    )
    n_shards = max(1, math.ceil(sample.count() / ROWS_PER_SHARD))

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        weights = optimizer.fit(
            *flatten_list_array(shard["features"]),
            flatten_list_array(shard["values"])[1],
            shard["label"].to_numpy(),
        )
        return pa.table(
            {"feature": np.flatnonzero(weights), "weight": weights[weights != 0]}
        )

    labelled_docs = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    texts = labelled_docs.groupBy("draw", "label").agg(
        F.min(text_or_empty()).alias("text")
    )
    examples = with_struct_fields(
        texts,
        map_text_batches(
            "text", _build_sparse_features, "features array<int>, values array<float>"
        ),
    )
    shards = examples.drop("text").groupBy(pmod("draw", lit(n_shards)))
    weight_sums = (
        shards.applyInArrow(fit_shard, "feature long, weight double")
        .groupBy("feature")
        .sum("weight")
        .toArrow()
    )
    weights = np.zeros(BIAS + 1, np.float32)
    weights[weight_sums[0].to_numpy()] = weight_sums[1].to_numpy() / n_shards
    return weights


def with_quality_score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add or overwrite ``score``, the probability that the full ``text`` is of good quality.

    The score depends only on the text, so duplicate rows get identical scores. Null or empty texts are scored on
    the bias alone, and a model trained without labels returns 0.5. Empty input gives empty output. Other columns
    are unconstrained.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(weights)

    def score_batch(texts: pa.Array) -> pa.Array:
        row_indices, features, values = hashed_ngrams(texts)
        return pa.array(
            sigmoid(
                np.bincount(row_indices, broadcast_weights.value[features] * values)
            )
        )

    return docs.withColumn("score", map_text_batches("text", score_batch, "double"))


def _hash_word_shapes(words: pa.Array) -> np.ndarray:
    """Hash each word's casing, length bucket and, if it is not alphanumeric, last character."""
    last_chars = pc.utf8_slice_codeunits(words, -1)
    suffixes = pc.if_else(
        pc.utf8_is_alnum(last_chars), "", last_chars
    ).dictionary_encode()
    shape_codes = np.digitize(pc.utf8_length(words).to_numpy(), _LENGTH_CLASSES)
    for predicate in (
        pc.utf8_is_upper,
        pc.utf8_is_lower,
        pc.utf8_is_title,
        pc.utf8_is_alpha,
    ):
        shape_codes = 2 * shape_codes + predicate(words).to_numpy(zero_copy_only=False)
    return splitmix64_finalize(
        hash_strings(suffixes.dictionary)[suffixes.indices.to_numpy()]
        + shape_codes.view(np.uint64)
    )


def _build_sparse_features(texts: pa.Array) -> pa.StructArray:
    row_indices, features, values = hashed_ngrams(texts)
    offsets = sizes_to_offsets(np.bincount(row_indices))
    return struct_array(
        features=list_array(offsets, features.astype(np.int32)),
        values=list_array(offsets, values.astype(np.float32)),
    )
