"""Detect personal data (PII) with weak supervision, without labelled text.

Regex, gazetteer and context labelers vote on every candidate span (:mod:`personal_spans`). Expectation-maximisation
(EM) estimates each labeler's reliability and the prior probability of PII by span kind and traits (following Raykar
et al., 2010). Spans with identical evidence are interchangeable, so EM runs on corpus-wide counts aggregated in Spark.

The inferred labels are then used to train the final classifier on hashed features of each span's shape and context.
The classifier generalises to spans where the labelers abstain or are wrong. Inference takes a second scan and needs
no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, inline, xxhash64

from ledgerloom.llm.batches import (
    flatten_list_array,
    list_array,
    map_text_batches,
    sizes_to_offsets,
    struct_array,
)
from ledgerloom.llm.frames import bounded_sample
from ledgerloom.llm.logistic import fit_hashed_logistic, fit_logistic, log_odds, sigmoid
from ledgerloom.llm.personal_spans import (
    FEATURE_BUCKETS,
    FEATURES,
    KINDS,
    LABELERS,
    TRAITS,
    SpanScanner,
    is_inside,
)
from ledgerloom.sources.storage import materialize

# Prior on each labeler's reliability, and its strength as a pseudo-count of votes.
PRIOR_RELIABILITY = 0.9
PRIOR_VOTES = 20
RELIABILITY_RANGE = (0.6, 0.98)
# Cap the prior so that kind and traits only decide the inferred label when votes are tied or weak.
PRIOR_LOG_ODDS = 2.0
EM_ITERATIONS = 50
CLASSIFIER_ITERATIONS = 8
# The labelers miss many PII spans, so down-weight spans where they all abstain.
SILENT_WEIGHT = 0.1
MAX_TRAINING_SPANS = 100_000

_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"
# Cardinality of each field in an evidence row: the span kind, the votes (offset by 1) and the traits.
_EVIDENCE_SHAPE = (len(KINDS), *[3] * len(LABELERS), *[2] * len(TRAITS))
_IS_CERTAIN = np.array([kind.certain is not None for kind in KINDS])


@dataclass(frozen=True)
class SpanModel:
    """The accuracy of each of the ``LABELERS`` when it votes, plus the weights of traits and hashed features."""

    reliabilities: np.ndarray
    weights: np.ndarray
    hashed_weights: np.ndarray = field(
        default_factory=lambda: np.zeros(FEATURE_BUCKETS, np.float32)
    )

    @classmethod
    def fit(cls, evidence: np.ndarray, counts: np.ndarray) -> "SpanModel":
        """Fit the label model with EM on distinct evidence rows and their span counts.

        Reliability is estimated only on spans with at least two votes, since a single vote would just confirm itself.
        """
        votes = _extract_votes(evidence)
        features = _features(evidence)
        votes = votes * (np.count_nonzero(votes, axis=1, keepdims=True) > 1)
        model = cls(
            np.full(len(LABELERS), PRIOR_RELIABILITY), np.zeros(features.shape[1])
        )
        for _ in range(EM_ITERATIONS):
            posterior = model.labels(evidence)
            n_correct = (counts * posterior) @ (votes > 0) + (
                counts * (1 - posterior)
            ) @ (votes < 0)
            reliabilities = (n_correct + PRIOR_VOTES * PRIOR_RELIABILITY) / (
                counts @ (votes != 0) + PRIOR_VOTES
            )
            weights = fit_logistic(
                features, posterior, counts * _compute_sample_weights(evidence)
            )
            model = cls(np.clip(reliabilities, *RELIABILITY_RANGE), weights)
        return model

    def with_classifier(
        self, evidence: np.ndarray, features: np.ndarray, counts: np.ndarray
    ) -> "SpanModel":
        """Train the final classifier on the inferred labels of distinct spans, weighted by frequency.

        Each iteration re-estimates the labels using the classifier. It cannot raise the label of a span without
        votes, since that feedback loop could lead it to accept every span.
        """
        max_log_odds = np.where(_extract_votes(evidence).any(axis=1), np.inf, 0)
        weights = self.hashed_weights
        sample_weights = counts * _compute_sample_weights(evidence)
        for _ in range(CLASSIFIER_ITERATIONS):
            labels = self.labels(
                evidence, np.minimum(weights[features].sum(axis=1), max_log_odds)
            )
            weights = fit_hashed_logistic(
                features, evidence[:, 0], labels, sample_weights, FEATURE_BUCKETS
            )
        return replace(self, hashed_weights=weights)

    def labels(
        self, evidence: np.ndarray, extra_log_odds: np.ndarray | float = 0.0
    ) -> np.ndarray:
        """Return each span's PII probability given its votes and traits, or 1 for kinds with a ``certain`` check."""
        votes = _extract_votes(evidence)
        max_prior = np.where(
            (votes > 0).any(axis=1), PRIOR_LOG_ODDS, -PRIOR_LOG_ODDS / 2
        )
        prior = np.clip(_features(evidence) @ self.weights, -PRIOR_LOG_ODDS, max_prior)
        posterior = sigmoid(
            prior + votes @ log_odds(self.reliabilities) + extra_log_odds
        )
        return np.where(_IS_CERTAIN[evidence[:, 0]], 1.0, posterior)

    def spans(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's spans with a PII probability above 0.5, combining the votes and the classifier."""
        positions, evidence, features = candidates(texts)
        is_personal = (
            self.labels(evidence, self.hashed_weights[features].sum(axis=1)) > 0.5
        )
        row_indices, starts, ends = positions[is_personal].T
        kinds = pa.array([kind.name for kind in KINDS]).take(evidence[is_personal, 0])
        offsets = sizes_to_offsets(np.bincount(row_indices, minlength=len(texts)))
        return list_array(offsets, struct_array(kind=kinds, start=starts, end=ends))


def train_span_model(docs: DataFrame, max_spans: int = MAX_TRAINING_SPANS) -> SpanModel:
    """Estimate labeler reliabilities and infer labels for all candidate spans in each document's full ``text``.

    The classifier is fitted on a hash-based sample of at most ``max_spans`` distinct spans of the uncertain kinds.
    If there are no spans, each labeler keeps its prior reliability and the classifier has no effect.
    """
    candidate_spans = docs.select(
        inline(
            map_text_batches(
                "text",
                _extract_span_features,
                "array<struct<code: long, features: array<int>>>",
            )
        )
    )
    spans = materialize(candidate_spans.groupBy("code", "features").count(), "spans")
    evidence_counts = (
        spans.groupBy("code")
        .agg(F.sum("count").alias("n"), count("*").alias("n_distinct"))
        .toArrow()
    )
    evidence_counts = evidence_counts.sort_by("code")
    evidence = _decoded(evidence_counts["code"])
    model = SpanModel.fit(evidence, evidence_counts["n"].to_numpy())

    kind_index = expr(f"code DIV {np.prod(_EVIDENCE_SHAPE[1:])}")
    uncertain_spans = spans.where(
        kind_index.isin(np.flatnonzero(~_IS_CERTAIN).tolist())
    )
    n_uncertain = int(
        evidence_counts["n_distinct"].to_numpy() @ ~_IS_CERTAIN[evidence[:, 0]]
    )
    keyed_spans = uncertain_spans.withColumn("key", xxhash64("code", "features"))
    sample = bounded_sample(keyed_spans, "key", max_spans, n_uncertain).toArrow()
    features = flatten_list_array(sample["features"])[1].reshape(-1, len(FEATURES))
    return model.with_classifier(
        _decoded(sample["code"]), features, sample["count"].to_numpy()
    )


def with_personal_spans(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add a ``spans`` column with the ``kind``, ``start`` and exclusive ``end`` of each PII span, in code points.

    Spans are sorted by kind in ``KINDS`` order, then by start. Well-formed email and IP addresses, card numbers and
    international phone numbers are always included and may overlap. Other candidates are dropped if contained in a
    span of these four kinds, and are otherwise classified by the model.

    Null or empty texts have no spans, and long texts are not truncated. Duplicate rows get identical results, and
    empty input gives empty output. Other columns are unconstrained; an existing ``spans`` column is overwritten.
    """
    return docs.withColumn(
        "spans", map_text_batches("text", model.spans, _SPANS_SCHEMA)
    )


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each span that :func:`with_personal_spans` finds in ``text`` with ``[KIND]``, merging overlapping spans.

    Texts without spans, including nulls, and all other columns are unchanged.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        rows = zip(texts, model.spans(texts).to_pylist(), strict=True)
        return pa.array(
            [
                _replace_spans(text.as_py(), spans) if spans else None
                for text, spans in rows
            ],
            pa.string(),
        )

    return docs.withColumn(
        "text", coalesce(map_text_batches("text", redact_batch, "string"), "text")
    )


def _replace_spans(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])


@cache
def _get_scanners() -> list[SpanScanner]:
    return [SpanScanner(kind) for kind in KINDS]


def candidates(texts: pa.Array) -> list[np.ndarray]:
    """Return each candidate span's (row, start, end), evidence and features, skipping texts that match no ``hint``."""
    row_indices = np.flatnonzero(
        pc.match_substring_regex(texts, "|".join(kind.hint for kind in KINDS))
    )
    matched_texts = texts.take(row_indices)
    hint_matches = np.column_stack(
        [pc.match_substring_regex(matched_texts, kind.hint) for kind in KINDS]
    )
    records = [
        (row_index, *candidate)
        for row_index, text, has_hint in zip(
            row_indices, matched_texts.to_pylist(), hint_matches, strict=True
        )
        for candidate in _scan(text, np.flatnonzero(has_hint))
    ]
    table = np.array(records, np.int64).reshape(
        -1, 3 + len(_EVIDENCE_SHAPE) + len(FEATURES)
    )
    table[:, 4 : 4 + len(LABELERS)] += 1
    return np.hsplit(table, [3, -len(FEATURES)])


def _scan(text: str, kind_indices: np.ndarray) -> Iterator[tuple[int, ...]]:
    certain_by_kind: list[list[tuple[int, int]]] = []
    for kind_index in kind_indices:
        scanner = _get_scanners()[kind_index]
        spans = scanner.spans(text)
        if scanner.kind.certain:
            certain_by_kind.append(spans)
        else:
            spans = [
                span
                for span in spans
                if not any(is_inside(span, intervals) for intervals in certain_by_kind)
            ]
        yield from (
            (*span, kind_index, *row)
            for span, row in zip(spans, scanner.described(text, spans), strict=True)
        )


def _extract_span_features(texts: pa.Array) -> pa.ListArray:
    positions, evidence, features = candidates(texts)
    hashed_features = list_array(
        np.arange(len(features) + 1) * len(FEATURES), features.astype(np.int32).ravel()
    )
    spans = struct_array(
        code=np.ravel_multi_index(evidence.T, _EVIDENCE_SHAPE), features=hashed_features
    )
    return list_array(
        sizes_to_offsets(np.bincount(positions[:, 0], minlength=len(texts))), spans
    )


def _decoded(codes: pa.ChunkedArray) -> np.ndarray:
    return np.column_stack(np.unravel_index(codes.to_numpy(), _EVIDENCE_SHAPE))


def _extract_votes(evidence: np.ndarray) -> np.ndarray:
    return evidence[:, 1 : 1 + len(LABELERS)] - 1


def _compute_sample_weights(evidence: np.ndarray) -> np.ndarray:
    return np.where(_extract_votes(evidence).any(axis=1), 1, SILENT_WEIGHT)


def _features(evidence: np.ndarray) -> np.ndarray:
    return np.hstack(
        [np.eye(len(KINDS))[evidence[:, 0]], evidence[:, 1 + len(LABELERS) :]]
    )
