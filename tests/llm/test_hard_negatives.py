"""Test hard negative mining against brute-force scoring, and the score bounds used to prune candidate pairs."""

import math
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from ledgerloom.llm import queries
from ledgerloom.llm.hard_negatives import MiningConfig, mine_hard_negatives
from ledgerloom.llm.segment_bounds import BandSearch, Summarized
from ledgerloom.llm.tables import SCHEMAS
from ledgerloom.session import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_EMBEDDINGS,
    clustered_vectors,
    is_valid_vector,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def brute_force_hard_negatives(
    rows: list[tuple], anchor_interval: int, config: MiningConfig = MiningConfig()
) -> list[tuple]:
    valid_rows = [
        (key, label, vector)
        for key, vector, label in rows
        if None not in (key, label) and is_valid_vector(vector)
    ]
    valid_rows.sort(reverse=True)
    quantized = {
        key: (label, [math.floor(config.scale * x) for x in vector])
        for key, label, vector in valid_rows
    }
    min_ratio = Fraction(str(config.least))
    max_ratio = Fraction(str(config.most))
    triplets = []
    for anchor in (key for key in quantized if key % anchor_interval == 0):
        label, vector = quantized[anchor]
        scores = {
            key: sum(map(int.__mul__, vector, other))
            for key, (_, other) in quantized.items()
            if key != anchor
        }
        ranked = sorted(scores, key=lambda key: (-scores[key], key))
        for positive in [key for key in ranked if quantized[key][0] == label][
            : config.positives
        ]:
            in_band = [
                key
                for key in ranked
                if min_ratio * scores[positive]
                <= scores[key]
                <= max_ratio * scores[positive]
            ]
            negatives = [key for key in in_band if quantized[key][0] != label][
                : config.negatives
            ]
            triplets += [
                (anchor, positive, rank, key, scores[positive], scores[key])
                for rank, key in enumerate(negatives, 1)
            ]
    return triplets


def run_mining(spark, rows: list[tuple], anchor_interval: int, *options):
    embeddings = with_conflicting_columns(
        create_small_dataframe(spark, SCHEMAS["embeddings"], rows),
        "tile",
        "bands",
        "rank",
        "is_anchor",
        "first",
    )
    return mine_hard_negatives(
        embeddings, col("vec_id") % anchor_interval == 0, *options
    )


@settings(deadline=None)
@given(
    st.integers(0, 70),
    st.sampled_from([1, 50, 2**26]),
    st.booleans(),
    st.integers(0, 1000),
)
def test_bounds_contain_exact_scores_at_every_level(
    width, max_magnitude, is_constant, seed
):
    vectors = np.random.default_rng(seed).integers(
        -max_magnitude, max_magnitude + 1, (12, width)
    )
    vectors = np.repeat(vectors[:, :1], width, axis=1) if is_constant else vectors
    summaries = Summarized.of(vectors)
    exact_scores = vectors @ vectors.T
    for level in range(len(summaries.levels)):
        lower, upper = summaries.bounds(summaries, np.arange(12), level)
        assert (lower <= exact_scores).all() and (exact_scores <= upper).all()


def test_each_level_prunes_pairs_and_few_are_scored():
    smooth_vectors = np.repeat(
        clustered_vectors(20_000, 8, 200, 0.3), 8, axis=1
    ) + clustered_vectors(20_000, 64, 200, 0.3, 1)
    vectors = np.floor(256 * smooth_vectors).astype(np.int64)
    search = BandSearch(
        Summarized.of(vectors[:20]),
        np.full((20, 1), -(2**62)),
        np.full((20, 1), 2**62),
        5,
    )
    _, _, indices, _ = search.run(
        Summarized.of(vectors), lambda chunk: np.ones((20, len(vectors[chunk])), bool)
    )
    assert (
        indices.reshape(20, 5)
        == np.argsort(-vectors[:20] @ vectors.T, kind="stable")[:, :5]
    ).all()
    assert (np.diff(search.n_open) < 0).all() and search.n_open[-1] < search.n_open[
        0
    ] / 50


def test_matches_brute_force_with_edge_case_rows(spark, empty_corpus):
    vectors = clustered_vectors(300, 12, 9, 1.0).tolist()
    rows = [
        *((n, vector, n % 3) for n, vector in enumerate(vectors)),
        *EDGE_CASE_EMBEDDINGS,
        (1000, vectors[1], 77),
    ]
    expected = brute_force_hard_negatives(rows, 100)
    assert {-100, 9500, 9600, 9800} <= {triplet[0] for triplet in expected}
    assert_same_rows(run_mining(spark, rows, 100), expected)
    assert queries.hard_negatives(spark, empty_corpus).isEmpty()


def test_small_blocks_with_ties_label_skew_and_duplicate_vectors(spark):
    vectors = (np.random.default_rng(1).integers(-2, 3, (600, 5)) / 4).tolist()
    rows = [(n, vectors[n * (n % 3 > 0)], max(n % 8 - 4, 0)) for n in range(600)]
    config = MiningConfig(positives=3, negatives=4, least=0.25, most=0.75, scale=4)
    assert_same_rows(
        run_mining(spark, rows, 2, config, 700),
        brute_force_hard_negatives(rows, 2, config),
    )


def test_score_band_is_inclusive_and_empty_when_positive_scores_below_zero(spark):
    scores = [
        (1, 0),
        (100, 0),
        (-5, 0),
        (0, 0),
        (29, 1),
        (30, 1),
        (90, 1),
        (91, 1),
        (-3, 1),
        (0, 2),
    ]
    rows = [(n, [score / 256], label) for n, (score, label) in enumerate(scores)]
    assert_same_rows(
        run_mining(spark, rows, 100),
        [(0, 1, 1, 6, 100, 90), (0, 1, 2, 5, 100, 30), (0, 3, 1, 9, 0, 0)],
    )


def test_scores_are_exact_beyond_double_precision_and_int64_overflow_raises(spark):
    rows = [(n, [2.0**20 + n / 256, (-1) ** n * 2.0**19], n % 2) for n in range(6)]
    assert_same_rows(run_mining(spark, rows, 5), brute_force_hard_negatives(rows, 5))
    with pytest.raises(ValueError, match="too large"):
        run_mining(spark, [(0, [1e30], 0)], 1)
