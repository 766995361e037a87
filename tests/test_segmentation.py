"""Tests for k-means, silhouette scores and PCA projection, checked against NumPy reference implementations."""

import logging
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from ledgerloom.figures import COMPANY_FEATURES
from ledgerloom.functions import geometry
from ledgerloom.jobs import segmentation
from ledgerloom.models.kmeans import (
    MOMENTUM,
    Candidate,
    Segmentation,
    assign_clusters,
    fit_segmentations,
)
from ledgerloom.models.silhouette import silhouettes
from ledgerloom.operators.clusters import distinguishing_features
from ledgerloom.plans import segments
from ledgerloom.session import create_small_dataframe
from ledgerloom.sources.sinks import Output
from tests.support import assert_same_rows, run_sql_definition, records

FEATURES = list(COMPANY_FEATURES)
FEATURE_SCHEMA = ", ".join(f"{name} double" for name in FEATURES)


def distances(points, targets):
    return np.array([np.linalg.norm(points - target, axis=1) for target in targets]).T


def best_inertia(points, k):
    rng, inertias = np.random.default_rng(1), []
    for _ in range(10):
        centroids = rng.choice(np.unique(points, axis=0), k, replace=False)
        for _ in range(100):
            clusters = distances(points, centroids).argmin(axis=1)
            centroids = np.array(
                [
                    points[clusters == cluster].mean(axis=0)
                    for cluster in np.unique(clusters)
                ]
            )
        inertias.append(np.square(distances(points, centroids).min(axis=1)).sum())
    return min(inertias)


def brute_force_silhouette(points, clusters) -> pd.Series:
    scores = []
    for point, cluster in zip(points, clusters, strict=True):
        point_distances, in_cluster = (
            np.linalg.norm(points - point, axis=1),
            clusters == cluster,
        )
        intra_dist = point_distances[in_cluster].sum() / max(in_cluster.sum() - 1, 1)
        inter_dist = min(
            point_distances[clusters == label].mean()
            for label in np.unique(clusters)
            if label != cluster
        )
        scores.append(
            0
            if in_cluster.sum() == 1 or intra_dist == inter_dist
            else (inter_dist - intra_dist) / max(intra_dist, inter_dist)
        )
    return pd.Series(scores, index=clusters)


def make_cluster_assignments_df(spark, points, clusters):
    rows = [
        (0, int(clusters[i]), f"S{i}", *point)
        for i, point in enumerate(points.tolist())
    ]
    return create_small_dataframe(
        spark, f"k int, cluster int, symbol string, {FEATURE_SCHEMA}", rows
    )


@pytest.fixture(scope="module")
def profiles(spark, sample_dir) -> pd.DataFrame:
    return pd.DataFrame(run_sql_definition("company_features", sample_dir)).set_index(
        "symbol"
    )[FEATURES]


def test_segmentation_minimizes_inertia_orders_labels_and_writes_reports(
    spark, sample_dir, profiles, output_dir
):
    assignments = pd.DataFrame(
        records(segmentation.segment_companies(spark, sample_dir, output_dir))
    )
    assert sorted(assignments.symbol) == sorted(profiles.index)
    assignments = assignments.set_index("symbol").loc[profiles.index]
    centroids = profiles.groupby(assignments.cluster).mean()
    centroid_distances = distances(profiles.to_numpy(), centroids.to_numpy())
    assert assignments.distance.to_numpy() == pytest.approx(
        centroid_distances[np.arange(len(centroid_distances)), assignments.cluster],
        abs=1e-9,
    )
    assert (centroid_distances.argmin(axis=1) == assignments.cluster).mean() >= 0.99
    assert np.square(assignments.distance).sum() <= 1.01 * best_inertia(
        profiles.to_numpy(), 3
    )
    assert centroids.debt_ratio.idxmax() == 2
    assert centroids.revenue[0] > centroids.revenue[1]

    (report_file,) = Path(output_dir, "cluster_report").glob("part-*")
    lines = report_file.read_text().splitlines()
    assert lines[0::8] == [""] * 3
    cluster_sizes = assignments.groupby("cluster").size()
    assert lines[1::8] == [
        f"Cluster {cluster} ({size} companies)"
        for cluster, size in cluster_sizes.items()
    ]
    assert spark.read.csv(f"{output_dir}/cluster_statistics", header=True).count() == 3
    assert spark.read.csv(f"{output_dir}/missing_features", header=True).count() == 10
    assert Output(spark, output_dir).read("projection").count() == len(profiles) + 3


def test_selects_cluster_count_with_highest_silhouette(
    spark, sample_dir, profiles, output_dir, caplog
):
    caplog.set_level(logging.INFO, "ledgerloom.models.kmeans")
    sweep = pd.DataFrame(
        records(segmentation.choose_cluster_count(spark, sample_dir, output_dir))
    ).set_index("k")
    assert list(sweep.index) == list(range(2, 11))
    # All candidates (ten initializations and one merged candidate per k) share each scan.
    assert caplog.records[0].args == (1, 9 * 11) and len(caplog.records) < 9 * 11
    assert all(
        inertia <= 1.05 * best_inertia(profiles.to_numpy(), k)
        for k, inertia in sweep.inertia.items()
    )
    assert list(sweep.index[sweep.chosen]) == [sweep.silhouette.idxmax()]
    assignments = pd.DataFrame(records(Output(spark, output_dir).read("assignments")))
    selected_fit = sweep.loc[assignments.cluster.nunique()]
    exact_scores = brute_force_silhouette(
        profiles.loc[assignments.symbol].to_numpy(), assignments.cluster.to_numpy()
    )
    assert selected_fit.chosen
    assert selected_fit.silhouette == pytest.approx(exact_scores.mean(), abs=0.01)
    assert selected_fit.inertia == pytest.approx(np.square(assignments.distance).sum())


def descend(points, initial_centroids, momentum) -> list[Segmentation]:
    """Run k-means from the initial centroids until convergence and return the fit after each iteration."""
    candidate, fits = Candidate(initial_centroids), []
    while not (fits and fits[-1].has_settled()):
        totals = geometry.cluster_totals(points, [candidate.anchors])
        candidate = candidate.after(
            Segmentation.of_totals(candidate.anchors, totals), momentum
        )
        fits.append(candidate.fit)
    return fits


def test_momentum_reduces_iterations_and_never_increases_inertia():
    rng = np.random.default_rng(3)
    points = rng.normal(size=(5000, 10)) * np.geomspace(1, 0.05, 10)
    initializations = [rng.choice(points, 7, replace=False) for _ in range(10)]
    baseline_runs, momentum_runs = (
        [descend(points, centroids, momentum) for centroids in initializations]
        for momentum in (0, MOMENTUM)
    )
    assert sum(map(len, momentum_runs)) < 0.75 * sum(map(len, baseline_runs))
    assert min(fits[-1].inertia for fits in momentum_runs) <= 1.001 * min(
        fits[-1].inertia for fits in baseline_runs
    )
    for fits in momentum_runs:
        assert np.diff([fit.inertia for fit in fits]).max() <= 1e-6
        assert fits[-1].inertia == pytest.approx(
            np.square(distances(points, fits[-1].centres).min(axis=1)).sum(), 1e-4
        )


def test_momentum_step_that_empties_a_cluster_is_reverted():
    points = np.array([[0.0], [1.0], [9.0], [10.0]])
    previous_fit, empty_cluster_fit = (
        Segmentation.of_totals(centroids, geometry.cluster_totals(points, [centroids]))
        for centroids in (np.array([[2.0], [7.0]]), np.array([[2.0], [70.0]]))
    )
    candidate = Candidate(empty_cluster_fit.anchors, previous_fit, is_ahead=True).after(
        empty_cluster_fit
    )
    assert candidate.fit is previous_fit and not candidate.is_ahead
    assert candidate.anchors.tolist() == [[0.5], [9.5]]


def test_kmeans_recovers_synthetic_clusters(spark):
    rng = np.random.default_rng(2)
    true_labels = np.repeat(range(4), [900, 500, 400, 200])
    points = (
        rng.normal(size=(4, 10))[true_labels] * 3 + rng.normal(size=(2000, 10)) * 0.5
    )
    points[:700] = points[0]
    companies_df = make_cluster_assignments_df(spark, points, true_labels).repartition(
        7
    )
    fits = fit_segmentations(companies_df, [4])
    assert sorted(fits[4].sizes) == [200, 400, 500, 900]
    assert fits[4].inertia == pytest.approx(
        pd.DataFrame(points).groupby(true_labels).transform("var", ddof=0).sum().sum()
    )


@pytest.mark.parametrize("copies", [300, 400])
def test_duplicate_points_are_weighted_by_count(spark, profiles, copies):
    points = np.vstack([profiles, np.tile(profiles.loc["PMX4G"], (copies, 1))])
    fits = fit_segmentations(
        make_cluster_assignments_df(spark, points, [0] * len(points)), [2]
    )
    assert fits[2].inertia <= 1.01 * best_inertia(points, 2)


def test_rare_outliers_form_a_separate_cluster(spark, profiles):
    true_labels = np.repeat(range(3), [25_000, 25_000, 10])
    noise = np.random.default_rng(0).normal(0, 0.02, (len(true_labels), 10))
    points = profiles.loc[["K1L9D", "Q9W4V", "DD7H9"]].to_numpy()[true_labels] + noise
    assert sorted(
        fit_segmentations(make_cluster_assignments_df(spark, points, true_labels), [3])[
            3
        ].sizes
    ) == [10, 25_000, 25_000]


def test_cluster_count_does_not_exceed_distinct_points(spark):
    companies_df = make_cluster_assignments_df(
        spark, np.repeat(np.eye(10)[:2], 3, axis=0), [0] * 6
    ).repartition(9)
    fits = fit_segmentations(companies_df, [2, 3])
    assert list(fits) == [2]
    assert [row.distance for row in assign_clusters(companies_df, fits).collect()] == [
        0
    ] * 6


def test_stored_cluster_silhouette_matches_brute_force(spark, sample_dir):
    members = pd.DataFrame(run_sql_definition("stored_cluster_members", sample_dir))
    exact_scores = brute_force_silhouette(
        members[FEATURES].to_numpy(), members.cluster.to_numpy()
    )
    actual_rows = segments.cluster_silhouette(spark, sample_dir).collect()
    assert {row.cluster: row.companies for row in actual_rows} == members.groupby(
        "cluster"
    ).size().to_dict()
    for row in actual_rows:
        assert row.silhouette == pytest.approx(
            exact_scores.loc[[row.cluster]].mean(), abs=0.01
        )
        assert row.overall_silhouette == pytest.approx(exact_scores.mean(), abs=0.01)


@pytest.mark.parametrize("block_rows", [700, 100_000])
def test_silhouette_is_within_tolerance_with_many_companies_per_cell(
    spark, block_rows, caplog
):
    caplog.set_level(logging.INFO, "ledgerloom.models.silhouette")
    rng = np.random.default_rng(4)
    clusters = np.repeat([-1, 0, 5, 7], [2500, 1500, 3, 1])
    points = rng.standard_t(4, size=(len(clusters), 10)) + clusters[:, None]
    exact_scores = brute_force_silhouette(points, clusters).groupby(level=0).mean()
    actual_df = silhouettes(
        make_cluster_assignments_df(spark, points, clusters), block_rows=block_rows
    )
    assert dict(actual_df.select("cluster", "silhouette").collect()) == pytest.approx(
        exact_scores.to_dict(), abs=0.01
    )
    n_companies, n_cells = caplog.records[-1].args
    # Heavy tails in all ten features are the hard case. With this many cells, the largest cluster spans multiple 700-row blocks.
    assert 2 * 700 < n_cells < n_companies / 2


@pytest.mark.parametrize("n_members", [1, 2, 3, 200])
def test_cell_moments_give_tighter_mean_distance_bounds_than_variance_alone(n_members):
    rng = np.random.default_rng(n_members)
    members = rng.lognormal(0, 0.5, (n_members, 10))
    points = np.vstack([members, members.mean(axis=0), rng.normal(1, 3, (300, 10))])
    offsets = members - members.mean(axis=0)
    squared_norms = np.square(offsets).sum(axis=1)
    moments = (
        members.mean(axis=0),
        offsets.T @ offsets / n_members,
        squared_norms @ offsets / n_members,
        squared_norms.var(),
    )
    cell = geometry.Cells(
        *(
            np.array([value])
            for value in (*moments, squared_norms.max() ** 0.5, *[0] * 4)
        )
    )
    lower, upper = geometry.mean_distance_bounds(points, cell)[:, :, 0]
    mean_distances = distances(points, members).mean(axis=1)
    centroid_distances = distances(points, cell.means)[:, 0]
    assert (lower <= mean_distances + 1e-7).all() and (
        mean_distances <= upper + 1e-7
    ).all()
    assert (upper - lower).sum() <= (
        np.sqrt(centroid_distances**2 + squared_norms.mean()) - centroid_distances
    ).sum() / 3 + 1e-9


@pytest.mark.parametrize("first_outlier", [0, 3000])
def test_silhouette_is_accurate_regardless_of_outlier_symbols(
    spark, profiles, first_outlier
):
    points = np.repeat(
        profiles.loc[["K1L9D", "Q9W4V"]].to_numpy(), [3005, 1000], axis=0
    )
    points[first_outlier : first_outlier + 5] = profiles.loc["DD7H9"]
    clusters = np.repeat([0, 1], [3005, 1000])
    exact_scores = brute_force_silhouette(points, clusters).groupby(level=0).mean()
    actual_df = silhouettes(make_cluster_assignments_df(spark, points, clusters))
    assert dict(actual_df.select("cluster", "silhouette").collect()) == pytest.approx(
        exact_scores.to_dict(), abs=1e-6
    )


def test_cells_are_split_until_tolerance_is_met_with_many_clusters(spark):
    rng = np.random.default_rng(5)
    points = rng.lognormal(0, 2, (1500, 1)) * np.ones(10)
    clusters = rng.geometric(0.1, 1500)
    exact_scores = brute_force_silhouette(points, clusters).groupby(level=0).mean()
    actual_df = silhouettes(
        make_cluster_assignments_df(spark, points, clusters),
        tolerance=0.002,
        block_rows=300,
    )
    assert dict(actual_df.select("cluster", "silhouette").collect()) == pytest.approx(
        exact_scores.to_dict(), abs=0.002
    )


@pytest.mark.parametrize(
    ("clusters", "expected"),
    [
        ([1, 1, 1, 1], [(1, 4, None, None)]),
        ([1, 1, 2, 2], [(1, 2, 0, 0), (2, 2, 0, 0)]),
    ],
)
def test_silhouette_of_identical_points(spark, clusters, expected):
    assert_same_rows(
        silhouettes(
            make_cluster_assignments_df(spark, np.full((4, 10), 0.7), clusters)
        ).drop("k"),
        expected,
    )


def test_single_cluster_ranks_distinguishing_features_by_name(spark):
    statistics_df = create_small_dataframe(
        spark, f"cluster int, companies bigint, {FEATURE_SCHEMA}", [(0, 5, *range(10))]
    )
    ranked_df = distinguishing_features(statistics_df).select(
        "rank", "feature", "others_mean"
    )
    assert_same_rows(
        ranked_df,
        [(rank, name, None) for rank, name in enumerate(sorted(FEATURES)[:5], 1)],
    )


def test_market_map_matches_numpy_svd(spark, sample_dir, profiles):
    _, singular_values, components = np.linalg.svd(
        profiles - profiles.mean(), full_matrices=False
    )
    components = np.array(
        [
            component * np.sign(component[np.abs(component).argmax()])
            for component in components[:2]
        ]
    )
    explained_variance_ratios = (singular_values**2 / (singular_values**2).sum())[:2]
    centroids = pd.DataFrame(
        run_sql_definition("cluster_statistics", sample_dir)
    ).set_index("cluster")[FEATURES]
    expected = [
        (kind, str(point_id), *coordinates, *explained_variance_ratios)
        for kind, points in (("company", profiles), ("centre", centroids))
        for point_id, coordinates in (
            (points - profiles.mean()) @ components.T
        ).iterrows()
    ]
    assert_same_rows(segments.market_map(spark, sample_dir), expected)
