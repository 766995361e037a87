"""K-means segmentation of companies: fit several initializations together and keep the best for each ``k``.

Each initialization runs MLlib's k-means|| on all rows with far more clusters than requested, then reduces those
weighted clusters to each ``k`` with k-means++. Random sampling can easily miss a small outlying group, so each ``k``
gets one extra candidate built with Ward linkage. All candidates run Lloyd's algorithm together: an iteration is a
single scan of the features, regardless of how many candidates are still active. Scans dominate the cost, so centre
updates use momentum to speed up convergence.
"""

import logging
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ledgerloom.figures import COMPANY_FEATURES
from ledgerloom.functions import geometry
from ledgerloom.models.layout import repartition_deterministically
from ledgerloom.session import run_concurrently

logger = logging.getLogger(__name__)

NUM_STARTS = 10
MAX_ITERATIONS = 300
SEED = 42
# A fit has converged when an iteration reduces its inertia by less than this fraction.
TOLERANCE = 1e-5
SPARE_CLUSTERS = 40
# Fraction of a centre's last update used to extrapolate its next position.
MOMENTUM = 0.7

_MIN_ROWS_PER_TASK = 20_000


@dataclass(frozen=True)
class Segmentation:
    """A clustering that assigns companies to the nearest of ``anchors``; ``centres`` are the exact cluster means."""

    anchors: np.ndarray
    centres: np.ndarray
    sizes: np.ndarray
    inertia: float

    @classmethod
    def of_totals(cls, anchors: np.ndarray, totals: np.ndarray) -> "Segmentation":
        """Build a segmentation from the output of :func:`geometry.cluster_totals`, dropping empty clusters."""
        anchors = anchors[totals[:, 0] > 0]
        totals = totals[totals[:, 0] > 0]
        sizes = totals[:, 0]
        centres = totals[:, 2:] / totals[:, :1]
        inertia = totals[:, 1].sum() - sizes @ np.square(centres).sum(axis=1)
        return cls(anchors, centres, sizes, max(float(inertia), 0.0))

    def has_settled(self) -> bool:
        """Check for convergence: moving the anchors to the centres would reduce inertia only negligibly."""
        improvement = self.sizes @ np.square(self.centres - self.anchors).sum(axis=1)
        return improvement <= TOLERANCE * self.inertia or np.allclose(
            self.centres, self.anchors, rtol=1e-12, atol=0
        )

    def reduced(self, k: int, rng: np.random.Generator) -> np.ndarray:
        """Reduce the size-weighted centres to at most ``k`` centres using k-means++ and Lloyd's algorithm."""
        initial_centres = []
        min_sq_distances = np.full(len(self.sizes), np.inf)
        while len(initial_centres) < k and min_sq_distances.any():
            sampling_weights = self.sizes * (min_sq_distances if initial_centres else 1)
            initial_centres.append(
                rng.choice(self.centres, p=sampling_weights / sampling_weights.sum())
            )
            min_sq_distances = np.minimum(
                min_sq_distances,
                np.square(self.centres - initial_centres[-1]).sum(axis=1),
            )
        centres = np.array(initial_centres)
        for _ in self.sizes:
            assignments = geometry.squared_distances(self.centres, centres).argmin(
                axis=1
            )
            weights = (assignments == np.unique(assignments)[:, None]) * self.sizes
            previous = centres
            centres = weights @ self.centres / weights.sum(axis=1, keepdims=True)
            if np.array_equal(previous, centres):
                break
        return centres

    def coarsened(self) -> Iterator["Segmentation"]:
        """Yield segmentations from the current size down to two clusters, merging one pair at a time by Ward linkage."""
        centres = self.centres
        sizes = self.sizes
        inertia = self.inertia
        while len(sizes) > 1:
            yield Segmentation(centres, centres, sizes, inertia)
            merge_costs = geometry.squared_distances(centres, centres) / np.add.outer(
                1 / sizes, 1 / sizes
            )
            np.fill_diagonal(merge_costs, np.inf)
            pair = list(divmod(merge_costs.argmin(), len(sizes)))
            centres = np.vstack(
                [
                    np.delete(centres, pair, axis=0),
                    np.average(centres[pair], 0, sizes[pair]),
                ]
            )
            sizes = np.append(np.delete(sizes, pair), sizes[pair].sum())
            inertia = inertia + merge_costs.min()

    def renumbered(self) -> "Segmentation":
        """Order clusters by descending revenue, with the highest debt ratio last, so cluster ids are interpretable."""
        debt, revenue = (
            self.centres[:, COMPANY_FEATURES.index(name)]
            for name in ("debt_ratio", "revenue")
        )
        order = sorted(
            range(len(debt)),
            key=lambda cluster: (cluster == debt.argmax(), -revenue[cluster]),
        )
        return Segmentation(
            self.anchors[order], self.centres[order], self.sizes[order], self.inertia
        )


@dataclass(frozen=True)
class Candidate:
    """The state of one k-means run: the ``anchors`` to evaluate next and the best ``fit`` so far."""

    anchors: np.ndarray
    fit: Segmentation | None = None
    is_ahead: bool = False

    def after(self, new_fit: Segmentation, momentum: float = MOMENTUM) -> "Candidate":
        """Return the state for the next iteration.

        A momentum step that fails to reduce inertia or empties a cluster is rolled back, so inertia never increases.
        """
        if (
            self.fit
            and len(new_fit.sizes) == len(self.fit.sizes)
            and new_fit.inertia < self.fit.inertia
        ):
            return Candidate(
                new_fit.centres + momentum * (new_fit.centres - self.fit.centres),
                new_fit,
                True,
            )
        accepted_fit = self.fit if self.is_ahead else new_fit
        return Candidate(accepted_fit.centres, accepted_fit)


def fit_segmentations(
    features: DataFrame,
    cluster_counts: Iterable[int],
    *,
    starts: int = NUM_STARTS,
    max_iterations: int = MAX_ITERATIONS,
    seed: int = SEED,
) -> dict[int, Segmentation]:
    """Return the lowest-inertia fit for each requested ``k`` between 2 and the number of distinct feature vectors.

    All scans read one cached copy of the features. Only centres and sizes are collected to the driver.
    """
    spark = features.sparkSession
    n_rows = features.count()
    k_values = [k for k in cluster_counts if k <= n_rows]
    if not k_values:
        return {}
    points_df = repartition_deterministically(
        features.select("symbol", *COMPANY_FEATURES),
        "symbol",
        n_rows,
        _MIN_ROWS_PER_TASK,
    )
    points_df = (
        VectorAssembler(inputCols=list(COMPANY_FEATURES), outputCol="features")
        .transform(points_df)
        .persist()
    )

    def init_centres(run_index: int) -> np.ndarray:
        # Unlike the block solver, the row solver handles an initialization with fewer than k distinct points.
        estimator = KMeans(
            k=max(k_values) + SPARE_CLUSTERS,
            seed=seed + run_index,
            maxIter=0,
            solver="row",
        )
        return np.array(estimator.fit(points_df).clusterCenters())

    try:
        initial_fits = _evaluate_candidates(
            points_df,
            run_concurrently(
                spark,
                *(partial(init_centres, run_index) for run_index in range(starts)),
            ),
        )
        ward_fits = _select_best_per_k(
            coarse for fit in initial_fits for coarse in fit.coarsened()
        )
        rng = np.random.default_rng(seed)
        active = [
            Candidate(fit.reduced(k, rng)) for fit in initial_fits for k in k_values
        ]
        active += [Candidate(ward_fits[k].centres) for k in k_values if k in ward_fits]
        best_by_k: dict[int, Segmentation] = {}
        for iteration in range(1, max_iterations + 1):
            logger.info("Scan %d moves %d candidates", iteration, len(active))
            updated = list(
                map(
                    Candidate.after,
                    active,
                    _evaluate_candidates(
                        points_df, [candidate.anchors for candidate in active]
                    ),
                )
            )
            finished_fits = [
                candidate.fit
                for candidate in updated
                if candidate.fit.has_settled() or iteration == max_iterations
            ]
            best_by_k = _select_best_per_k([*best_by_k.values(), *finished_fits])
            if not (
                active := [
                    candidate
                    for candidate in updated
                    if not candidate.fit.has_settled()
                ]
            ):
                break
    finally:
        points_df.unpersist()
    return {k: best_by_k[k].renumbered() for k in k_values if k in best_by_k}


def assign_clusters(
    features: DataFrame, segmentations: Mapping[int, Segmentation]
) -> DataFrame:
    """Return one row per company and ``k``, with its features, ``cluster`` and ``distance`` to the cluster centre."""
    points_df = features.select("symbol", *COMPANY_FEATURES)
    schema = StructType(
        [*points_df.schema, *StructType.fromDDL("k int, cluster int, distance double")]
    )
    fits = [(k, fit.anchors, fit.centres) for k, fit in segmentations.items()]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = np.column_stack(batch.columns[1:])
            for k, anchors, centres in fits:
                clusters, distances = geometry.find_nearest_centres(
                    points, anchors, centres
                )
                assignment_cols = (
                    np.full(len(batch), k, np.int32),
                    clusters.astype(np.int32),
                    distances,
                )
                yield pa.record_batch(
                    [*batch.columns, *assignment_cols], names=schema.names
                )

    return points_df.mapInArrow(assign, schema)


def _select_best_per_k(candidates: Iterable[Segmentation]) -> dict[int, Segmentation]:
    return {
        len(fit.sizes): fit for fit in sorted(candidates, key=lambda fit: -fit.inertia)
    }


def _evaluate_candidates(
    points_df: DataFrame, candidates: Sequence[np.ndarray]
) -> list[Segmentation]:
    """Compute a segmentation for each set of anchors in one scan. Tasks shuffle only per-anchor partial sums."""
    end_offsets = np.cumsum([len(anchors) for anchors in candidates])
    shape = end_offsets[-1], 2 + len(COMPANY_FEATURES)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sums = np.zeros(shape)
        for batch in batches:
            partial_sums += geometry.cluster_totals(
                np.column_stack(batch.columns), candidates
            )
        yield pa.record_batch(
            {"place": np.arange(partial_sums.size), "total": partial_sums.ravel()}
        )

    partial_sums_df = points_df.select(*COMPANY_FEATURES).mapInArrow(
        aggregate_partition, "place long, total double"
    )
    totals = (
        partial_sums_df.groupBy("place")
        .sum("total")
        .toArrow()
        .sort_by("place")[1]
        .to_numpy()
        .reshape(shape)
    )
    return list(map(Segmentation.of_totals, candidates, np.split(totals, end_offsets)))
