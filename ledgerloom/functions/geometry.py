"""NumPy helpers for clustering tasks: distances from batches of company feature vectors to centres or cells."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np

# Small enough for the intermediate arrays to fit in the CPU cache.
_DISTANCES_PER_BATCH = 2**14
_MIN_POINTS_PER_BATCH = 16


@dataclass(frozen=True)
class Cells:
    """Summary statistics for cells, which are groups of points within a single cluster.

    ``clusters`` holds each cell's cluster, and ``is_split`` flags clusters that also have cells outside this set.
    With ``u`` a point's offset from its cell mean, ``skews`` holds the mean of ``|u|^2 u``, ``spreads`` the variance
    of ``|u|^2`` and ``radii`` the maximum ``|u|`` for each cell.
    """

    means: np.ndarray
    covariances: np.ndarray
    skews: np.ndarray
    spreads: np.ndarray
    radii: np.ndarray
    sizes: np.ndarray
    clusters: np.ndarray
    cluster_sizes: np.ndarray
    is_split: np.ndarray

    @cached_property
    def traces(self) -> np.ndarray:
        """Trace of each cell's covariance matrix, equal to the mean of ``|u|^2``."""
        return np.trace(self.covariances, axis1=1, axis2=2)

    @cached_property
    def square_form(self) -> np.ndarray:
        """Coefficients of ``[x, |x|^2, 1]`` in the squared distance from a point ``x`` to each cell mean."""
        return np.vstack(
            [
                -2 * self.means.T,
                np.ones(len(self.means)),
                np.square(self.means).sum(axis=1),
            ]
        )

    @cached_property
    def variance_form(self) -> np.ndarray:
        """Coefficients of ``[x_i * x_j, x, 1]`` in the per-cell variance of squared distances from a point ``x``."""
        row_idx, col_idx = _upper_triangle_indices(self.means.shape[1])
        cov_dot_mean = np.einsum("cij,cj->ci", self.covariances, self.means)
        quadratic = self.covariances[:, row_idx, col_idx] * np.where(
            row_idx == col_idx, 4, 8
        )
        constant = (
            4 * (self.means * (cov_dot_mean + self.skews)).sum(axis=1) + self.spreads
        )
        return np.vstack(
            [quadratic.T, -4 * (2 * cov_dot_mean + self.skews).T, constant]
        )


def iter_point_batches(n_points: int, n_targets: int) -> Iterator[slice]:
    """Yield slices that batch the points so that each batch's distance matrix stays small."""
    batch_size = max(_DISTANCES_PER_BATCH // n_targets, _MIN_POINTS_PER_BATCH)
    return (
        slice(start, start + batch_size) for start in range(0, n_points, batch_size)
    )


def squared_distances(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances with a single matrix multiplication."""
    squared_norm_sums = np.square(points).sum(axis=1)[:, None] + np.square(targets).sum(
        axis=1
    )
    return np.maximum(squared_norm_sums - 2 * points @ targets.T, 0)


def find_nearest_centres(
    points: np.ndarray, anchors: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest anchor and the point's distance to the centre at that index.

    Ties go to the lowest index. Differences are computed per coordinate, so a point equal to its centre has a
    distance of exactly 0.
    """
    nearest = sum(
        np.square(coord[:, None] - anchor_coord)
        for coord, anchor_coord in zip(points.T, anchors.T, strict=True)
    ).argmin(1)
    return nearest, np.sqrt(sum(np.square(points - centres[nearest]).T))


def cluster_totals(points: np.ndarray, centre_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the count, sum of squared norms and vector sum of the points assigned to each centre in each set."""
    point_stats = np.column_stack(
        [np.ones(len(points)), np.square(points).sum(axis=1), points]
    )
    memberships = (
        (np.square(centres).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
        == np.arange(len(centres))[:, None]
        for centres in centre_sets
    )
    return np.vstack([is_member @ point_stats for is_member in memberships])


def mean_distance_bounds(points: np.ndarray, cells: Cells) -> np.ndarray:
    """Compute lower and upper bounds on the mean distance from each point to the members of each cell.

    The moments give the exact mean and variance of the squared distance, and the radius gives its range. Under these
    constraints, the expected square root is minimized and maximized by the two-point distributions with a support
    point at either end of the range (Karlin and Studden, 1966). Both bounds are exact for a cell of identical points.
    """
    row_idx, col_idx = _upper_triangle_indices(points.shape[1])
    ones = np.ones(len(points))
    squared_dists = np.maximum(
        np.column_stack([points, np.square(points).sum(axis=1), ones])
        @ cells.square_form,
        0,
    )
    # The variance is a quadratic form in the point, so it can also be computed as a matrix product.
    variance = (
        np.column_stack([points[:, row_idx] * points[:, col_idx], points, ones])
        @ cells.variance_form
    )
    np.maximum(variance, 0, out=variance)
    mean = squared_dists + cells.traces
    centroid_dist = np.sqrt(squared_dists, out=squared_dists)
    rms_dist = np.sqrt(mean)
    bounds = np.empty((2, *mean.shape))
    np.maximum(centroid_dist - cells.radii, 0, out=bounds[0])
    np.add(centroid_dist, cells.radii, out=bounds[1])
    # Convert each range endpoint to its bound in place. Undefined (NaN) bounds fall back to ``rms_dist``.
    with np.errstate(divide="ignore", invalid="ignore"):
        for bound in bounds:
            span = mean - np.square(bound)
            offset = variance / span
            support_point = mean + offset
            np.sqrt(np.maximum(support_point, 0, out=support_point), out=support_point)
            span += offset
            bound -= support_point
            bound *= np.divide(offset, span, out=offset)
            bound += support_point
            np.maximum(np.fmin(bound, rms_dist, out=bound), centroid_dist, out=bound)
    return bounds


def distance_bound_contributions(
    points: np.ndarray, clusters: np.ndarray, cells: Cells
) -> tuple[np.ndarray, dict[str, np.ndarray], np.ndarray]:
    """Compute the contributions of ``cells`` to the bounds on each point's mean distance to a cluster.

    ``cells`` must be sorted by cluster. Each point gets a contribution for its own cluster (unless it is a singleton),
    for each split cluster, and for the unsplit clusters that may be the nearest. Returns the point index of each
    contribution, the contributions, and each cell's total gap between the upper and lower bounds.
    """
    cluster_ids, starts = np.unique(cells.clusters, return_index=True)
    sizes = cells.cluster_sizes[starts]
    is_split = cells.is_split[starts]
    batch_results = []
    errors = np.zeros(len(cells.sizes))
    for batch in iter_point_batches(len(points), len(cells.sizes)):
        sums = mean_distance_bounds(points[batch], cells) * cells.sizes
        errors += np.abs(sums[1] - sums[0]).sum(axis=0)
        is_own = clusters[batch, None] == cluster_ids
        means = np.add.reduceat(sums, starts, axis=2) / np.maximum(sizes - is_own, 1)
        nearest = means.min(
            axis=2, where=~is_own & ~is_split, initial=np.inf, keepdims=True
        )
        is_needed = np.where(
            is_own, sizes > 1, is_split | (means == nearest).any(axis=0)
        )
        rows, columns = np.nonzero(is_needed)
        batch_results.append(
            (
                batch.start + rows,
                is_own[is_needed],
                cluster_ids[columns],
                *means[:, is_needed],
            )
        )
    rows, *contributions = map(np.concatenate, zip(*batch_results, strict=True))
    return (
        rows,
        dict(zip(("is_own", "piece", "low", "high"), contributions, strict=True)),
        errors,
    )


@cache
def _upper_triangle_indices(n_coordinates: int) -> tuple[np.ndarray, np.ndarray]:
    return np.triu_indices(n_coordinates)
