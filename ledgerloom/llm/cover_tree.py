"""A cover tree over integer points that assigns whole subtrees to their nearest centre.

Each node is a ball around one of its points, the routing point. Its children cover its points with balls ``BASE``
times smaller. The first child shares the parent's routing point, and sibling routing points are separated by more than
the smaller radius (Beygelzimer, Kakade and Langford, 2006). Points are stored in tree order, so a subtree is a
contiguous range and its sum is the difference of two prefix sums.

By the triangle inequality, a centre can be pruned for a subtree if its distance to the routing point exceeds the
nearest centre's by more than twice the node's radius. A node with one remaining candidate is assigned as a whole, and
only the other nodes are expanded (following Lang and Schubert, 2024). Traversal is vectorized level by level.
"""

import io
from dataclasses import dataclass, fields

import numpy as np

from ledgerloom.llm.vectors import row_products

BASE = 1.3
LEAF_POINTS = 16

# Distances are square roots of exact integers, so this relative tolerance covers all rounding error.
_MARGIN = 1e-6
_MAX_DISTANCE = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Assignment:
    """Ranges that partition a tree's points, each range's nearest centre, and the number of distances computed."""

    starts: np.ndarray
    sizes: np.ndarray
    centres: np.ndarray
    n_distances: int


@dataclass(frozen=True)
class CoverTree:
    """An array-backed cover tree. Each node spans ``sizes`` points from its routing point at ``starts``, within ``radii``.

    Nodes are numbered in level order from root 0, so ``n_children`` determines the child indices. ``order`` holds each
    point's input index, and ``leaf_distances`` its distance to the routing point of its leaf.
    """

    points: np.ndarray
    order: np.ndarray
    leaf_distances: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray
    n_children: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray, leaf_size: int = LEAF_POINTS) -> "CoverTree":
        """Build a tree from at least one point. Duplicate points share a leaf, even if it exceeds ``leaf_size``."""
        order = np.arange(len(points))
        sq_dists = _squared_distances(points, points[:1])
        starts = np.array([0])
        sizes = np.array([len(points)])
        levels = []
        while len(starts):
            radii = np.sqrt(
                np.maximum.reduceat(
                    sq_dists[_concat_ranges(starts, sizes)], np.cumsum(sizes) - sizes
                )
            )
            parents = np.flatnonzero((sizes > leaf_size) & (radii > 0))
            indices = _concat_ranges(starts[parents], sizes[parents])
            node_ids = np.repeat(parents, sizes[parents])
            child_ids, child_sq_dists = _assign_to_children(
                points[order[indices]],
                node_ids,
                sq_dists[indices],
                (radii[node_ids] / BASE) ** 2,
            )

            child_keys = node_ids * (child_ids.max(initial=0) + 1) + child_ids
            child_order = np.argsort(child_keys, kind="stable")
            order[indices], sq_dists[indices] = (
                order[indices[child_order]],
                child_sq_dists[child_order],
            )
            group_starts = np.flatnonzero(np.diff(child_keys[child_order], prepend=-1))
            levels.append(
                (
                    starts,
                    sizes,
                    radii,
                    np.bincount(node_ids[group_starts], minlength=len(starts)),
                )
            )
            starts = indices[group_starts]
            sizes = np.diff(group_starts, append=len(indices))
        return cls(
            points[order],
            order,
            np.sqrt(sq_dists),
            *map(np.concatenate, zip(*levels, strict=True))
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "CoverTree":
        """Deserialize a tree written by :meth:`to_bytes`."""
        stream = io.BytesIO(data)
        arrays = (np.load(stream) for _ in fields(cls))
        return cls(
            *(
                array.astype(np.float64 if array.dtype.kind == "f" else np.int64)
                for array in arrays
            )
        )

    def to_bytes(self) -> bytes:
        """Serialize the tree, downcasting floats to float32 and integers to the smallest signed dtype that fits."""
        stream = io.BytesIO()
        for array in (getattr(self, field.name) for field in fields(self)):
            dtype = (
                np.float32
                if array.dtype.kind == "f"
                else np.min_scalar_type(-1 - np.abs(array).max(initial=0))
            )
            np.save(stream, array.astype(dtype))
        return stream.getvalue()

    def assign(self, centres: np.ndarray) -> Assignment:
        """Assign each point to its nearest centre, breaking ties by lowest index."""
        first_children = np.cumsum(self.n_children) - self.n_children + 1
        nodes = np.array([0])
        candidates = np.ones((1, len(centres)), bool)
        assigned_ranges, n_distances = [], 0
        while len(nodes):
            starts = self.starts[nodes]
            sizes = self.sizes[nodes]
            n_children = self.n_children[nodes]
            sq_dists = _squared_distances_to_candidates(
                self.points[starts], centres, candidates
            )
            n_distances += np.count_nonzero(candidates)
            distances = np.where(candidates, np.sqrt(sq_dists), np.inf)
            # Lower bound on how far a point must be from the routing point for each centre to be its nearest.
            min_radii = (
                distances * (1 - _MARGIN) - distances.min(axis=1, keepdims=True)
            ) / 2
            candidates = min_radii <= self.radii[nodes, None]
            is_resolved = (candidates.sum(axis=1) == 1) | (self.radii[nodes] == 0)
            assigned_ranges.append(
                (
                    starts[is_resolved],
                    sizes[is_resolved],
                    sq_dists[is_resolved].argmin(axis=1),
                )
            )

            is_leaf = ~is_resolved & (n_children == 0)
            indices = _concat_ranges(starts[is_leaf], sizes[is_leaf])
            point_candidates = (
                np.repeat(min_radii[is_leaf], sizes[is_leaf], axis=0)
                <= self.leaf_distances[indices, None]
            )
            nearest = point_candidates.argmax(axis=1)
            is_ambiguous = point_candidates.sum(axis=1) > 1
            nearest[is_ambiguous] = _squared_distances_to_candidates(
                self.points[indices[is_ambiguous]],
                centres,
                point_candidates[is_ambiguous],
            ).argmin(axis=1)
            n_distances += np.count_nonzero(point_candidates[is_ambiguous])
            assigned_ranges.append((indices, np.ones_like(indices), nearest))

            n_expanded = n_children * ~is_resolved
            nodes = _concat_ranges(first_children[nodes], n_expanded)
            candidates = np.repeat(candidates, n_expanded, axis=0)
        return Assignment(
            *map(np.concatenate, zip(*assigned_ranges, strict=True)), n_distances
        )

    def totals(self, centres: np.ndarray) -> np.ndarray:
        """Return one row per centre: the sum of its assigned points, followed by their count."""
        assignment = self.assign(centres)
        prefix_sums = np.cumulative_sum(self.points, axis=0, include_initial=True)
        subtotals = np.column_stack(
            [
                prefix_sums[assignment.starts + assignment.sizes]
                - prefix_sums[assignment.starts],
                assignment.sizes,
            ]
        )
        totals = np.zeros((len(centres), subtotals.shape[1]), np.int64)
        np.add.at(totals, assignment.centres, subtotals)
        return totals

    def nearest(self, centres: np.ndarray) -> np.ndarray:
        """Return the index of each point's nearest centre, in input order."""
        assignment = self.assign(centres)
        nearest = np.empty(len(self.points), np.int64)
        nearest[self.order[_concat_ranges(assignment.starts, assignment.sizes)]] = (
            np.repeat(assignment.centres, assignment.sizes)
        )
        return nearest


def _assign_to_children(
    points: np.ndarray, node_ids: np.ndarray, sq_dists: np.ndarray, sq_radii: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each point's child index within its node and its squared distance to that child's routing point.

    The cover is greedy: the node's own routing point covers all points within ``sq_radii``, then the first uncovered
    point becomes the next routing point, until none remain.
    """
    child_ids = np.zeros(len(points), np.int64)
    sq_dists = sq_dists.copy()
    uncovered = np.flatnonzero(sq_dists > sq_radii)
    while len(uncovered):
        group_starts = np.flatnonzero(np.diff(node_ids[uncovered], prepend=-1))
        routing_points = np.repeat(
            points[uncovered[group_starts]],
            np.diff(group_starts, append=len(uncovered)),
            axis=0,
        )
        sq_dists[uncovered] = child_sq_dists = _squared_distances(
            points.take(uncovered, axis=0), routing_points
        )
        child_ids[uncovered] += 1
        uncovered = uncovered[child_sq_dists > sq_radii[uncovered]]
    return child_ids, sq_dists


def _squared_distances_to_candidates(
    points: np.ndarray, centres: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Compute exact squared distances to each point's candidate centres. Other centres get ``_MAX_DISTANCE``."""
    rows, columns = np.nonzero(candidates)
    sq_dists = np.full(candidates.shape, _MAX_DISTANCE)
    sq_dists[candidates] = _squared_distances(
        points.take(rows, axis=0), centres.take(columns, axis=0)
    )
    return sq_dists


def _squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    diffs = points - others
    return row_products(diffs, diffs)


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + size)`` into one index array."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
