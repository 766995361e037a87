"""Exact inner-product search that prunes most pairs using per-segment means and standard deviations.

Over a segment of m components, ``a . x = m * mean(a) * mean(x) + (a - mean(a)) . (x - mean(x))``, and by the
Cauchy-Schwarz inequality the second term is at most ``m * std(a) * std(x)`` in absolute value. Summing over all
segments gives lower and upper bounds on the score, and splitting the segments further can only tighten them.
Candidate pairs are pruned at progressively finer levels, and only the remaining ones are scored exactly.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

from ledgerloom.llm.vectors import row_products

# Number of sub-segments per segment at each level, down to segments of two components.
FAN_OUT = 4

_INITIAL_BATCH_ROWS = 64
_MAX_BATCH_ROWS = 4096
_COMPONENTS_PER_BATCH = 2**17


@dataclass(frozen=True)
class Summarized:
    """Integer vectors with per-segment means and standard deviations, from the coarsest level to the finest.

    Both statistics are scaled by the square root of the segment length, so bounds reduce to inner products.
    """

    vectors: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Summarized":
        """Compute the segment statistics for every level.

        Each level gets an extra deviation column, a small fraction of the norm, to cover all rounding errors.
        """
        n_rows, dim = vectors.shape
        rounding_margin = np.sqrt(
            row_products(vectors, vectors)
            * (4 * (dim + 8) * float(np.finfo(np.float32).eps))
        )
        levels, segment_length = [], 2
        while segment_length < dim or not levels:
            n_segments = -(-dim // segment_length)
            padded = np.pad(vectors, ((0, 0), (0, n_segments * segment_length - dim)))
            segments = (
                padded.reshape(n_rows, n_segments, segment_length) * segment_length**0.5
            )
            deviations = np.column_stack([segments.std(axis=2), rounding_margin])
            levels.insert(
                0,
                (
                    segments.mean(axis=2).astype(np.float32),
                    deviations.astype(np.float32),
                ),
            )
            segment_length *= FAN_OUT
        return cls(vectors, levels)

    def __getitem__(self, rows: slice) -> "Summarized":
        return Summarized(
            self.vectors[rows],
            [(means[rows], deviations[rows]) for means, deviations in self.levels],
        )

    def bounds(
        self, other: "Summarized", rows: np.ndarray, level: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper score bounds for each vector against each of the given ``rows`` of ``other``."""
        (means, deviations), (other_means, other_deviations) = (
            self.levels[level],
            other.levels[level],
        )
        centre = means @ other_means[rows].T
        radius = deviations @ other_deviations[rows].T
        return centre - radius, centre + radius


class BandSearch:
    """Top-k search for the ``size`` highest-scoring rows in each score band of each anchor.

    ``lower_bounds`` and ``upper_bounds`` are inclusive, with one row per anchor and one column per band. Ties go to
    the earlier row. ``n_open`` counts the candidate pairs that reached each level, followed by the number scored.
    """

    def __init__(
        self,
        anchors: Summarized,
        lower_bounds: np.ndarray,
        upper_bounds: np.ndarray,
        size: int,
    ):
        self._anchors = anchors
        self._floors = lower_bounds.copy()
        self._highs = upper_bounds
        self._size = size
        self._best = np.empty((3, 0), np.int64)
        self.n_open = np.zeros(len(anchors.levels) + 1, np.int64)

    def run(
        self, rows: Summarized, is_eligible: Callable[[slice], np.ndarray]
    ) -> tuple[np.ndarray, ...]:
        """Return the anchor, band, row and score of each match. ``is_eligible`` marks the allowed pairs in a row slice."""
        for batch in _growing_slices(len(rows.vectors)):
            anchor_indices, row_indices = self._open_pairs(
                rows[batch], is_eligible(batch)
            )
            self._admit(
                anchor_indices,
                batch.start + row_indices,
                self._scores(anchor_indices, rows.vectors[batch], row_indices),
            )
        bands, row_indices, scores = self._best
        return *np.divmod(bands, self._highs.shape[1]), row_indices, scores

    def _open_pairs(
        self, rows: Summarized, is_candidate: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_active_band = self._floors <= self._highs
        min_score = np.where(is_active_band, self._floors, np.inf).min(
            axis=1, keepdims=True
        )
        max_score = np.where(is_active_band, self._highs, -np.inf).max(
            axis=1, keepdims=True
        )
        row_indices = np.arange(len(rows.vectors))
        for level in range(len(rows.levels)):
            self.n_open[level] += np.count_nonzero(is_candidate)
            if not (has_candidates := is_candidate.any(axis=0)).all():
                row_indices = row_indices[has_candidates]
                is_candidate = is_candidate[:, has_candidates]
            lower_bounds, upper_bounds = self._anchors.bounds(rows, row_indices, level)
            is_candidate = (
                is_candidate & (upper_bounds >= min_score) & (lower_bounds <= max_score)
            )
        anchor_indices, columns = np.nonzero(is_candidate)
        return anchor_indices, row_indices[columns]

    def _scores(
        self, anchor_indices: np.ndarray, vectors: np.ndarray, row_indices: np.ndarray
    ) -> np.ndarray:
        self.n_open[-1] += len(anchor_indices)
        scores = np.empty(len(anchor_indices), np.int64)
        batch_size = _COMPONENTS_PER_BATCH // (vectors.shape[1] + 1) + 1
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(anchor_indices), batch_size)
        ):
            scores[batch] = row_products(
                self._anchors.vectors[anchor_indices[batch]],
                vectors[row_indices[batch]],
            )
        return scores

    def _admit(
        self, anchor_indices: np.ndarray, row_indices: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge scored pairs into each band's top k. Once a band is full, later rows must exceed its lowest score."""
        in_band = (self._floors[anchor_indices] <= scores[:, None]) & (
            scores[:, None] <= self._highs[anchor_indices]
        )
        pairs, bands = np.nonzero(in_band)
        matches = np.hstack(
            [
                self._best,
                [
                    anchor_indices[pairs] * self._highs.shape[1] + bands,
                    row_indices[pairs],
                    scores[pairs],
                ],
            ]
        )
        matches = matches[:, np.lexsort((matches[1], -matches[2], matches[0]))]
        ranks = np.arange(1, matches.shape[1] + 1) - np.searchsorted(
            matches[0], matches[0]
        )
        full_bands, _, cutoff_scores = matches[:, ranks == self._size]
        self._floors.flat[full_bands] = cutoff_scores + 1
        self._best = matches[:, ranks <= self._size]


def _growing_slices(n_rows: int) -> Iterator[slice]:
    """Yield slices of increasing size, so the pruning thresholds rise before most rows are scanned."""
    start = 0
    while start < n_rows:
        end = start + min(max(start, _INITIAL_BATCH_ROWS), _MAX_BATCH_ROWS)
        yield slice(start, end)
        start = end
