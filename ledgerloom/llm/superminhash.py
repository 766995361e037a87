"""Vectorized SuperMinHash signatures (Ertl, 2017) and LSH banding.

Each element assigns the ranks 0 to m - 1 to the m slots using its own random permutation, and adds a random
fraction to each. A slot keeps its minimum value, so two sets match in a slot with probability equal to their Jaccard
similarity. An element with a low rank in one slot has higher ranks in the others, which correlates the slots
negatively and lowers the variance to about half that of MinHash when the sets are no larger than the signature.
"""

import math

import numpy as np

from ledgerloom.llm.words import STRIDE, splitmix64_finalize

EMPTY = np.iinfo(np.uint64).max
FRACTION_BITS = 40
_PICK_BITS = 64 - FRACTION_BITS


def signatures(offsets: np.ndarray, elements: np.ndarray, n_slots: int) -> np.ndarray:
    """Compute a signature of ``n_slots`` values for each set of 64-bit elements. Empty sets get ``EMPTY`` in every slot.

    Ranks are processed in ascending order, each advancing every element's Fisher-Yates shuffle by one step. A set
    stops early once all its slots are filled, since higher ranks cannot lower a minimum: n elements cost O(n + m log m).
    """
    result = np.full((len(offsets) - 1, n_slots), EMPTY)
    seeds, set_indices = elements.view(np.uint64), np.repeat(
        np.arange(len(result)), np.diff(offsets)
    )
    is_active = np.diff(offsets) > 0

    def update_slots(slots: np.ndarray, values: np.ndarray) -> np.ndarray:
        np.minimum.at(result.ravel(), set_indices * n_slots + slots, values)
        is_active[is_active] = result[is_active].max(axis=1) == EMPTY
        return np.flatnonzero(is_active[set_indices])

    # Rank 0 needs no stored permutation, and large sets finish at this rank.
    swap_indices, values = draw(seeds, 0, n_slots)
    remaining = update_slots(swap_indices, values)
    permutations = np.tile(
        np.arange(n_slots, dtype=np.min_scalar_type(n_slots)), len(remaining)
    )
    seeds, set_indices, row_offsets = (
        seeds[remaining],
        set_indices[remaining],
        np.arange(len(remaining)) * n_slots,
    )
    permutations[row_offsets + swap_indices[remaining]] = 0

    for rank in range(1, n_slots):
        if not len(seeds):
            break
        swap_indices, values = draw(seeds, rank, n_slots)
        slots = permutations[row_offsets + swap_indices]
        permutations[row_offsets + swap_indices] = permutations[row_offsets + rank]
        remaining = update_slots(slots, values)
        seeds, set_indices, row_offsets = (
            seeds[remaining],
            set_indices[remaining],
            row_offsets[remaining],
        )
    return result


def draw(seeds: np.ndarray, rank: int, n_slots: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's next Fisher-Yates swap index (at least ``rank``) and its fixed-point slot value."""
    bits = splitmix64_finalize(seeds + (rank + 1) * STRIDE % 2**64)
    swap_indices = rank + (
        (bits & (2**_PICK_BITS - 1)) * (n_slots - rank) >> _PICK_BITS
    )
    return swap_indices.view(np.int64), bits >> _PICK_BITS | rank << FRACTION_BITS


def band_count(threshold: float, band_width: int, miss_rate: float) -> int:
    """Return the number of bands needed for a false negative rate of at most ``miss_rate`` at ``threshold``."""
    return (
        math.ceil(math.log(miss_rate) / math.log1p(-(threshold**band_width)))
        if threshold < 1
        else 1
    )


def band_keys(signature_rows: np.ndarray, band_width: int) -> np.ndarray:
    """Hash each band's index and its ``band_width`` consecutive slots into an LSH bucket key."""
    keys = np.arange(signature_rows.shape[1] // band_width, dtype=np.uint64) * STRIDE
    for slot in range(band_width):
        keys = splitmix64_finalize(keys ^ signature_rows[:, slot::band_width])
    return keys.view(np.int64)
