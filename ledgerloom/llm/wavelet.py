"""Wavelet matrix (Claude, Navarro and Ordóñez, 2015): a sequence stored as one bit plane per bit of its codes.

Each plane holds one bit of every code, most significant first, and the codes are stably sorted by that bit to build
the next plane. Rank and select map positions between adjacent planes, so accessing, counting and locating a token
take one step per plane without decoding the sequence.
"""

from dataclasses import dataclass

import numpy as np

BLOCK_BITS = 512
_BLOCK_WORDS = BLOCK_BITS // 64
_SELECTS_PER_BATCH = 2**16


class BitPlane:
    """A packed bit vector with a rank directory holding the number of set bits before each 512-bit block."""

    def __init__(self, packed: np.ndarray, length: int):
        self.blocks = packed.view("<u8").reshape(-1, _BLOCK_WORDS)
        self.length = length
        popcounts = np.bitwise_count(self.blocks).sum(axis=1, dtype=np.int64)
        self._ones_before = np.cumsum(popcounts) - popcounts
        self.n_zeros = length - int(popcounts.sum())

    @staticmethod
    def packed_bytes(length: int) -> int:
        """Return the packed size in bytes, padded to whole blocks with room for a rank query at ``length``."""
        return (length // BLOCK_BITS + 1) * BLOCK_BITS // 8

    @classmethod
    def of(cls, bits: np.ndarray) -> "BitPlane":
        """Build a bit plane from a boolean array."""
        packed = np.packbits(bits, bitorder="little")
        return cls(
            np.pad(packed, (0, cls.packed_bytes(len(bits)) - len(packed))), len(bits)
        )

    def unpacked(self) -> np.ndarray:
        """Return all bits as a boolean array."""
        return np.unpackbits(
            self.blocks.view(np.uint8), count=self.length, bitorder="little"
        ).view(bool)

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self.blocks.view(np.uint8).ravel()[positions >> 3] >> (positions & 7) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block, offset = np.divmod(positions, BLOCK_BITS)
        widths = np.clip(offset[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64).astype(
            np.uint64
        )
        masks = np.where(
            widths == 64, ~np.uint64(0), (np.uint64(1) << (widths & 63)) - 1
        )
        return self._ones_before[block] + np.bitwise_count(
            self.blocks[block] & masks
        ).sum(axis=1, dtype=np.int64)

    def select(self, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of ``bit`` with the given zero-based ranks."""
        block_ranks = (
            self._ones_before
            if bit
            else BLOCK_BITS * np.arange(len(self.blocks)) - self._ones_before
        )
        block = np.searchsorted(block_ranks, ranks, side="right") - 1
        words = self.blocks[block] if bit else ~self.blocks[block]
        word, ranks = _locate(np.bitwise_count(words), ranks - block_ranks[block])
        selected_words = np.take_along_axis(words, word[:, None], axis=1)
        offset, _ = _locate(
            np.unpackbits(selected_words.view(np.uint8), axis=1, bitorder="little"),
            ranks,
        )
        return BLOCK_BITS * block + 64 * word + offset

    def descend(self, bits: np.ndarray | bool, positions: np.ndarray) -> np.ndarray:
        """Map positions to the next plane, given their codes' bits in this plane."""
        ranks = self.rank(positions)
        return np.where(bits, self.n_zeros + ranks, positions - ranks)


@dataclass(frozen=True)
class WaveletMatrix:
    """An indexed token sequence. A token's code is its index in ``alphabet``.

    The alphabet lists only tokens that occur, by descending frequency. This minimizes the number of planes and
    keeps the high-order planes sparse.
    """

    alphabet: np.ndarray
    planes: list[BitPlane]

    @staticmethod
    def plane_count(n_distinct: int) -> int:
        """Return the number of bits per code."""
        return max(1, (n_distinct - 1).bit_length())

    @classmethod
    def of(cls, tokens: np.ndarray) -> "WaveletMatrix":
        """Build a wavelet matrix from a sequence of token ids."""
        counts = np.bincount(tokens)
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        token_to_code = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        token_to_code[alphabet] = np.arange(len(alphabet))
        codes, planes = token_to_code[tokens], []
        for shift in reversed(range(cls.plane_count(len(alphabet)))):
            bits = (codes & (1 << shift)) != 0
            planes.append(BitPlane.of(bits))
            codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])
        return cls(alphabet.astype("<u4"), planes)

    def __len__(self) -> int:
        return self.planes[0].length

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token at each position."""
        codes = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.at(positions)
            codes = codes << 1 | bits
            positions = plane.descend(bits, positions)
        return self.alphabet[codes]

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of a token in the range ``[start, end)``."""
        return len(self._bottom_range(token, start, len(self) if end is None else end))

    def occurrences(self, token: int) -> np.ndarray:
        """Return all positions of a token in ascending order."""
        bottom_range = self._bottom_range(token, 0, len(self))
        matches = [np.zeros(0, np.int64)]
        for start in bottom_range[::_SELECTS_PER_BATCH]:
            positions = np.arange(
                start, min(start + _SELECTS_PER_BATCH, bottom_range.stop)
            )
            for plane, bit in reversed(self._path(token)):
                positions = plane.select(bit, positions - plane.n_zeros * bit)
            matches.append(positions)
        return np.concatenate(matches)

    def tokens(self) -> np.ndarray:
        """Decode the full sequence. Inverting each plane's sort is much faster than accessing every position."""
        codes = np.zeros(len(self), np.min_scalar_type(len(self.alphabet)))
        for shift, plane in enumerate(reversed(self.planes)):
            bits = plane.unpacked()
            restored_codes = np.empty_like(codes)
            restored_codes[np.flatnonzero(~bits)] = codes[: plane.n_zeros]
            restored_codes[np.flatnonzero(bits)] = codes[plane.n_zeros :] | (1 << shift)
            codes = restored_codes
        return self.alphabet[codes]

    def _path(self, token: int) -> list[tuple[BitPlane, bool]]:
        code = int(np.argmax(self.alphabet == token))
        return [
            (plane, bool(code >> shift & 1))
            for shift, plane in enumerate(reversed(self.planes))
        ][::-1]

    def _bottom_range(self, token: int, start: int, end: int) -> range:
        """Map a token's occurrences in ``[start, end)`` to the bottom level, where they form a contiguous range."""
        if token not in self.alphabet:
            return range(0)
        bounds = np.array([start, end])
        for plane, bit in self._path(token):
            bounds = plane.descend(bit, bounds)
        return range(*bounds.tolist())


def _locate(counts: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of bucket counts, return the bucket containing the given rank and the rank within that bucket."""
    is_preceding = np.cumsum(counts, axis=1, dtype=np.int16) <= ranks[:, None]
    return is_preceding.sum(axis=1), ranks - (counts * is_preceding).sum(
        axis=1, dtype=np.int64
    )
