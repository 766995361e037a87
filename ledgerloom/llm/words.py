"""Vectorized word tokenization for batches of texts, and 64-bit hashing of words and n-grams."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from ledgerloom.llm.batches import list_array, sizes_to_offsets

# 2^64 divided by the golden ratio: an odd multiplier that spreads consecutive numbers far apart.
STRIDE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words in text order, so string operations run once per ``distinct`` word."""

    distinct: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize on ASCII whitespace. Word ``i`` is ``distinct[codes[i]]`` and belongs to text ``owners[i]``."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        text_indices = np.repeat(
            np.arange(len(texts)), token_lists.value_lengths().to_numpy()
        )
        encoded = tokens.dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy()[is_word],
            text_indices[is_word],
            len(texts),
        )

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.bincount(self.owners, minlength=self.n_texts)

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return hash_strings(self.distinct)[self.codes]


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(strings))


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_windows(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int, step: int = 1
) -> np.ndarray:
    """Hash a window of ``width`` items, ``step`` apart, at each of ``starts``, truncated at ``ends`` (exclusive)."""
    result = np.zeros(len(starts), np.uint64)
    padded = np.concatenate([hashes, np.zeros(width * step, np.uint64)])
    for positions in (starts + offset for offset in range(0, width * step, step)):
        result = splitmix64_finalize(
            result + STRIDE + padded[positions] * (positions < ends)
        )
    return result


def sorted_sets(values: np.ndarray, group_ids: np.ndarray, n_sets: int) -> pa.ListArray:
    """Sort and deduplicate each group's hashes as signed integers. ``group_ids`` must be in ascending order."""
    values = values.astype(np.int64)
    for start, end in pairwise(
        sizes_to_offsets(np.bincount(group_ids, minlength=n_sets)).tolist()
    ):
        values[start:end].sort()
    is_first = np.ones(len(values), bool)
    is_first[1:] = (values[1:] != values[:-1]) | (group_ids[1:] != group_ids[:-1])
    return list_array(
        sizes_to_offsets(np.bincount(group_ids[is_first], minlength=n_sets)),
        values[is_first],
    )
