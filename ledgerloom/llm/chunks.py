"""Chunk-level caching, so each distinct word is tokenized once instead of at every occurrence."""

import os
import string
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa

from ledgerloom.llm.batches import binary_array, list_array

# Pre-tokenization pattern for byte-level tokenizers. Merges never cross a pre-token boundary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# About 100 MB per Python worker.
CHUNK_CACHE_SIZE = 650_000
_MAX_CACHED_CHUNK_LENGTH = 32
_CHUNKS_PER_CALL = 4096

# _OPENER covers digits and UTF-8 lead bytes that never start a whitespace character. _LETTER is ASCII only.
_STOP, _OPENER, _LETTER = 1, 2, 3
_BYTE_CLASSES = np.zeros(256, np.uint8)
_BYTE_CLASSES[list(b"\n!,.:;?")] = _STOP
_BYTE_CLASSES[[*string.digits.encode(), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]] = (
    _OPENER
)
_BYTE_CLASSES[list(string.ascii_letters.encode())] = _LETTER

# Maps chunks to (offsets, flattened token ids). Offsets hold the start of each chunk's ids, plus the final end.
ChunkFunction = Callable[[Sequence[str]], tuple[Sequence[int], Sequence[int]]]


def get_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    if not (directory := directory or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"Name the folder that holds {filename}, or set TOKENIZER_DIR."
        )
    return Path(directory, filename)


class ChunkedEncoder:
    """Encodes texts chunk by chunk, calling the wrapped function only on cache misses.

    A chunk is roughly a word. Texts are split only where ``SPLIT_PATTERN`` ends a pre-token regardless of context,
    so concatenating the token ids of the chunks gives the token ids of the text.
    """

    def __init__(self, encode_chunks: ChunkFunction, capacity: int = CHUNK_CACHE_SIZE):
        self._encode_chunks = encode_chunks
        self._capacity = capacity
        self._packed_ids: dict[bytes, bytes] = {}

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Return the token ids of each text. ``texts`` must not contain nulls."""
        chunks, text_offsets = _split_into_chunks(texts)
        dict_encoded = chunks.dictionary_encode()
        unique_chunks = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        packed = np.fromiter(
            map(self._packed_ids.get, unique_chunks), object, len(unique_chunks)
        )
        cache_misses = np.flatnonzero(np.equal(packed, None))
        for start in range(0, len(cache_misses), _CHUNKS_PER_CALL):
            indices = cache_misses[start : start + _CHUNKS_PER_CALL]
            packed[indices] = self._encode_and_remember(unique_chunks[indices])
        offsets, data = _get_string_buffers(pa.array(packed, pa.binary()))
        ids = list_array(offsets // 4, data.view(np.int32)).take(dict_encoded.indices)
        return list_array(ids.offsets.to_numpy()[text_offsets], ids.values)

    def _encode_and_remember(self, chunks: np.ndarray) -> np.ndarray:
        offsets, ids = self._encode_chunks([chunk.decode() for chunk in chunks])
        packed = binary_array(
            4 * np.asarray(offsets), np.array(ids, np.int32)
        ).to_numpy(zero_copy_only=False)
        pairs = zip(chunks, packed, strict=True)
        self._packed_ids.update(
            (chunk, ids)
            for chunk, ids in pairs
            if len(chunk) <= _MAX_CACHED_CHUNK_LENGTH
        )
        # Evict the newest entries first (LIFO), since frequent chunks tend to be cached early.
        while len(self._packed_ids) > self._capacity:
            self._packed_ids.popitem()
        return packed


def _split_into_chunks(texts: pa.StringArray) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split before a word's leading space and between a letter and a ``_STOP`` byte. Return chunks and per-text offsets."""
    offsets, data = _get_string_buffers(texts)
    byte_classes = _BYTE_CLASSES[data]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    is_boundary[:-2] |= (data[:-1] == ord(" ")) & (byte_classes[1:] >= _OPENER)
    is_boundary[1:-1] |= (byte_classes[:-1] == _LETTER) & (byte_classes[1:] == _STOP)
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(boundaries, data), np.searchsorted(boundaries, offsets)


def _get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based offsets and the data bytes of an Arrow string or binary array."""
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(strings) + 1, 4 * strings.offset
    )
    return (
        offsets - offsets[0],
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
    )
