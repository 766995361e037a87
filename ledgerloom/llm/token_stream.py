"""Streaming decoding of token ids to text. A token may end in the middle of a multi-byte character."""

from collections.abc import Mapping

import numpy as np

REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"

# Well-formed UTF-8, from table 3-7 of the Unicode standard: the lead byte range, then each continuation byte's range.
_CONTINUATION_RANGE = (0x80, 0xBF)
_UTF8_SEQUENCES = (
    ((0xC2, 0xDF), (_CONTINUATION_RANGE,)),
    ((0xE0, 0xE0), ((0xA0, 0xBF), _CONTINUATION_RANGE)),
    ((0xE1, 0xEC), (_CONTINUATION_RANGE, _CONTINUATION_RANGE)),
    ((0xED, 0xED), ((0x80, 0x9F), _CONTINUATION_RANGE)),
    ((0xEE, 0xEF), (_CONTINUATION_RANGE, _CONTINUATION_RANGE)),
    ((0xF0, 0xF0), ((0x90, 0xBF), _CONTINUATION_RANGE, _CONTINUATION_RANGE)),
    ((0xF1, 0xF3), (_CONTINUATION_RANGE, _CONTINUATION_RANGE, _CONTINUATION_RANGE)),
    ((0xF4, 0xF4), ((0x80, 0x8F), _CONTINUATION_RANGE, _CONTINUATION_RANGE)),
)
_CONTINUATIONS_BY_LEAD_BYTE = {
    byte: ranges
    for (low, high), ranges in _UTF8_SEQUENCES
    for byte in range(low, high + 1)
}
_INVALID_UTF8_BYTE = b"\xff"


class IncrementalUtf8Decoder:
    """An incremental UTF-8 decoder. It tracks the expected continuation byte ranges and the partial code point."""

    def __init__(self) -> None:
        self.expected: tuple[tuple[int, int], ...] = ()
        self._bits = 0

    def feed(self, data: bytes) -> str:
        """Consume bytes and return the completed characters. Each ill-formed sequence produces one U+FFFD."""
        text = ""
        for byte in data:
            if self.expected and self.expected[0][0] <= byte <= self.expected[0][1]:
                self._bits, self.expected = (
                    self._bits << 6 | byte & 0x3F,
                    self.expected[1:],
                )
                text += "" if self.expected else chr(self._bits)
                continue
            text += self.finish()
            if byte in _CONTINUATIONS_BY_LEAD_BYTE:
                self.expected = _CONTINUATIONS_BY_LEAD_BYTE[byte]
                self._bits = byte & (0x3F >> len(self.expected))
            else:
                text += chr(byte) if byte < 0x80 else REPLACEMENT_CHAR
        return text

    def finish(self) -> str:
        """Reset the decoder, returning U+FFFD if a character was left incomplete."""
        was_incomplete, self.expected = bool(self.expected), ()
        return REPLACEMENT_CHAR if was_incomplete else ""


class TokenDecoder:
    """Decodes token ids with an :class:`IncrementalUtf8Decoder`. Out-of-vocabulary ids produce U+FFFD.

    Each token's output from the decoder's initial state is precomputed. Byte-by-byte decoding is only needed from a
    token that ends mid-character until the decoder returns to that state.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        self._machine = IncrementalUtf8Decoder()
        self._unknown = max(ranks.values()) + 1
        self._bytes = [_INVALID_UTF8_BYTE] * (self._unknown + 1)
        for token, rank in ranks.items():
            self._bytes[rank] = token
        decoded = [
            (self._machine.feed(token), self._machine.finish()) for token in self._bytes
        ]
        self._texts = np.array([text for text, _ in decoded], object)
        self._ends_inside = np.array([bool(flushed) for _, flushed in decoded])

    def feed(self, ids: np.ndarray) -> str:
        """Consume token ids and return the completed characters. An incomplete one is buffered for the next call."""
        ids = np.where((ids >= 0) & (ids < self._unknown), ids, self._unknown)
        texts = self._texts[ids].tolist()
        incomplete_indices = np.flatnonzero(self._ends_inside[ids]).tolist()
        next_index = 0
        for start in (
            [0, *incomplete_indices] if self._machine.expected else incomplete_indices
        ):
            if start < next_index:
                continue
            for index in range(start, len(ids)):
                texts[index], next_index = (
                    self._machine.feed(self._bytes[ids[index]]),
                    index + 1,
                )
                if not self._machine.expected:
                    break
        return "".join(texts)

    def finish(self) -> str:
        """Flush the decoder, returning U+FFFD if the last character is incomplete."""
        return self._machine.finish()
