"""Byte-level BPE encoding and decoding of whole texts, without a shuffle.

Only the vocabulary is broadcast. Each Python worker lazily builds the part of the :mod:`transducer` that its texts
need and caches it across tasks. Losing an executor only loses that cache and does not affect the results.
"""

import base64
from collections.abc import Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from ledgerloom.llm.batches import map_text_batches, ship_package, struct_array
from ledgerloom.llm.chunks import SPLIT_PATTERN, ChunkedEncoder
from ledgerloom.llm.frames import with_struct_fields
from ledgerloom.llm.token_stream import TokenDecoder
from ledgerloom.llm.transducer import Transducer

# Letters and numbers added after Unicode 16. tiktoken treats them as neither, and pre-tokenization must match it.
_NEWER_UNICODE_CODE_POINTS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F"""
_NEWER_UNICODE_CHAR_CLASS = regex.sub(
    r"\s*(\w+)", lambda match: chr(int(match[1], 16)), f"[{_NEWER_UNICODE_CODE_POINTS}]"
)

_PRETOKEN_PATTERN = regex.compile(
    regex.sub(r"\\p\{[LN]\}", rf"[\g<0>--{_NEWER_UNICODE_CHAR_CLASS}]", SPLIT_PATTERN),
    regex.VERSION1,
)
_ASCII_PRETOKEN_PATTERN = regex.compile(SPLIT_PATTERN)
_IDS_PER_FEED = 2**16
# About 70 MB, which leaves room for the transducer in the same worker.
_CHUNK_CACHE_SIZE = 400_000


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file, where each line holds a Base64-encoded token and its rank."""
    lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def with_token_ids(docs: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Add ``token_ids``, the BPE encoding of each ``text``. Special tokens are encoded as ordinary text.

    Null or empty text yields an empty array. Runtime is linear in text length, even for text without spaces. Rows
    are encoded independently, so duplicates are preserved and empty input yields empty output. Other columns pass
    through unchanged, and an existing ``token_ids`` column is overwritten.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(build_text_encoder(ranks))
    ids = map_text_batches(
        "text", lambda texts: encoder.value.encode(texts), "array<int>"
    )
    return docs.withColumn("token_ids", ids)


def with_decoded_text(df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, overwriting any existing column of that name.

    A null or empty array decodes to an empty string. Null ids, unknown ids and invalid UTF-8 decode to U+FFFD.
    """
    sc = df.sparkSession.sparkContext
    ship_package(sc)
    decoder = sc.broadcast(TokenDecoder(ranks))

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (_decode(decoder.value, ids) for ids in batches)

    return df.withColumn("decoded", decode("token_ids"))


def with_round_trip(
    docs: DataFrame, ranks: Mapping[bytes, int], decoded_col: str = "decoded"
) -> DataFrame:
    """Like :func:`with_token_ids`, but also decode the ids into ``decoded_col``, using one Python worker instead of two."""
    codec = docs.sparkSession.sparkContext.broadcast(
        (build_text_encoder(ranks), TokenDecoder(ranks))
    )

    def round_trip(texts: pa.Array) -> pa.Array:
        encoder, decoder = codec.value
        ids = encoder.encode(texts)
        return struct_array(token_ids=ids, **{decoded_col: _decode(decoder, ids)})

    return with_struct_fields(
        docs,
        map_text_batches(
            "text", round_trip, f"token_ids array<int>, `{decoded_col}` string"
        ),
    )


def build_text_encoder(ranks: Mapping[bytes, int]) -> ChunkedEncoder:
    """Build the executor-side encoder, which runs each pre-token through the transducer separately."""
    return ChunkedEncoder(_PretokenEncoder(Transducer(ranks)), _CHUNK_CACHE_SIZE)


class _PretokenEncoder:
    def __init__(self, transducer: Transducer):
        self._transducer = transducer

    def __call__(self, chunks: Sequence[str]) -> tuple[list[int], list[int]]:
        ids, offsets = [], [0]
        for chunk in chunks:
            for pretoken in (
                _ASCII_PRETOKEN_PATTERN if chunk.isascii() else _PRETOKEN_PATTERN
            ).findall(chunk):
                self._transducer.encode(pretoken.encode(), ids)
            offsets.append(len(ids))
        return offsets, ids


def _decode(decoder: TokenDecoder, batch: pa.ListArray) -> pa.Array:
    def decode_ids(ids: np.ndarray) -> str:
        parts = [
            decoder.feed(ids[start : start + _IDS_PER_FEED])
            for start in range(0, len(ids), _IDS_PER_FEED)
        ]
        return "".join([*parts, decoder.finish()])

    return pa.array(
        [
            decode_ids(row.values.fill_null(-1).to_numpy()) if row.is_valid else ""
            for row in batch
        ],
        pa.string(),
    )
