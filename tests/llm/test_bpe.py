"""Test the BPE transducer against tiktoken and naive BPE, and the UTF-8 decoder against Python's."""

import hashlib
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm import bpe, queries
from ledgerloom.llm.chunks import SPLIT_PATTERN, ChunkedEncoder
from ledgerloom.llm.token_stream import (
    REPLACEMENT_CHAR,
    TokenDecoder,
    IncrementalUtf8Decoder,
)
from ledgerloom.llm.transducer import Transducer
from ledgerloom.session import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    prose,
    make_documents_df,
    tokenizer_path,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, physical_plan, records

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
EDGE_CASE_TEXT_STRATEGY = st.text(
    st.sampled_from(" \n\t\r\x1c\x85\xa0\u3000 .,'!?<|>aesltAZ09é漢🙂"), max_size=40
)


def make_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def naive_bpe_merge(pretoken: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    parts = [bytes([byte]) for byte in pretoken]
    while merges := [
        (ranks[a + b], index)
        for index, (a, b) in enumerate(pairwise(parts))
        if a + b in ranks
    ]:
        _, index = min(merges)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return parts


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(tokenizer_path(queries.RANKS_FILE))


@pytest.fixture(
    scope="module", params=[queries.RANKS_FILE, "byte_bpe_multi_50k.tiktoken"]
)
def encoders(request):
    ranks = bpe.read_ranks(tokenizer_path(request.param))
    return bpe.build_text_encoder(ranks), make_tiktoken_encoding(ranks)


@pytest.fixture(scope="module")
def decoders(ranks):
    return TokenDecoder(ranks), make_tiktoken_encoding(ranks)


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        EDGE_CASE_TEXT_STRATEGY
        | st.text(st.characters(exclude_categories=["Cs", "Cn"])),
        min_size=1,
        max_size=4,
    )
)
def test_encoder_matches_tiktoken(encoders, texts):
    encoder, reference = encoders
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        reference.encode_ordinary(text) for text in texts
    ]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text("ab", min_size=2, max_size=6), max_size=30))
def test_transducer_matches_naive_bpe_across_resets(candidate_tokens):
    ranks = dict(BYTE_RANKS)
    for parts in (naive_bpe_merge(token.encode(), ranks) for token in candidate_tokens):
        if len(parts) > 1 and naive_bpe_merge(parts[0] + parts[1], ranks) == parts[:2]:
            ranks[parts[0] + parts[1]] = len(ranks)
    transducer = Transducer(ranks, max_transitions=25)
    for pretoken in map(bytes, product(b"ab", repeat=8)):
        transducer.encode(pretoken, ids := [])
        assert ids == [ranks[part] for part in naive_bpe_merge(pretoken, ranks)]


@pytest.mark.parametrize(
    "piece",
    [
        b"a" * 5000,
        b"=" * 5000,
        prose(800, 0).replace(" ", "").replace(".", "").encode(),
    ],
)
def test_transducer_emits_tokens_with_bounded_lookahead(ranks, piece):
    transducer = Transducer(ranks)
    state = 0
    ids = []
    pending_counts = []
    for byte in piece:
        state = transducer.feed(state, bytes([byte]), ids)
        pending_counts.append(len(transducer.finish(state)))
    assert max(pending_counts) <= 12
    assert [*ids, *transducer.finish(state)] == make_tiktoken_encoding(
        ranks
    ).encode_ordinary(piece.decode())


@pytest.mark.parametrize("ranks", [{b"a": 0}, {**BYTE_RANKS, b"abc": 256}])
def test_rejects_invalid_bpe_vocabulary(ranks):
    with pytest.raises(ValueError):
        Transducer(ranks)


def test_chunk_cache_eviction_does_not_change_results():
    def encode_code_points(chunks):
        return np.cumsum([0, *map(len, chunks)]), [
            ord(char) for chunk in chunks for char in chunk
        ]

    encoder = ChunkedEncoder(encode_code_points, capacity=5)
    for text in (prose(50, seed % 2) for seed in range(4)):
        assert encoder.encode(pa.array(["skipped", text, ""])[1:]).to_pylist() == [
            list(map(ord, text)),
            [],
        ]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.binary(max_size=4)
        | st.lists(st.sampled_from(b"\x90\x9f\xa0\xe0\xed\xf0\xf4")).map(bytes)
    )
)
def test_utf8_decoder_matches_python_for_any_chunking(chunks):
    decoder = IncrementalUtf8Decoder()
    assert "".join([*map(decoder.feed, chunks), decoder.finish()]) == b"".join(
        chunks
    ).decode(errors="replace")


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.integers(94, 260) | st.integers(0, 50_255), max_size=5)))
def test_token_decoder_matches_tiktoken_for_any_chunking(decoders, chunks):
    decoder, reference = decoders
    decoded = [decoder.feed(np.array(chunk, np.int32)) for chunk in chunks]
    assert "".join([*decoded, decoder.finish()]) == reference.decode(
        [token for chunk in chunks for token in chunk]
    )


def test_decoder_buffers_incomplete_multibyte_character(decoders, ranks):
    decoder, _ = decoders
    assert [
        decoder.feed(np.array([ranks[bytes([byte])]])) for byte in "🙂".encode()
    ] == ["", "", "", "🙂"]


def test_edge_case_documents_round_trip(spark, ranks, odd_corpus, empty_corpus):
    def build_expected_row(doc_id, text):
        ids = encoding.encode_ordinary(text or "")
        digests = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text or "")
        )
        return doc_id, len(ids), *digests

    encoding = make_tiktoken_encoding(ranks)
    result = queries.token_round_trip(spark, odd_corpus)
    assert_same_rows(
        result, [build_expected_row(*row[:2]) for row in EDGE_CASE_DOCUMENTS]
    )
    assert (
        "Exchange" not in physical_plan(result)
        and physical_plan(result).count("ArrowEvalPython") == 1
    )
    assert queries.token_round_trip(spark, empty_corpus).isEmpty()


def test_separate_encode_and_decode_steps_preserve_other_columns(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, ["é!", None]), "token_ids", "decoded"
    )
    rows = records(
        bpe.with_decoded_text(bpe.with_token_ids(docs, BYTE_RANKS), BYTE_RANKS).orderBy(
            "doc_id"
        )
    )
    assert [(row["token_ids"], row["decoded"], row["dotted.name"]) for row in rows] == [
        ([0xC3, 0xA9, 33], "é!", "mine"),
        ([], "", "mine"),
    ]
    invalid_df = create_small_dataframe(
        spark, "token_ids array<int>", [(None,), ([65, None, 999, -5, 0xC3],)]
    )
    assert_same_rows(
        bpe.with_decoded_text(invalid_df, BYTE_RANKS).select("decoded"),
        [("",), ("A" + REPLACEMENT_CHAR * 4,)],
    )


def test_pretokenization_matches_tiktoken_for_all_code_points():
    # With these merges, the ids around a character show whether it is classified as a letter, a number or neither.
    merges = (
        BYTE_RANKS
        | {b"'s": 256}
        | {b"1" + bytes([byte]): 257 + byte for byte in range(256)}
    )
    characters = [
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    ]
    text = "".join(f"1{character}'s" for character in characters)
    pretokens = bpe._PRETOKEN_PATTERN.findall(text)
    tokens = make_tiktoken_encoding(merges).encode_ordinary(text)
    assert pretokens.count("'s") == tokens.count(256) and pretokens.count(
        "1"
    ) == tokens.count(ord("1"))


def test_letters_from_newer_unicode_version_match_tiktoken(ranks):
    text = "a \u088f's \U00011de01"
    assert bpe.build_text_encoder(ranks).encode(pa.array([text])).to_pylist() == [
        make_tiktoken_encoding(ranks).encode_ordinary(text)
    ]
