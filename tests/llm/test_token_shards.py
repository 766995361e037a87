"""Tests for wavelet matrices against NumPy arrays, and token shard files against direct tokenizer output."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerloom.llm import queries
from ledgerloom.llm.token_shards import Shard, TokenShards, write_token_shards
from ledgerloom.llm.wavelet import WaveletMatrix
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    prose,
    make_documents_df,
    tokenizer_path,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, records

END = 2
EDGE_LENGTHS = st.sampled_from([1, 2, 63, 64, 511, 512, 513, 1024, 3000])
TEXTS = [prose(5 + 7 * (seed % 9), seed) for seed in range(60)]


def encode_texts(texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(tokenizer_path(queries.TOKENIZER_FILE)))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, END]
        for text in texts
    ]


@pytest.fixture(scope="module")
def location(spark, tmp_path_factory) -> str:
    shards_dir = str(tmp_path_factory.mktemp("shards") / "with space")
    docs = with_conflicting_columns(
        make_documents_df(spark, TEXTS), "ids", "tie"
    ).repartition(3)
    write_token_shards(
        docs, shards_dir, tokenizer_path(queries.TOKENIZER_FILE), END, shard_tokens=400
    )
    return shards_dir


@settings(max_examples=60, deadline=None)
@given(EDGE_LENGTHS, st.sampled_from([1, 2, 3, 256, 257, 70_000]), st.data())
def test_access_count_and_occurrences_match_numpy(length, n_values, data):
    tokens = np.random.default_rng(data.draw(st.integers(0, 99))).integers(
        n_values, size=length
    )
    matrix = WaveletMatrix.of(tokens)
    token = int(data.draw(st.sampled_from([*tokens[:3], n_values])))
    start, end = sorted(data.draw(st.integers(0, length)) for _ in range(2))
    assert (
        matrix.tokens().tolist()
        == matrix.access(np.arange(length)).tolist()
        == tokens.tolist()
    )
    assert matrix.count(token, start, end) == (tokens[start:end] == token).sum()
    assert (
        matrix.occurrences(token).tolist() == np.flatnonzero(tokens == token).tolist()
    )


def test_shard_is_smaller_than_bit_packed_codes_and_corruption_is_detected():
    tokens = np.array(encode_texts([prose(20_000, 0)])[0])
    serialized = Shard(
        pa.array([None], pa.int64()),
        np.array([0, len(tokens)]),
        WaveletMatrix.of(tokens),
    ).to_bytes()
    assert 8 * len(serialized) < len(tokens) * WaveletMatrix.plane_count(
        len(set(tokens))
    )
    assert Shard.from_bytes(serialized).doc_ids.to_pylist() == [None]
    # Deliberately corrupted copies.
    for corrupted in (
        serialized[1:],
        serialized[:-9],
        serialized[:500] + bytes([serialized[500] ^ 1]) + serialized[501:],
    ):
        with pytest.raises((ValueError, zstandard.ZstdError)):
            Shard.from_bytes(corrupted)


def test_queries_across_shards_match_tokenizer_output(spark, location):
    shards = TokenShards(spark, location)
    encoded_docs = encode_texts(TEXTS)
    token_rows = [
        (doc_id, offset, token)
        for doc_id, token_ids in enumerate(encoded_docs)
        for offset, token in enumerate(token_ids)
    ]
    assert shards.manifest.count() > 8
    assert_same_rows(
        shards.tokens_between(350, 1300),
        [(position, token_rows[position][2]) for position in range(350, 1300)],
    )
    expected_occurrences = [
        (position, doc_id, offset)
        for position, (doc_id, offset, token) in enumerate(token_rows)
        if token == 13
    ]
    assert_same_rows(shards.occurrences(13), expected_occurrences)
    assert_same_rows(
        shards.counts([END, 13, 50_000]),
        [(END, len(TEXTS)), (13, len(expected_occurrences)), (50_000, 0)],
    )


def test_ignores_orphaned_shard_files_and_rejects_overwrite(spark, location):
    Path(location, "shards", "000000-00000-abandoned.wavelet").write_bytes(b"cut off")
    assert TokenShards(spark, location).documents().count() == len(TEXTS)
    with pytest.raises(FileExistsError):
        write_token_shards(
            make_documents_df(spark, ["other"]),
            location,
            tokenizer_path(queries.TOKENIZER_FILE),
            END,
        )


def test_duplicate_rows_are_distributed_across_tasks(spark, output_dir, many_tasks):
    docs = spark.range(1600, numPartitions=8).selectExpr(
        "7L AS doc_id", "'word' AS text"
    )
    shards = write_token_shards(
        docs, output_dir, tokenizer_path(queries.TOKENIZER_FILE), END
    )
    assert max(row["n_docs"] for row in records(shards.manifest)) <= 800
    assert_same_rows(
        shards.documents().select("doc_id", "start"), [(7, 2 * i) for i in range(1600)]
    )


def test_rejects_non_byte_level_tokenizer(spark, output_dir):
    with pytest.raises(ValueError, match="byte-level"):
        write_token_shards(
            make_documents_df(spark, ["text"]),
            output_dir,
            tokenizer_path("word_bpe_49k.json"),
            END,
        )


def test_edge_case_documents_are_written_in_order_without_gaps(
    spark, odd_corpus, empty_corpus, many_tasks
):
    rows = sorted(
        records(queries.shard_tokens(spark, odd_corpus)), key=lambda row: row["start"]
    )
    doc_ids, texts, *_ = zip(*EDGE_CASE_DOCUMENTS, strict=True)
    expected = [
        (doc_id, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        for doc_id, token_ids in zip(doc_ids, encode_texts(texts), strict=True)
    ]
    assert_same_rows(
        [(row["doc_id"], row["n_tokens"], row["ids_crc32"]) for row in rows], expected
    )
    assert tuple(row["doc_id"] for row in rows) == doc_ids
    assert [row["start"] for row in rows] == np.cumsum(
        [0] + [row["n_tokens"] for row in rows]
    )[:-1].tolist()
    assert queries.shard_tokens(spark, empty_corpus).isEmpty()


def test_rerun_succeeds_after_interrupted_manifest_write(spark, tmp_path):
    (tmp_path / "manifest" / "_temporary").mkdir(parents=True)
    shards = write_token_shards(
        make_documents_df(spark, ["again"]),
        str(tmp_path),
        tokenizer_path(queries.TOKENIZER_FILE),
        END,
    )
    assert shards.documents().count() == 1
