"""Tests that each stage of the corpus pipeline transforms the previous stage's output."""

from collections import Counter

import corpus_pipeline
from ledgerloom.llm.tables import read_corpus_table
from ledgerloom.sources.sinks import Output
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    replace_random_words,
    prose,
    with_conflicting_columns,
    split_words,
    write_corpus,
)
from tests.support import records

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def test_removes_bad_data_at_expected_stage_and_keeps_clean_documents(
    spark, tmp_path, output_dir
):
    texts = {doc_id: prose(100, doc_id) for doc_id in range(40)}
    # Synthetic cases: an email address, low-quality text, an exact duplicate and a near-duplicate.
    texts[3] += " write to kim@example.org"
    bad_texts = {
        50: None,
        51: "buy ### now " * 30,
        52: texts[1],
        53: replace_random_words(texts[2], 1, 0),
    }
    docs = [
        (n, text, "en", "ab"[n % 4 == 3], len(text or ""))
        for n, text in (texts | bad_texts).items()
    ]
    tokenized = records(
        corpus_pipeline.run(
            spark, write_corpus(tmp_path / "input", documents=docs), output_dir
        )
    )

    output = Output(spark, output_dir)
    filtered, deduplicated, redacted, mixed = (
        records(output.read(name)) for name, _ in corpus_pipeline.STAGES[:4]
    )
    assert all(
        list(rows[0]) == COLUMNS for rows in (filtered, deduplicated, redacted, mixed)
    )
    assert sorted(row["doc_id"] for row in filtered) == [*texts, 52, 53]
    assert {row["doc_id"]: row["text"] for row in deduplicated} == texts
    texts[3] = texts[3].replace("kim@example.org", "[EMAIL]")
    assert {
        row["doc_id"]: row["text"]
        for row in redacted
        if row["n_chars"] == len(row["text"])
    } == texts
    word_counts = Counter(
        row["source"] for row in mixed for _ in split_words(row["text"])
    )
    assert (
        abs(word_counts["a"] - 4003 / 3) < 104
        and abs(word_counts["b"] - 2 * 4003 / 3) < 104
    )
    assert Counter(row["doc_id"] for row in tokenized) == Counter(
        row["doc_id"] for row in mixed
    )
    assert all(
        row["decodes_exactly"] and row["n_tokens"] == len(row["token_ids"]) > 100
        for row in tokenized
    )


def test_every_stage_handles_edge_case_rows_and_preserves_extra_columns(
    spark, odd_corpus
):
    conflicting_columns = [
        "kept",
        "spans",
        "size",
        "weight",
        "unit",
        "whole",
        "decoded",
    ]
    docs = with_conflicting_columns(
        read_corpus_table(spark, odd_corpus, "documents"), *conflicting_columns
    )
    for name, stage in corpus_pipeline.STAGES:
        rows = records(stage(spark, docs, odd_corpus))
        assert rows and all(
            row[column] == "mine"
            for row in rows
            for column in (*conflicting_columns, "dotted.name")
        )
        assert (
            len(rows) == len(EDGE_CASE_DOCUMENTS)
            if name == "bpe"
            else list(rows[0]) == docs.columns
        )


def test_empty_corpus_produces_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
