"""Test that queries with a SQL definition match it exactly, and that queries run as CLI commands."""

import pytest

from ledgerloom import cli
from ledgerloom.llm import definitions, queries
from ledgerloom.sources.sinks import Output
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_EMBEDDINGS,
    EDGE_CASE_TEXTS,
    query_corpus,
    write_corpus,
)
from tests.support import assert_same_rows, table_rows


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.duplicate_groups, definitions.DUPLICATE_GROUPS_SQL),
        (queries.rule_verdicts, definitions.RULE_VERDICTS_SQL),
    ],
    ids=["duplicate_groups", "rule_verdicts"],
)
def test_document_query_matches_sql_definition(spark, sample_dir, tmp_path, query, sql):
    edge_case_texts = [text and text[:5000] for text in EDGE_CASE_TEXTS]
    texts = [
        row["text"] for row in table_rows(sample_dir, "documents")
    ] + edge_case_texts
    corpus_dir = write_corpus(
        tmp_path,
        documents=[
            (doc_id, text, None, None, None) for doc_id, text in enumerate(texts)
        ],
    )
    assert_same_rows(query(spark, corpus_dir), query_corpus(sql, corpus_dir))


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.hard_negatives, definitions.HARD_NEGATIVES_SQL),
        (queries.compressed_vectors, definitions.COMPRESSED_VECTORS_SQL),
    ],
    ids=["hard_negatives", "compressed_vectors"],
)
def test_vector_query_matches_sql_definition(spark, sample_dir, tmp_path, query, sql):
    rows = [tuple(row.values()) for row in table_rows(sample_dir, "embeddings")]
    invalid_rows = [
        (-vec_id, vector, label) for vec_id, vector, label in EDGE_CASE_EMBEDDINGS[:4]
    ]
    corpus_dir = write_corpus(
        tmp_path,
        embeddings=[
            *rows,
            *invalid_rows,
            (-1, rows[0][1], None),
            (-2, rows[1][1], None),
        ],
    )
    expected = query_corpus(sql, corpus_dir)
    assert expected
    assert_same_rows(query(spark, corpus_dir), expected)


def test_query_runs_from_cli(spark, odd_corpus, output_dir):
    cli.main(
        ["rule-verdicts", "--input", odd_corpus, "--output", output_dir],
        cli.get_module_commands(queries),
    )
    assert Output(spark, output_dir).read("rule_verdicts").count() == len(
        EDGE_CASE_DOCUMENTS
    )
