"""Tests that results are unchanged when a Spark task fails partway through and is retried."""

from collections.abc import Iterator

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerloom.llm.hard_negatives import mine_hard_negatives
from ledgerloom.llm.language import train_language_filters, with_language
from ledgerloom.llm.mixing import assign_cyclic_weights, mix_sources
from ledgerloom.llm.near_duplicates import near_duplicate_groups
from ledgerloom.llm.queries import TOKENIZER_FILE
from ledgerloom.llm.simhash import simhash_classes
from ledgerloom.llm.tables import SCHEMAS
from ledgerloom.llm.token_shards import write_token_shards
from ledgerloom.llm.vector_codes import train_codebooks, with_codes
from ledgerloom.session import create_small_dataframe
from ledgerloom.sources.sinks import Output
from tests.llm.corpus import replace_random_words, prose, tokenizer_path
from tests.support import assert_same_rows


def mixed(docs: DataFrame) -> DataFrame:
    return mix_sources(docs, assign_cyclic_weights(docs))


def identified(docs: DataFrame) -> DataFrame:
    return with_language(docs, train_language_filters(docs))


def sharded(docs: DataFrame) -> DataFrame:
    location = Output(docs.sparkSession).location
    shards = write_token_shards(
        docs, location, tokenizer_path(TOKENIZER_FILE), end_id=2, shard_tokens=2000
    )
    return shards.documents().selectExpr("doc_id", "start", "crc32(ids)")


def embed_documents(docs: DataFrame) -> DataFrame:
    embedding_expr = "transform(sequence(1, 8), place -> hash(text, place) / 2147483648D) AS embedding"
    return docs.selectExpr("doc_id AS vec_id", embedding_expr, "source AS label")


def mined(docs: DataFrame) -> DataFrame:
    return mine_hard_negatives(embed_documents(docs), col("vec_id") % 10 == 0)


def coded(docs: DataFrame) -> DataFrame:
    return with_codes(
        embed_documents(docs), train_codebooks(embed_documents(docs), parts=2, rounds=2)
    ).drop("embedding")


@pytest.mark.parametrize(
    "operator",
    [near_duplicate_groups, simhash_classes, mixed, identified, sharded, mined, coded],
)
def test_results_are_unchanged_after_task_retries(spark, tmp_path, operator):
    rows = [
        (
            n,
            replace_random_words(prose(120, n % 25), n % 2, n),
            ("en", "de")[n % 2],
            "abc"[n % 7 % 3],
            0,
        )
        for n in range(80)
    ]
    docs = create_small_dataframe(spark, SCHEMAS["documents"], rows)

    def fail_first_attempt(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        task_context = TaskContext.get()
        for batch in batches:
            if not task_context.attemptNumber():
                yield batch[: len(batch) // 2 + 1]
                (tmp_path / f"failed-{task_context.taskAttemptId()}").touch()
                raise ConnectionError("A failure made up for the test.")
            yield batch

    assert_same_rows(
        operator(docs.mapInArrow(fail_first_attempt, docs.schema)),
        list(map(tuple, operator(docs).collect())),
    )
    assert any(tmp_path.glob("failed-*"))
