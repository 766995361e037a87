"""Tests for restarts and late-arriving data. Full results are checked in the definition and extraction tests."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ledgerloom import streaming
from ledgerloom.functions.labels import LEVEL_KEYWORDS
from ledgerloom.session import STATE_SETTINGS
from ledgerloom.sources.keyed_table import KeyedTable
from ledgerloom.sources.sinks import Output
from ledgerloom.sources.tables import SCHEMAS, table_location
from tests.odd_rows import DAY, LATER_DAY, LATER_NOON, NOON, news_item, add_row_numbers
from tests.support import arrow_table, assert_same_rows


@pytest.fixture
def deliver(tables):
    """Provide a helper that simulates a load by adding a Parquet file to a table and returns the input directory."""
    input_dir = tables()

    def add_file(table: str, *rows: tuple) -> str:
        table_dir = Path(table_location(input_dir, table))
        if table_dir.is_file():
            table_dir.unlink()
            table_dir.mkdir()
        pq.write_table(
            arrow_table(SCHEMAS[table], rows),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )
        return input_dir

    return add_file


def test_replaying_uncommitted_batch_is_idempotent(
    spark, tables, output_dir, monkeypatch
):
    lines = [
        ("A", "Doanh thu", "2023", str(number), LATER_DAY if number == 1 else DAY)
        for number in range(10)
    ]
    invalid_lines = [("A", "EPS", "2023", "1", DAY), ("A", "Tổng nợ", "", "1", DAY)]
    input_dir = tables(statement_lines=add_row_numbers(*lines, *invalid_lines, start=0))
    original_upsert = KeyedTable.upsert
    upserted_batches = []

    def fail_after_second_batch(table, rows):
        upserted_batches.append(original_upsert(table, rows))
        if len(upserted_batches) == 2:
            raise InterruptedError

    monkeypatch.setattr(KeyedTable, "upsert", fail_after_second_batch)
    with pytest.raises(StreamingQueryException):
        streaming.track_canonical_lines(spark, input_dir, output_dir)
    result_df = streaming.track_canonical_lines(spark, input_dir, output_dir)
    assert len(upserted_batches) == 4
    assert_same_rows(result_df, [("A", "revenue", 2023, 1, 1, LATER_DAY, 10)])
    rejected_df = (
        Output(spark, output_dir).read("rejected_lines").select("line_no", "reason")
    )
    assert_same_rows(rejected_df, [(10, "unknown_label"), (11, "bad_year")])


def test_score_is_overwritten_with_null_when_it_becomes_undefined(
    spark, deliver, output_dir
):
    def ingest_and_get_scores(*lines):
        return streaming.track_health_scores(
            spark, deliver("statement_lines", *lines), output_dir
        ).drop("name")

    statements = add_row_numbers(
        *(
            (symbol, label, "2023", "1", DAY)
            for symbol in "AB"
            for label in LEVEL_KEYWORDS
        )
    )
    assert_same_rows(
        ingest_and_get_scores(*statements),
        [(symbol, 2023, 6.3, 100, "Low") for symbol in "AB"],
    )
    updated_df = ingest_and_get_scores((1, "A", "Giá vốn", "2024", "1", DAY))
    assert_same_rows(
        updated_df, [("A", 2024, None, None, None), ("B", 2023, 6.3, 100, "Low")]
    )


def test_handles_duplicate_and_late_pages_across_runs(spark, deliver, output_dir):
    new_page = (2, "A", "news", "https://x/", LATER_NOON, news_item("/a", "Mới"))
    old_page = (1, "A", "news", "https://x/", NOON, news_item("/a", "Cũ"))
    streaming.track_articles(
        spark,
        deliver("raw_pages", new_page, (3, "A", "news", "https://x/", NOON, None)),
        output_dir,
    )
    articles_df = streaming.track_articles(
        spark, deliver("raw_pages", new_page, old_page), output_dir
    )
    assert_same_rows(articles_df, [("A", "https://x/a", "Mới", 2, NOON, LATER_NOON)])


def test_article_arriving_years_late_counts_in_its_publication_month(
    spark, deliver, output_dir
):
    def ingest_and_get_sentiment(*dated_scores):
        articles = [
            ("A", None, published, None, None, score, DAY)
            for published, score in dated_scores
        ]
        return streaming.track_monthly_sentiment(
            spark, deliver("news_articles", *articles), output_dir
        )

    ingest_and_get_sentiment(
        ("05/01/2020 08:00", -3.0), ("05/01/2025 08:00", 1.0), ("Hôm qua", 1.0)
    )
    monthly_df = ingest_and_get_sentiment(("2020-01-31 23:59:59", 3.0)).selectExpr(
        "year(month)", "articles", "mean_score", "volatile"
    )
    assert_same_rows(monthly_df, [(2020, 2, 0, True), (2025, 1, 1, False)])
    assert_same_rows(
        Output(spark, output_dir).read("undated_news").select("date"), [("Hôm qua",)]
    )


def test_batch_bytes_limits_micro_batch_size_regardless_of_backlog(
    spark, deliver, output_dir
):
    for line_no in range(7):
        input_dir = deliver(
            "simple_statements", (line_no, "A", "2024-03-31", "10", "6", "5", "1")
        )
    assert (
        streaming.raise_fraud_alerts(
            spark, input_dir, output_dir, batch_bytes=1
        ).count()
        == 7
    )
    assert (
        len(
            list(
                Path(output_dir, "_checkpoints", "fraud_alerts", "commits").glob(
                    "[0-9]*"
                )
            )
        )
        == 7
    )


def test_default_local_session_uses_one_rocksdb_state_store_per_core(
    spark, deliver, output_dir
):
    default_session = spark.newSession()
    for setting in ("spark.sql.shuffle.partitions", *STATE_SETTINGS):
        default_session.conf.unset(setting)
    input_dir = deliver(
        "news_articles", ("A", None, "05/01/2020 08:00", None, None, 1.0, DAY)
    )
    streaming.track_monthly_sentiment(default_session, input_dir, output_dir)
    state_stores = Path(
        output_dir, "_checkpoints", "monthly_sentiment", "state", "0"
    ).glob("[0-9]*")
    assert len(list(state_stores)) == spark.sparkContext.defaultParallelism
    assert default_session.conf.get("spark.sql.shuffle.partitions") == "200"
    assert (
        "RocksDB"
        in Path(
            output_dir, "_checkpoints", "monthly_sentiment", "offsets", "0"
        ).read_text()
    )


def test_replayed_batch_does_not_duplicate_alerts(spark, deliver, output_dir):
    def ingest_and_get_alerts(line_no):
        input_dir = deliver(
            "simple_statements", (line_no, "A", "2024-03-31", "10", "6", "5", "1")
        )
        return streaming.raise_fraud_alerts(spark, input_dir, output_dir).select(
            "line_no", "high_margin"
        )

    ingest_and_get_alerts(1)
    for commit_file in Path(
        output_dir, "_checkpoints", "fraud_alerts", "commits"
    ).iterdir():
        commit_file.unlink()
    assert_same_rows(ingest_and_get_alerts(2), [(1, True), (2, True)])
