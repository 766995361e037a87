"""Streaming jobs for news pages and scored articles."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.news import monthly_sentiment, undated_news
from ledgerloom.operators.pages import article_occurrences, parse_news_pages
from ledgerloom.sources.sinks import Output
from ledgerloom.streaming.runtime import (
    BATCH_BYTES,
    build_append_writer,
    read_table_stream,
    run_until_caught_up,
    build_update_writer,
)


def track_articles(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Extract articles from incoming pages, deduplicate them and upsert them into ``articles``.

    Processed page ids are kept in the streaming state, so a redelivered page is counted only once.
    """
    output = Output(spark, output_dir)
    table = output.keyed_table("articles", "symbol", "url")
    pages = parse_news_pages(
        read_table_stream(input_dir, "raw_pages", output, batch_bytes)
    )
    run_until_caught_up(
        spark,
        build_update_writer(
            article_occurrences(pages), output, "articles", table.upsert
        ),
    )
    return table.read()


def track_monthly_sentiment(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Upsert each company's monthly news volume and sentiment volatility into ``monthly_sentiment``.

    Articles without a parseable publication time are quarantined in ``undated_news``.
    """
    output = Output(spark, output_dir)
    table = output.keyed_table("monthly_sentiment", "symbol", "month")
    news = read_table_stream(input_dir, "news_articles", output, batch_bytes)
    run_until_caught_up(
        spark,
        build_update_writer(
            monthly_sentiment(news), output, "monthly_sentiment", table.upsert
        ),
        build_append_writer(undated_news(news), output, "undated_news"),
    )
    return table.read()
