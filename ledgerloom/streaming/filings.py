"""Streaming jobs for quarterly filings."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.filings import filing_ratios, fraud_alerts
from ledgerloom.operators.news import news_statistics
from ledgerloom.sources.sinks import Output
from ledgerloom.sources.storage import materialize
from ledgerloom.sources.tables import read_table
from ledgerloom.streaming.runtime import (
    BATCH_BYTES,
    build_append_writer,
    read_table_stream,
    run_until_caught_up,
)


def raise_fraud_alerts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Append an alert to ``fraud_alerts`` for each incoming filing that matches a fraud rule.

    The query is stateless: each filing is checked independently against a news snapshot taken when the run starts.
    """
    output = Output(spark, output_dir)
    news_stats = news_statistics(read_table(spark, input_dir, "news_articles"))
    volatility = materialize(
        news_stats.select("symbol", "news_sentiment_score_std"), "news-volatility"
    )
    filings = filing_ratios(
        read_table_stream(input_dir, "simple_statements", output, batch_bytes)
    )
    run_until_caught_up(
        spark,
        build_append_writer(fraud_alerts(filings, volatility), output, "fraud_alerts"),
    )
    return output.read("fraud_alerts")
