"""Jobs that backfill rating history for audits and for backtests without look-ahead bias."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import history
from ledgerloom.operators.lines import valid_lines
from ledgerloom.sources.sinks import Output
from ledgerloom.sources.tables import read_for_parsing


def backfill_score_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return ``score_history``: each company's point-in-time Altman score after each of its crawls.

    Late-arriving lines take effect from their crawl date, so the full history is overwritten.
    """
    scores = history.score_history(
        valid_lines(read_for_parsing(spark, input_dir, "statement_lines"))
    )
    return Output(spark, output_dir).parquet("score_history", scores)


def scores_as_of(
    spark: SparkSession, input_dir: str, *, day: str = "9999-12-31"
) -> DataFrame:
    """Return each company's score as of ``day`` from the output directory of ``backfill_score_history``."""
    return history.as_of(Output(spark, input_dir).read("score_history"), day)
