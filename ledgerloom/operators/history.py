"""Point-in-time ratings, computed only from the statement lines available as of each crawl."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lead, lit, struct, when

from ledgerloom.operators.lines import crawled_levels
from ledgerloom.operators.scores import ALTMAN_LEVELS, with_altman_score


def score_history(usable_lines: DataFrame) -> DataFrame:
    """Return each company's Altman score per crawl date (``valid_from``), valid until its next crawl.

    All dates are scored in a single pass. For each level metric, a running maximum selects the most recently crawled
    value for the latest year that has one. If that is not the company's latest year so far, the metric is set to 0.
    The window contains one row per crawl date and year, regardless of how many statement lines the company has.
    """
    crawl_window = Window.partitionBy("symbol").orderBy("crawled_date", "year")
    running_window = crawl_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    latest_values = (
        F.max(when(isnotnull(level), struct("year", "crawled_date", level)))
        .over(running_window)
        .alias(level)
        for level in ALTMAN_LEVELS
    )
    snapshots = crawled_levels(usable_lines, ALTMAN_LEVELS).select(
        "symbol",
        col("crawled_date").alias("valid_from"),
        lead("crawled_date").over(crawl_window).alias("valid_to"),
        F.max("year").over(running_window).alias("year"),
        *latest_values,
    )
    period_cols = ["symbol", "valid_from", "valid_to", "year"]
    levels = (
        f"if({level}.year < year, 0, {level}.{level}) AS {level}"
        for level in ALTMAN_LEVELS
    )
    end_of_day = snapshots.where("NOT valid_to <=> valid_from").selectExpr(
        *period_cols, *levels
    )
    return with_altman_score(end_of_day).select(
        *period_cols, "z_score", "health_score", "risk_level"
    )


def as_of(history: DataFrame, as_of_date: date | str) -> DataFrame:
    """Return the record valid on ``as_of_date`` for each company crawled on or before that date."""
    as_of_date = lit(as_of_date).cast("date")
    return history.where(
        (col("valid_from") <= as_of_date)
        & (isnull("valid_to") | (as_of_date < col("valid_to")))
    )
