"""Compare companies with their industry, the overall market and their own history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    greatest,
    median,
    struct,
    try_divide,
    when,
)

from ledgerloom.figures import KEY_RATIOS, RATIOS
from ledgerloom.functions.reshape import melt
from ledgerloom.operators.companies import with_attribute
from ledgerloom.operators.panel import latest_rows
from ledgerloom.operators.quantiles import approximate_quantiles, exact_quantiles
from ledgerloom.operators.skew import join_lookup
from ledgerloom.sources.storage import materialize

PERCENTS = (5, 25, 50, 75, 95)

# Stricter than the usual 3.5 for robust z-scores: ratios have heavy tails, and a company has dozens of them.
ANOMALY_THRESHOLD = 5.0
MIN_MARKET_COMPANIES = 20
MIN_HISTORY_YEARS = 3
# The interquartile range and the median absolute deviation of a standard normal distribution.
_NORMAL_IQR = 1.349
_NORMAL_MAD = 0.6745


def compare_with_industry(panel: DataFrame, companies: DataFrame) -> DataFrame:
    """Compare each company's latest key ratios with the mean and exact median of its industry."""
    latest = with_attribute(
        latest_rows(panel).select("symbol", *KEY_RATIOS), companies, "category"
    )
    values = materialize(latest, "latest-ratios").select(
        "symbol", "category", melt(KEY_RATIOS, "metric", "value")
    )
    industry_stats = materialize(
        exact_quantiles(values, ["category", "metric"], {"median": 0.5}), "industries"
    )
    return join_lookup(values, industry_stats, ["category", "metric"]).selectExpr(
        "symbol",
        "metric",
        "category",
        "value AS company_value",
        "coalesce(n, 0) AS peers",
        "mean AS industry_mean",
        "median AS industry_median",
    )


def ratio_quantiles(
    panel: DataFrame, percentiles: Sequence[int] = PERCENTS
) -> DataFrame:
    """Compute approximate market-wide percentiles per ratio and year using mergeable sketches."""
    values = panel.select("year", melt(RATIOS, "metric", "value"))
    return approximate_quantiles(values, ["year", "metric"], percentiles)


def find_anomalies(panel: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Return ratios whose absolute robust z-score against the market or company history exceeds ``threshold``.

    ``market_score`` is the deviation from that year's market median, scaled by the normalized interquartile
    range. ``history_score`` is the deviation from the company's median across years, scaled by the larger of
    its own spread and the market's, so a historically stable company is not flagged for an ordinary change.
    Using medians prevents outlier masking. A score is null when there is insufficient data, and ``reason``
    indicates which scores exceed the threshold.

    Zeros are excluded. The panel uses 0 for an undefined ratio, such as growth in a company's first year,
    and many zeros would shrink the market spread and cause false positives.
    """
    ratios = materialize(panel.select("symbol", "year", *RATIOS), "ratios")
    values = ratios.select("symbol", "year", melt(RATIOS, "metric", "value")).where(
        "value != 0"
    )
    market_stats = (
        exact_quantiles(
            values,
            ["year", "metric"],
            {"low": 0.25, "market_median": 0.5, "high": 0.75},
        )
        .where(col("n") >= MIN_MARKET_COMPANIES)
        .selectExpr(
            "year",
            "metric",
            "market_median",
            f"(high - low) / {_NORMAL_IQR}D AS market_spread",
        )
    )
    history_window = Window.partitionBy("symbol", "metric")
    deviation = expr("value - own_median")
    spread = greatest(
        median(F.abs(deviation)).over(history_window) / _NORMAL_MAD, "market_spread"
    )
    has_history = count("*").over(history_window) >= MIN_HISTORY_YEARS
    is_market_anomaly = F.abs("market_score") > threshold
    is_history_anomaly = F.abs("history_score") > threshold
    # Safe to broadcast: four-digit years and seven ratios limit the market statistics to 63,000 rows.
    return (
        values.join(broadcast(market_stats), ["year", "metric"], "left")
        .withColumn("own_median", median("value").over(history_window))
        .select(
            "symbol",
            "year",
            "metric",
            "value",
            "market_median",
            expr("try_divide(value - market_median, market_spread) AS market_score"),
            "own_median",
            when(has_history, try_divide(deviation, spread)).alias("history_score"),
        )
        .withColumn(
            "reason",
            when(is_market_anomaly & is_history_anomaly, "both")
            .when(is_market_anomaly, "market")
            .when(is_history_anomaly, "history"),
        )
        .where("reason IS NOT NULL")
    )


def flag_companies(anomalies: DataFrame) -> DataFrame:
    """Summarize anomalies per company: counts by type, the latest affected year and the most severe anomaly."""
    severity = greatest(F.abs("market_score"), F.abs("history_score")).alias("severity")
    return (
        anomalies.groupBy("symbol")
        .agg(
            expr("count_if(reason != 'history') AS market_anomalies"),
            expr("count_if(reason != 'market') AS history_anomalies"),
            F.max("year").alias("last_year"),
            F.max(struct(severity, "year", "metric", "value")).alias("worst"),
        )
        .selectExpr(
            "*",
            *(
                f"worst.{field} AS worst_{field}"
                for field in ("year", "metric", "value", "severity")
            ),
        )
        .drop("worst")
    )
