"""Financial ratios, health and fraud rules, and model training data for quarterly filings.

Labels are derived by rules from the same features the models train on. A high model score only shows that
the model has learned those rules; it is not evidence of real fraud.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from ledgerloom.figures import FILING_AMOUNTS
from ledgerloom.functions.dates import filing_date
from ledgerloom.functions.numbers import currency_amount
from ledgerloom.operators.companies import with_name
from ledgerloom.operators.news import VOLATILE_SENTIMENT, news_statistics
from ledgerloom.operators.scaling import Standardizer
from ledgerloom.operators.skew import fill_gaps, join_lookup
from ledgerloom.sources.storage import materialize

# Numerator and denominator of each ratio. Filings have only four amounts, so these ratios differ from
# the panel's even where the names match.
FILING_RATIOS = {
    "current_ratio": ("assets", "liabilities"),
    "debt_to_equity": ("liabilities", "assets - liabilities"),
    "return_on_assets": ("profit", "assets"),
    "return_on_equity": ("profit", "assets - liabilities"),
    "profit_margin": ("profit", "revenue"),
    "asset_turnover": ("revenue", "assets"),
}
NEWS_FEATURES = (
    "news_sentiment_score_mean",
    "news_sentiment_score_std",
    "news_sentiment_score_count",
)
SCALED_FEATURES = (*FILING_RATIOS, *NEWS_FEATURES)
FILING_FEATURES = (*FILING_AMOUNTS, *SCALED_FEATURES)

# A filing is healthy if it matches all health rules, and suspicious if it matches any fraud rule.
HEALTH_RULES = (
    "current_ratio > 1.5",
    "debt_to_equity < 2",
    "return_on_assets > 0.05",
    "profit_margin > 0.1",
)
FRAUD_RULES = {
    "high_margin": "profit_margin > 0.5",
    "high_turnover": "asset_turnover > 10",
    "volatile_news": f"news_sentiment_score_std > {VOLATILE_SENTIMENT}",
}


def cast_filings(filings: DataFrame) -> DataFrame:
    """Parse the date and the four amounts from strings. Unparseable values become null."""
    amounts = {amount: currency_amount(col(amount)) for amount in FILING_AMOUNTS}
    return filings.withColumns({"date": filing_date(col("date")), **amounts})


def undated_filings(filings: DataFrame) -> DataFrame:
    """Return the raw filings whose date cannot be parsed."""
    return filings.where(filing_date(col("date")).isNull())


def filing_ratios(filings: DataFrame) -> DataFrame:
    """Compute the six ratios for filings with a valid date. Stateless, so it also works on streaming DataFrames."""
    ratios = (
        f"try_divide({num}, {denom}) AS {ratio}"
        for ratio, (num, denom) in FILING_RATIOS.items()
    )
    return cast_filings(filings).where("date IS NOT NULL").selectExpr("*", *ratios)


def imputed_filing_ratios(filings: DataFrame) -> DataFrame:
    """Compute filing ratios and impute missing values from the same company's neighbouring filings."""
    return fill_gaps(
        filing_ratios(filings),
        "symbol",
        ["date", "line_no"],
        [*FILING_AMOUNTS, *FILING_RATIOS],
    )


def with_news(ratios: DataFrame, news_stats: DataFrame) -> DataFrame:
    """Add each company's news statistics to its filings, or nulls if it has no news."""
    joined = join_lookup(ratios, materialize(news_stats, "news-statistics"), ["symbol"])
    return joined.select(*ratios.columns, *news_stats.drop("symbol").columns)


def with_labels(features: DataFrame) -> DataFrame:
    """Add ``is_healthy`` and ``is_fraud`` as 0 or 1. A rule that evaluates to null is treated as false."""
    return features.selectExpr(
        "*",
        f"if({' AND '.join(HEALTH_RULES)}, 1, 0) AS is_healthy",
        f"if({' OR '.join(FRAUD_RULES.values())}, 1, 0) AS is_fraud",
    )


def filing_features(filings: DataFrame, news: DataFrame) -> DataFrame:
    """Join imputed ratios with news statistics. The result is materialized because standardization reads it twice."""
    return materialize(
        with_news(imputed_filing_ratios(filings), news_statistics(news)),
        "filing-features",
    )


def training_table(
    features: DataFrame, scaler: Standardizer, *, label_scaled: bool = False
) -> DataFrame:
    """Label the filing features and standardize them with a ``scaler`` fitted on :data:`SCALED_FEATURES`.

    Rule thresholds are in unscaled units, so labels are computed before standardization by default.
    With ``label_scaled``, they are computed afterwards and the thresholds are treated as z-scores.
    """
    return (
        with_labels(scaler.apply(features))
        if label_scaled
        else scaler.apply(with_labels(features))
    )


def fraud_alerts(ratios: DataFrame, news_stats: DataFrame) -> DataFrame:
    """Return the filings that match any fraud rule, with one flag per rule. ``ratios`` may be a streaming DataFrame."""
    return (
        join_lookup(ratios, news_stats, ["symbol"])
        .selectExpr(
            "line_no",
            "symbol",
            "date",
            "profit_margin",
            "asset_turnover",
            "news_sentiment_score_std AS news_std",
            *(f"({rule}) IS TRUE AS {name}" for name, rule in FRAUD_RULES.items()),
        )
        .where(" OR ".join(FRAUD_RULES))
    )


def fraud_watchlist(
    ratios: DataFrame, news_stats: DataFrame, scores: DataFrame, companies: DataFrame
) -> DataFrame:
    """Return the companies with a filing that matches a fraud rule, along with the reasons and their health rating.

    The volatile news rule applies equally to all of a company's filings, so they are aggregated before any join.
    """
    margin_rule, turnover_rule, news_rule = FRAUD_RULES.values()
    filing_stats = ratios.groupBy("symbol").agg(
        expr("count(*) AS filings"),
        expr("max(date) AS last_filed"),
        expr(f"count_if({margin_rule}) AS high_margin_filings"),
        expr(f"count_if({turnover_rule}) AS high_turnover_filings"),
        expr(f"count_if({margin_rule} OR {turnover_rule}) AS suspect_filings"),
        expr(f"max(if({margin_rule} OR {turnover_rule}, date, NULL)) AS last_suspect"),
    )
    flagged = (
        filing_stats.join(news_stats, "symbol", "left")
        .withColumn("volatile_news", expr(f"({news_rule}) IS TRUE"))
        .where("volatile_news OR suspect_filings > 0")
        .join(scores.select("symbol", "health_score", "risk_level"), "symbol", "left")
    )
    return with_name(flagged, companies).selectExpr(
        "symbol",
        "name",
        "filings",
        "if(volatile_news, filings, suspect_filings) AS flagged_filings",
        "high_margin_filings",
        "high_turnover_filings",
        "volatile_news",
        "if(volatile_news, last_filed, last_suspect) AS last_flagged",
        "health_score",
        "risk_level",
    )
