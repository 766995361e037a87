"""Reports on quarterly filings and news."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.models.classifiers import split_filings
from ledgerloom.operators import filings, news
from ledgerloom.plans.risk import altman_health_score
from ledgerloom.sources.tables import read_table


def filing_ratios(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return dated filings with six ratios, imputing nulls from the same company's neighbouring filings."""
    return filings.imputed_filing_ratios(
        read_table(spark, input_dir, "simple_statements")
    )


def news_statistics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize each company's news sentiment and the date range of its articles."""
    return news.news_statistics(read_table(spark, input_dir, "news_articles"))


def news_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count articles and companies by crawl month and exchange."""
    articles = read_table(spark, input_dir, "news_articles")
    return news.crawl_coverage(articles, read_table(spark, input_dir, "companies"))


def fraud_watchlist(spark: SparkSession, input_dir: str) -> DataFrame:
    """List companies whose filings trigger a fraud rule, with the reasons and their current health rating."""
    return filings.fraud_watchlist(
        filing_ratios(spark, input_dir),
        news_statistics(spark, input_dir),
        altman_health_score(spark, input_dir),
        read_table(spark, input_dir, "companies"),
    )


def train_test_split(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the labelled filings with a deterministic 80/20 train/test split."""
    volatility = news_statistics(spark, input_dir).select(
        "symbol", "news_sentiment_score_std"
    )
    labelled = filings.with_labels(
        filings.with_news(filing_ratios(spark, input_dir), volatility)
    )
    return split_filings(labelled).select(
        "line_no", "symbol", "date", "is_healthy", "is_fraud", "split"
    )
