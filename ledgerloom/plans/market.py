"""Reports that compare companies with their industry and the overall market."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import market, rankings
from ledgerloom.plans.statements import statement_panel
from ledgerloom.sources.tables import read_table


def industry_comparison(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each company's latest key ratios with its industry mean and median."""
    companies = read_table(spark, input_dir, "companies")
    return market.compare_with_industry(statement_panel(spark, input_dir), companies)


def industry_leaderboards(
    spark: SparkSession, input_dir: str, *, size: int = rankings.LEADERBOARD_SIZE
) -> DataFrame:
    """Return the top companies by health score in each industry."""
    companies = read_table(spark, input_dir, "companies")
    return rankings.industry_leaderboards(
        statement_panel(spark, input_dir), companies, size
    )


def ratio_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute approximate market-wide quantiles for each ratio and year."""
    return market.ratio_quantiles(statement_panel(spark, input_dir))


def anomalies(
    spark: SparkSession, input_dir: str, *, threshold: float = market.ANOMALY_THRESHOLD
) -> DataFrame:
    """Find yearly ratios that are outliers relative to the market or the company's own history."""
    return market.find_anomalies(statement_panel(spark, input_dir), threshold)


def anomalous_companies(
    spark: SparkSession, input_dir: str, *, threshold: float = market.ANOMALY_THRESHOLD
) -> DataFrame:
    """List companies with anomalous ratios, along with the most extreme outlier for each."""
    return market.flag_companies(anomalies(spark, input_dir, threshold=threshold))
