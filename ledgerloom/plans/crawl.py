"""Reports that list the URLs for a crawler to fetch."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import crawl
from ledgerloom.sources.tables import read_table


def page_targets(
    spark: SparkSession, input_dir: str, *, base_url: str = crawl.BASE_URL
) -> DataFrame:
    """Return the statement, overview and news URLs for every entry in the company master."""
    return crawl.page_targets(read_table(spark, input_dir, "companies"), base_url)


def crawl_backlog(
    spark: SparkSession, input_dir: str, *, base_url: str = crawl.BASE_URL
) -> DataFrame:
    """Return the pending URLs of an interrupted crawl, with the attempt count for each."""
    companies = read_table(spark, input_dir, "companies")
    return crawl.pending_urls(
        companies, read_table(spark, input_dir, "raw_pages"), base_url
    )
