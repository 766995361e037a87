"""Input table schemas and readers. Each table is a file or folder named ``<table>.parquet`` in one input folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from ledgerloom.sources.storage import join_path

SCHEMAS = {
    "statement_lines": (
        "line_no bigint, symbol string, metric string, year string, value string, crawled_date date"
    ),
    "companies": (
        "line_no bigint, symbol string, name string, exchange string, category string, price double,"
        " crawled_date date"
    ),
    "simple_statements": (
        "line_no bigint, symbol string, date string, revenue string, profit string, assets string,"
        " liabilities string"
    ),
    "news_articles": (
        "symbol string, title string, date string, summary string, url string, sentiment_score double,"
        " crawled_date date"
    ),
    "company_profiles": (
        "symbol string, company_name string, business_type string, industry string, market_cap double,"
        " revenue double, profit double, employees double, crawled_date date"
    ),
    "cluster_labels": "line_no bigint, symbol string, cluster int",
    "metric_labels": "label string, metric string",
    "listing_responses": "response_id bigint, url string, fetched_at timestamp_ntz, body string",
    "raw_pages": (
        "page_id bigint, symbol string, kind string, url string, fetched_at timestamp_ntz, body string"
    ),
    "archive_files": "file_path string, content string, modified_at timestamp_ntz",
}

# Repartition keys for tables that are expensive to parse. Lines from the same crawl stay in one
# partition, so they can still be partially aggregated before the next shuffle.
_REPARTITION_KEYS = {
    "statement_lines": ("symbol", "crawled_date"),
    "raw_pages": ("page_id",),
    "listing_responses": ("response_id",),
    "archive_files": ("file_path",),
}


def table_location(input_dir: str, table: str) -> str:
    """Return the path of an input table."""
    return join_path(input_dir, f"{table}.parquet")


def column_names(table: str) -> tuple[str, ...]:
    """Return the column names in an input table's declared schema."""
    return tuple(column.split()[0] for column in SCHEMAS[table].split(","))


def read_table(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_location(input_dir, table))


def files_digest(spark: SparkSession, input_dir: str, *tables: str) -> str:
    """Hash the tables' file metadata to detect added, removed or rewritten files. No data is read."""
    locations = [table_location(input_dir, table) for table in tables]
    files = spark.read.load(locations, "binaryFile", recursiveFileLookup=True)
    return str(
        files.select(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]
    )


def read_for_parsing(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read a table whose rows are much more expensive to parse than to scan.

    A few megabytes of compressed text form a single split, which would leave most cores idle, so such
    a table is repartitioned first. A table that already has enough splits is not shuffled.
    """
    df = read_table(spark, input_dir, table)
    parallelism = spark.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism, *_REPARTITION_KEYS[table])
