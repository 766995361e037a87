"""Company master data lookups by symbol.

The master table is append-only, so a symbol can have many records. The latest by ``line_no`` is used.
Records are deduplicated by symbol before every join to avoid fan-out and skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, isnotnull, max_by, struct

from ledgerloom.figures import UNKNOWN

MASTER_FIELDS = ("name", "exchange", "category", "price", "crawled_date")


def latest_entries(companies: DataFrame) -> DataFrame:
    """Return the latest record for each non-null symbol, with its latest non-null name as ``last_name``."""
    entry = max_by(struct(*MASTER_FIELDS), "line_no").alias("entry")
    last_name = expr("max_by(name, if(name IS NULL, NULL, line_no)) AS last_name")
    by_symbol = companies.where("symbol IS NOT NULL").groupBy("symbol")
    return by_symbol.agg(entry, last_name).select("symbol", "entry.*", "last_name")


def latest_names(companies: DataFrame) -> DataFrame:
    """Return the latest non-null name for each symbol."""
    return (
        companies.where("name IS NOT NULL")
        .groupBy("symbol")
        .agg(expr("max_by(name, line_no) AS name"))
    )


def with_name(df: DataFrame, companies: DataFrame) -> DataFrame:
    """Add the latest ``name``, falling back to the symbol, and a ``named`` flag that is true if a name was found."""
    return join_names(df, latest_names(companies))


def join_names(df: DataFrame, names: DataFrame) -> DataFrame:
    """Like :func:`with_name`, but takes the precomputed result of :func:`latest_names`."""
    return df.join(names, "symbol", "left").withColumns(
        {"name": coalesce("name", "symbol"), "named": isnotnull("name")}
    )


def with_attribute(df: DataFrame, companies: DataFrame, attribute: str) -> DataFrame:
    """Add ``category`` or ``exchange`` from the symbol's latest record, defaulting to 'Unknown'."""
    latest = companies.groupBy("symbol").agg(
        max_by(attribute, "line_no").alias(attribute)
    )
    return df.join(latest, "symbol", "left").fillna(UNKNOWN, [attribute])


def directory(panel: DataFrame, companies: DataFrame) -> DataFrame:
    """List the companies in the panel with their names and the years covered."""
    year_ranges = panel.groupBy("symbol").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("latest_year"),
        count("*").cast("int").alias("years"),
    )
    return with_name(year_ranges, companies).select(
        "symbol", "name", "named", "first_year", "latest_year", "years"
    )
