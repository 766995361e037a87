"""Reports on the scraped statement lines and how they are cleaned."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerloom.operators import lines, panel
from ledgerloom.sources.sinks import Output
from ledgerloom.sources.storage import join_path, exists, read_metadata_file
from ledgerloom.sources.tables import (
    files_digest,
    read_for_parsing,
    read_table,
    table_location,
)
from ledgerloom.stores.publication import Publication

EXAMPLE_SYMBOLS = ("ZOVA9", "ZOVA9", "NOSUCH")

# Metadata file where the panel job records a digest of the panel's source statement files.
PANEL_SOURCES = "panel/_built_from"


def statement_panel(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return twelve level metrics and seven ratios per company and year.

    Most reports build on this one. If the panel job has written its output to ``input_dir`` and the statement
    files have not changed since, that much smaller table is read instead of the statement lines.
    """
    stored_panel = _current_panel(spark, input_dir)
    return (
        panel.build_panel(_lines(spark, input_dir))
        if stored_panel is None
        else stored_panel
    )


def company_history(
    spark: SparkSession, input_dir: str, *, symbols: Sequence[str] = EXAMPLE_SYMBOLS
) -> DataFrame:
    """Return the panel rows for ``symbols``. Duplicate and unknown symbols are ignored.

    If ``input_dir`` is a store with a publication, only the shards for these symbols are read. Otherwise the
    filter is pushed down to the scan of the stored panel, or of the statement lines if the panel is missing or stale.
    """
    if not exists(spark, table_location(input_dir, "statement_lines")):
        return Publication(Output(spark, input_dir)).table("panel").look_up(symbols)
    is_requested = col("symbol").isin(list(symbols))
    stored_panel = _current_panel(spark, input_dir)
    if stored_panel is not None:
        return stored_panel.where(is_requested)
    return panel.build_panel(
        read_table(spark, input_dir, "statement_lines").where(is_requested)
    )


def growth_series(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each company's yearly revenue growth and profit growth."""
    return panel.yearly_growth(
        panel.reported_levels(lines.valid_lines(_lines(spark, input_dir)))
    )


def canonical_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one value per company, level metric and year, mapping labels by keyword."""
    return lines.canonical_lines(_lines(spark, input_dir))


def exact_label_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one value per company, metric and year, mapping labels by exact match against ``metric_labels``."""
    return lines.exact_label_lines(
        _lines(spark, input_dir), read_table(spark, input_dir, "metric_labels")
    )


def amount_parsing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare strict and lenient parsing of every amount to show where the lenient parser guesses."""
    return lines.compare_amount_rules(_lines(spark, input_dir))


def label_mapping_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Audit each distinct label to find dropped labels and conflicts between the keyword and exact mappings."""
    raw_lines = read_table(spark, input_dir, "statement_lines")
    return lines.audit_labels(raw_lines, read_table(spark, input_dir, "metric_labels"))


def statement_years(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the years collected for each company."""
    return lines.collected_years(_lines(spark, input_dir))


def processing_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return a single-row summary of the outcomes of all companies and lines in a panel run."""
    return lines.summarize_line_outcomes(_lines(spark, input_dir))


def restatements(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the values that changed between a company's earliest and latest crawl."""
    return lines.restatements(_lines(spark, input_dir))


def _current_panel(spark: SparkSession, input_dir: str) -> DataFrame | None:
    stored_digest = read_metadata_file(spark, join_path(input_dir, PANEL_SOURCES))
    is_current = stored_digest and stored_digest == files_digest(
        spark, input_dir, "statement_lines"
    )
    return spark.read.parquet(join_path(input_dir, "panel")) if is_current else None


def _lines(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_for_parsing(spark, input_dir, "statement_lines")
