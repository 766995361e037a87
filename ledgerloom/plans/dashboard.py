"""Reports that feed the company dashboard's pages and charts, computed for all companies at once."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import companies, display, reports
from ledgerloom.operators.panel import latest_rows
from ledgerloom.plans.statements import statement_panel
from ledgerloom.sources.tables import read_table


def company_directory(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the companies in the panel with their display names."""
    return companies.directory(
        statement_panel(spark, input_dir), read_table(spark, input_dir, "companies")
    )


def company_indicators(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build each company's fact sheet of profitability, liquidity, leverage, growth and key level metrics."""
    return reports.fact_sheets(
        statement_panel(spark, input_dir), read_table(spark, input_dir, "companies")
    )


def display_panel(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the panel with display rules applied: level metric defaults, derived equity and both growth rates."""
    return display.display_panel(statement_panel(spark, input_dir))


def latest_snapshot(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the latest display metrics for each company."""
    return latest_rows(display_panel(spark, input_dir))


def trend_arrays(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each company's yearly display metrics as parallel arrays."""
    return display.trend_arrays(display_panel(spark, input_dir))


def trend_series(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return yearly chart series, with level metrics in millions and ratios as percentages."""
    return reports.trend_series(statement_panel(spark, input_dir))


def metric_series(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return unscaled yearly series of the financial, ratio and growth metrics."""
    return reports.metric_series(statement_panel(spark, input_dir))


def radar_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the latest values of the ten radar chart metrics for each company."""
    return reports.radar_profile(statement_panel(spark, input_dir))


def financial_structure(spark: SparkSession, input_dir: str) -> DataFrame:
    """Break down each company's latest assets and funding into three components each."""
    return reports.financial_structure(statement_panel(spark, input_dir))


def benchmark_comparison(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each company's latest key ratios with fixed benchmarks."""
    return reports.compare_with_benchmarks(statement_panel(spark, input_dir))
