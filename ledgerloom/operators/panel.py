"""Build the panel: one row per company and year, with twelve level metrics and seven ratios.

If a company reports a metric in any year, its missing values in other years are filled with 0. A metric
that it never reports stays null, as does every ratio that depends on it: a bank has no cost of goods,
which is not the same as a cost of zero.

Years have four digits, so a company's window partition stays small regardless of its input line count.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    desc,
    expr,
    lit,
    row_number,
    struct,
    when,
)

from ledgerloom.figures import LEVEL_METRICS, RATIO_TERMS
from ledgerloom.operators.lines import crawled_levels, line_precedence, valid_lines

BY_YEAR = "PARTITION BY symbol ORDER BY year"
_ALL_YEARS = f"{BY_YEAR} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
_EARLIER_YEARS = f"{BY_YEAR} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def build_panel(lines: DataFrame) -> DataFrame:
    """Build the panel from scraped statement lines."""
    return complete_panel(reported_levels(valid_lines(lines)))


def reported_levels(validated_lines: DataFrame) -> DataFrame:
    """Deduplicate valid lines and pivot them to one column per level metric, null where unreported.

    Deduplication keeps the first line within each crawl and then the latest crawl. Both steps compare
    primitive values, so they run as hash aggregates, and the first merges each year of a crawled statement
    into one row before any shuffle. The repartition by symbol receives at most one row per company,
    year and crawl date, and downstream windows and joins reuse that partitioning.
    """
    latest_value_template = "max_by({0}, if({0} IS NULL, NULL, crawled_date)) AS {0}"
    by_year = (
        crawled_levels(validated_lines).repartition("symbol").groupBy("symbol", "year")
    )
    return by_year.agg(
        *(expr(latest_value_template.format(level)) for level in LEVEL_METRICS)
    )


def complete_panel(reported: DataFrame) -> DataFrame:
    """Fill missing values of reported level metrics and add the ratios. A zero denominator yields 0."""
    level_exprs = (
        f"{_zero_if_ever_reported(level, level)} AS {level}" for level in LEVEL_METRICS
    )
    ratio_exprs = (
        f"if({denominator} = 0 AND {numerator} IS NOT NULL, 0, try_divide({numerator}, {denominator})) AS {ratio}"
        for ratio, (numerator, denominator) in RATIO_TERMS.items()
    )
    filled = reported.selectExpr(
        "symbol", "year", *level_exprs, f"{_growth('revenue')} AS revenue_growth"
    )
    return filled.selectExpr(
        "symbol", "year", *LEVEL_METRICS, *ratio_exprs, "revenue_growth"
    )


def yearly_growth(reported: DataFrame) -> DataFrame:
    """Compute revenue and profit growth per company and year."""
    return reported.selectExpr(
        "symbol",
        "year",
        f"{_growth('revenue')} AS revenue_growth",
        f"{_growth('net_income')} AS profit_growth",
    )


def latest_rows(panel: DataFrame, with_first: Sequence[str] = ()) -> DataFrame:
    """Return the latest row for each company, regardless of its age.

    For each column in ``with_first``, ``first_<column>`` holds its value in the company's first year.
    """
    latest_first_window = Window.partitionBy("symbol").orderBy(desc("year"))
    first_value_exprs = (
        f"first({column}) OVER ({_ALL_YEARS}) AS first_{column}"
        for column in with_first
    )
    return (
        panel.selectExpr("*", *first_value_exprs)
        .withColumn("_age", row_number().over(latest_first_window))
        .where("_age = 1")
        .drop("_age")
    )


def latest_levels(validated_lines: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Compute the ``levels`` of each company's latest panel row directly from valid lines.

    Each metric needs only the highest-precedence line from its last reported year. If that is not the
    company's latest year, the value is 0. This keeps streaming state to a single row per company.
    """
    line = struct("year", *line_precedence(), "value")
    latest_line_aggs = (
        F.max(when(col("metric") == level, line)).alias(level) for level in levels
    )
    value_exprs = (
        f"if({level}.year < year, 0, {level}.value) AS {level}" for level in levels
    )
    per_company = validated_lines.groupBy("symbol").agg(
        F.max("year").alias("year"), *latest_line_aggs
    )
    return per_company.selectExpr("symbol", "year", *value_exprs)


def with_year_count(panel: DataFrame) -> DataFrame:
    """Add a ``years`` column with each company's row count."""
    return panel.selectExpr("*", f"int(count(*) OVER ({_ALL_YEARS})) AS years")


def pivot_cells_to_panel(
    cells: DataFrame, metrics: Sequence[str] = LEVEL_METRICS
) -> DataFrame:
    """Pivot unique ``(symbol, metric, year, value)`` cells to a row per company and year."""
    columns = (
        expr(f"max(if(metric = '{metric}', value, NULL)) AS {metric}")
        for metric in metrics
    )
    return cells.repartition("symbol").groupBy("symbol", "year").agg(*columns)


def union_panels(**panels: DataFrame) -> DataFrame:
    """Union panels by column name, adding a ``source`` column. Missing columns are null and duplicates are kept."""
    tagged_panels = (
        panel.select(lit(source).alias("source"), "*")
        for source, panel in panels.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_panels,
    )


def count_companies(panel: DataFrame, rejected_lines: DataFrame) -> DataFrame:
    """Return a single row counting the companies in the input lines and those included in the panel."""
    symbols = panel.selectExpr("symbol", "true AS in_panel").union(
        rejected_lines.selectExpr("symbol", "false")
    )
    return (
        symbols.groupBy("symbol")
        .agg(bool_or("in_panel").alias("in_panel"))
        .selectExpr(
            "count(*) AS companies_found", "count_if(in_panel) AS companies_processed"
        )
    )


def _zero_if_ever_reported(value_expr: str, level: str) -> str:
    return (
        f"if(count({level}) OVER ({_ALL_YEARS}) > 0, coalesce({value_expr}, 0), NULL)"
    )


def _growth(level: str) -> str:
    """Build SQL for growth since ``level`` was last reported: 0 if undefined, or null if it is never reported."""
    previous = f"last({level}, true) OVER ({_EARLIER_YEARS})"
    return _zero_if_ever_reported(f"try_divide({level}, {previous}) - 1", level)
