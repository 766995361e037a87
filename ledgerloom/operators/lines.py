"""Validate and deduplicate scraped statement lines to one value per company, metric and year.

A line is *valid* if its label maps to a level metric and its year can be parsed. Among valid lines with the
same company, metric and year, the latest crawl takes precedence because later crawls restate figures. Within
a crawl, the first line takes precedence because a total precedes its components.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    col,
    collect_set,
    count,
    count_distinct,
    expr,
    inline,
    isnotnull,
    lit,
    lower,
    max_by,
    min_by,
    sort_array,
    struct,
    when,
)

from ledgerloom.figures import LEVEL_METRICS
from ledgerloom.functions.dates import fiscal_year
from ledgerloom.functions.labels import match_level_keyword, year_in_label
from ledgerloom.functions.numbers import (
    finite_or_null,
    lenient_amount,
    zero_if_null,
    relative_change,
    strict_amount,
)
from ledgerloom.functions.reshape import with_optimizer_barrier
from ledgerloom.operators.skew import join_lookup

FIGURE_KEY = ("symbol", "metric", "year")


def with_level(
    df: DataFrame, label_col: str = "metric", level_col: str = "level"
) -> DataFrame:
    """Add ``level_col`` with the level metric that matches ``label_col``, or null if none matches."""
    lowercased = df.withColumn("_lowered", with_optimizer_barrier(lower(label_col)))
    return lowercased.withColumn(
        level_col, with_optimizer_barrier(match_level_keyword(label_col, "_lowered"))
    ).drop("_lowered")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``fiscal_year``, ``level`` and ``amount`` columns. The input year and value may be strings or numbers."""
    value = col("value")
    is_string = dict(lines.dtypes)["value"] == "string"
    classified = with_level(
        lines.withColumn(
            "fiscal_year",
            with_optimizer_barrier(fiscal_year(col("year").cast("string"))),
        )
    )
    return classified.withColumn(
        "amount",
        (
            lenient_amount(value)
            if is_string
            else zero_if_null(finite_or_null(value.cast("double")))
        ),
    )


def valid_lines(lines: DataFrame) -> DataFrame:
    """Return the valid lines, with the matched level as ``metric`` and numeric ``year`` and ``value`` columns."""
    return (
        classify_lines(lines)
        .where("level IS NOT NULL AND fiscal_year IS NOT NULL")
        .selectExpr(
            "symbol",
            "level AS metric",
            "fiscal_year AS year",
            "amount AS value",
            "line_no",
            "crawled_date",
        )
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the invalid lines with their original columns and a rejection ``reason``."""
    return (
        classify_lines(lines)
        .where("level IS NULL OR fiscal_year IS NULL")
        .selectExpr(
            *lines.columns, "if(level IS NULL, 'unknown_label', 'bad_year') AS reason"
        )
    )


def line_precedence() -> list[Column]:
    """Return sort keys whose maximum is the first line of the latest crawl."""
    return [col("crawled_date"), bitwise_not("line_no").alias("earliness")]


def winning_lines(validated_lines: DataFrame) -> DataFrame:
    """Deduplicate lines by company, metric and year, counting the input lines per key in ``lines_seen``.

    Using an aggregate rather than a window merges duplicates before the shuffle and also supports streaming
    DataFrames. The crawl date and line number are packed into one decimal, because comparing a struct
    would force a sort-based aggregation.
    """
    precedence = f"coalesce(unix_date(crawled_date), {-(2**31)}) * {2**64}BD - line_no"
    return (
        validated_lines.withColumn("precedence", expr(precedence))
        .groupBy(*FIGURE_KEY)
        .agg(
            max_by("value", "precedence").alias("value"),
            max_by("line_no", "precedence").alias("line_no"),
            F.max("crawled_date").alias("crawled_date"),
            count("*").alias("lines_seen"),
        )
    )


def canonical_lines(lines: DataFrame) -> DataFrame:
    """Return one value per company, metric and year, with its source line number and crawl date."""
    return winning_lines(valid_lines(lines)).drop("lines_seen")


def crawled_levels(
    validated_lines: DataFrame, levels: Sequence[str] = LEVEL_METRICS
) -> DataFrame:
    """Pivot valid lines to one row per company, year and crawl date, using the first line for each of ``levels``."""
    first_value_template = "min_by(value, if(metric = '{0}', line_no, NULL)) AS {0}"
    return validated_lines.groupBy("symbol", "year", "crawled_date").agg(
        *(expr(first_value_template.format(level)) for level in levels)
    )


def exact_label_lines(lines: DataFrame, metric_labels: DataFrame) -> DataFrame:
    """Like :func:`canonical_lines`, but map labels by exact match against ``metric_labels``.

    This misses unlisted label variants, but distinguishes labels that share a keyword, such as net
    income and the parent company's share of it.
    """
    validated_lines = (
        join_lookup(
            lines.withColumnRenamed("metric", "label"),
            metric_labels,
            ["label"],
            "inner",
        )
        .withColumns(
            {"year": fiscal_year(col("year")), "value": lenient_amount(col("value"))}
        )
        .where("year IS NOT NULL")
    )
    return winning_lines(validated_lines).select(*FIGURE_KEY, "value", "line_no")


def compare_amount_rules(lines: DataFrame) -> DataFrame:
    """Parse each line's amount with both the strict and lenient rules, and flag whether the results agree."""
    value = col("value")
    return lines.select(
        "line_no",
        strict_amount(value).alias("strict_value"),
        lenient_amount(value).alias("lenient_value"),
    ).withColumn("agree", expr("strict_value <=> lenient_value"))


def audit_labels(lines: DataFrame, metric_labels: DataFrame) -> DataFrame:
    """Count lines and companies per distinct label, and compare its keyword and exact-match mappings."""
    label_counts = lines.groupBy(expr("coalesce(metric, '') AS label")).agg(
        count("*").alias("lines"), count_distinct("symbol").alias("companies")
    )
    status = """
        CASE WHEN keyword_metric IS NULL AND exact_metric IS NULL THEN 'unmapped'
             WHEN exact_metric IS NULL THEN 'keyword_only'
             WHEN keyword_metric IS NULL THEN 'exact_only'
             WHEN keyword_metric = exact_metric THEN 'agree'
             ELSE 'conflict' END"""
    return (
        with_level(label_counts, "label", "keyword_metric")
        .join(
            metric_labels.withColumnRenamed("metric", "exact_metric"), "label", "left"
        )
        .withColumn("status", expr(status))
    )


def collected_years(lines: DataFrame) -> DataFrame:
    """Collect each company's distinct years from the year column and from its labels, in descending order."""
    years = lines.select(
        "symbol",
        fiscal_year(col("year")).alias("year"),
        year_in_label(col("metric")).alias("label_year"),
    )
    return (
        years.distinct()
        .groupBy("symbol")
        .agg(
            sort_array(collect_set("year"), asc=False).alias("years"),
            sort_array(collect_set("label_year"), asc=False).alias("label_years"),
        )
    )


def summarize_line_outcomes(lines: DataFrame) -> DataFrame:
    """Return a single summary row with company counts and line counts by outcome."""
    level_bit = f"shiftleft(1, int(array_position(array{LEVEL_METRICS}, level)))"
    per_year = (
        classify_lines(lines)
        .groupBy("symbol", "fiscal_year")
        .agg(
            expr("count(*) AS total"),
            expr("count(level) AS mapped"),
            expr(f"coalesce(bit_count(bit_or({level_bit})), 0) AS levels"),
        )
        .selectExpr(
            "symbol",
            "total",
            "total - mapped AS unmapped",
            "if(fiscal_year IS NULL, mapped, 0) AS bad_year",
            "if(fiscal_year IS NULL, 0, mapped - levels) AS superseded",
            "if(fiscal_year IS NULL, 0, levels) AS kept",
        )
    )
    count_cols = per_year.columns[1:]
    per_company = per_year.groupBy("symbol").agg(
        expr("count_if(kept > 0) AS years"),
        *(F.sum(name).alias(name) for name in count_cols),
    )
    return per_company.selectExpr(
        "count(*) AS companies_found",
        "count_if(years > 0) AS companies_processed",
        "coalesce(sum(years), 0) AS company_years",
        *(f"coalesce(sum({name}), 0) AS {name}_lines" for name in count_cols),
    )


def restatements(lines: DataFrame) -> DataFrame:
    """Return the figures whose value differs between the earliest and latest crawls.

    Metrics stay in wide format until they are compared, so a task holds and shuffles one row per company,
    year and crawl date rather than one per line.
    """

    def summarize_history(level: str) -> Column:
        crawl_date = when(isnotnull(level), col("crawled_date"))
        return struct(
            lit(level).alias("metric"),
            F.min(crawl_date).alias("first_date"),
            F.max(crawl_date).alias("last_date"),
            count(level).alias("crawls"),
            min_by(level, crawl_date).alias("first_value"),
            max_by(level, crawl_date).alias("last_value"),
        )

    return (
        crawled_levels(valid_lines(lines))
        .groupBy("symbol", "year")
        .agg(array(*map(summarize_history, LEVEL_METRICS)).alias("histories"))
        .select("symbol", "year", inline("histories"))
        .select(
            *FIGURE_KEY,
            "first_date",
            "last_date",
            "crawls",
            "first_value",
            "last_value",
        )
        .where("first_value != last_value")
        .withColumn(
            "relative_change", relative_change(col("first_value"), col("last_value"))
        )
    )
