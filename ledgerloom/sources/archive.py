"""Readers for an archive of per-company CSV and JSON files.

The archive is either a table with one row per file or a folder, whose large CSV files are split into parts by
:mod:`text_files`. In both cases each row is parsed by the task that reads it, using its own file's header, and a
malformed file yields no rows instead of raising an error.
"""

import re
from enum import Enum
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    expr,
    forall,
    get,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    replace,
    size,
    substr,
    transform,
    url_decode,
    when,
)

from ledgerloom.figures import (
    DISPLAY_METRICS,
    FILING_AMOUNTS,
    PROFILE_AMOUNTS,
    TREND_METRICS,
)
from ledgerloom.functions.csv_text import csv_cells, split_csv_records, get_cell_by_name
from ledgerloom.functions.dates import (
    parse_strict_year,
    parse_four_digits,
    parse_iso_date,
)
from ledgerloom.functions.folders import can_open
from ledgerloom.functions.json_text import json_object
from ledgerloom.functions.numbers import stored_number, stored_number_or_infinity
from ledgerloom.sources.folder_scan import list_files, read_files
from ledgerloom.sources.storage import absolute_uri, join_path, exists
from ledgerloom.sources.tables import read_for_parsing, table_location
from ledgerloom.sources.text_files import SplitConfig, TextFiles, to_csv_parts

METRICS_FIELDS = ", ".join(f"{metric} double" for metric in DISPLAY_METRICS)
TRENDS_FIELDS = ", ".join(
    ["years array<string>", *(f"{metric} array<double>" for metric in TREND_METRICS)]
)


class FileKind(Enum):
    """Path template for each kind of file in the archive."""

    STATEMENTS = "raw/financial_data_{symbol}.csv"
    NEWS = "raw/news_{symbol}.csv"
    PROFILE = "raw/business_data_{symbol}.csv"
    FILINGS = "raw/financial_statements_{symbol}.csv"
    MATRIX = "unscaled/{symbol}.csv"
    SCALED_MATRIX = "processed/processed_{symbol}.csv"
    DISPLAY = "display/processed/{symbol}_processed.csv"
    METRICS = "display/metrics/{symbol}_metrics.json"
    TRENDS = "display/trends/{symbol}_trends.json"

    def path(self) -> Column:
        """Build the file path of this kind from the ``symbol`` column."""
        prefix, suffix = self.value.split("{symbol}")
        return concat(lit(prefix), "symbol", lit(suffix))

    def symbol_in(self, path: Column) -> Column:
        """Extract the symbol from a path of this kind. Return an empty string for any other path."""
        prefix, suffix = self.value.split("{symbol}")
        return regexp_extract(
            path, rf"\A{re.escape(prefix)}([A-Za-z0-9]+){re.escape(suffix)}\z", 1
        )

    def holds(self, path: Column) -> Column:
        """Check whether a path matches this kind. The prefix predicate is pushed down to the scan."""
        return path.startswith(self.value.partition("{")[0]) & (
            self.symbol_in(path) != ""
        )

    def select(self, files: DataFrame) -> DataFrame:
        """Filter to files of this kind and add the ``symbol`` extracted from each path."""
        path = col("file_path")
        return files.where(self.holds(path)).withColumn("symbol", self.symbol_in(path))


def read_archive(spark: SparkSession, location: str, *kinds: FileKind) -> DataFrame:
    """Read the ``archive_files`` table in ``location``, falling back to :func:`read_folder` if it does not exist."""
    if exists(spark, table_location(location, "archive_files")):
        return read_for_parsing(spark, location, "archive_files")
    return read_folder(spark, location, *kinds)


def read_folder(
    spark: SparkSession,
    folder: str,
    *kinds: FileKind,
    splitting: SplitConfig = SplitConfig(),
) -> DataFrame:
    """Read a folder's files of the given ``kinds`` (default: all CSV and JSON files), with paths relative to it.

    Each row is a part, as in :meth:`TextFiles.csv_parts`. A JSON file holds a single object and is one part. Files
    are listed and opened on the executors, which scales to millions of files. Spark's file sources keep the whole
    listing in one process, so they are used only for large CSV files or for a folder that PyArrow cannot open.
    """
    uri = absolute_uri(spark, folder).rstrip("/")
    path = col("file_path")
    relative_path = substr(path, lit(len(uri) + 2))
    decoded_path = url_decode(replace(relative_path, lit("+"), lit("%2B")))

    def path_filter(file_path: Column) -> Column:
        return (
            reduce(or_, [kind.holds(file_path) for kind in kinds])
            if kinds
            else file_path.rlike(r"\.(csv|json)\z")
        )

    if not can_open(uri):
        files = TextFiles(spark, folder, splitting, recursiveFileLookup=True).where(
            path_filter(relative_path)
        )
        json_parts = to_csv_parts(
            files.where(relative_path.endswith(".json")).whole(), "file_path"
        )
        return (
            files.where(relative_path.endswith(".csv"))
            .csv_parts()
            .union(json_parts)
            .withColumn("file_path", decoded_path)
        )

    max_bytes = when(path.endswith(".csv"), splitting.whole_bytes)
    contents = read_files(
        list_files(spark, uri)
        .where(path_filter(path))
        .withColumn("max_bytes", max_bytes),
        uri,
    )
    whole_files = contents.where("content IS NOT NULL").withColumn(
        "content", expr("make_valid_utf8(string(content))")
    )
    parts = to_csv_parts(whole_files, "file_path")
    if large_files := contents.where("content IS NULL").select(path).collect():
        locations = [
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", join_path(folder, row.file_path))
            for row in large_files
        ]
        parts = parts.unionByName(
            TextFiles(spark, locations, splitting)
            .csv_parts()
            .withColumn("file_path", decoded_path)
        )
    return parts


def read_assignments(spark: SparkSession, location: str) -> DataFrame:
    """Read cluster labels from a single CSV file of symbols and cluster IDs with the header ``,0``.

    The file is read in parallel splits. Adding a line's row number within its split to the split's starting
    byte offset gives a ``line_no`` that increases in file order.
    """
    row_number_in_split = (
        "row_number() OVER (PARTITION BY split_start ORDER BY arrival)"
    )
    return (
        spark.read.text(str(location))
        .selectExpr(
            "value",
            "_metadata.file_block_start AS split_start",
            "monotonically_increasing_id() AS arrival",
        )
        .select(
            expr(f"split_start + {row_number_in_split} AS line_no"),
            csv_cells(col("value")).alias("cells"),
        )
        .selectExpr(
            "line_no",
            "get(cells, 0) AS symbol",
            "try_cast(get(cells, 1) AS int) AS cluster",
        )
        .where("line_no > 1 AND symbol IS NOT NULL")
    )


def with_line_numbers(records: DataFrame) -> DataFrame:
    """Add a unique ``line_no`` in file order. The records must not have been reordered by a shuffle."""
    return records.select(monotonically_increasing_id().alias("line_no"), "*")


def with_crawl_dates(records: DataFrame) -> DataFrame:
    """Fill null ``crawled_date`` values with 1970-01-01, so that any real crawl is newer."""
    return records.withColumn(
        "crawled_date", expr("coalesce(crawled_date, DATE '1970-01-01')")
    )


def statement_records(files: DataFrame) -> DataFrame:
    """Parse every company's statement lines in file order. The symbol comes from the file path."""
    return _parse_csv_records(FileKind.STATEMENTS.select(files)).select(
        "symbol",
        "record_no",
        get_cell_by_name("metric").alias("metric"),
        parse_four_digits(get_cell_by_name("year")).alias("year"),
        get_cell_by_name("value").alias("value"),
        parse_iso_date(get_cell_by_name("crawled_date")).alias("crawled_date"),
    )


def news_records(files: DataFrame) -> DataFrame:
    """Parse the articles in every news file, leaving text fields exactly as stored."""
    return _parse_csv_records(FileKind.NEWS.select(files)).select(
        "file_path",
        "record_no",
        *(
            get_cell_by_name(name).alias(name)
            for name in ("symbol", "title", "date", "summary", "url")
        ),
        parse_iso_date(get_cell_by_name("crawled_date")).alias("crawled_date"),
    )


def filing_records(files: DataFrame) -> DataFrame:
    """Parse every filing file, leaving the values as strings."""
    return _parse_csv_records(FileKind.FILINGS.select(files)).select(
        "file_path",
        "record_no",
        *(
            get_cell_by_name(name).alias(name)
            for name in ("symbol", "date", *FILING_AMOUNTS)
        ),
    )


def profile_records(files: DataFrame) -> DataFrame:
    """Parse every company profile file. The symbol comes from the file path."""
    return _parse_csv_records(FileKind.PROFILE.select(files)).select(
        "symbol",
        *(
            get_cell_by_name(name).alias(name)
            for name in ("company_name", "business_type", "industry")
        ),
        *(
            stored_number_or_infinity(get_cell_by_name(name)).alias(name)
            for name in PROFILE_AMOUNTS
        ),
        parse_iso_date(get_cell_by_name("crawled_date")).alias("crawled_date"),
    )


def display_records(files: DataFrame) -> DataFrame:
    """Parse every display file, matching columns by name. Columns missing from a file are null."""
    return display_file_records(FileKind.DISPLAY.select(files)).drop("header")


def display_file_records(files: DataFrame) -> DataFrame:
    """Parse pre-filtered display files that already have a ``symbol``, keeping each file's ``header``."""
    numeric_cells = transform("cells", stored_number_or_infinity)
    return (
        _parse_csv_records(files)
        .withColumns(
            {"period": parse_iso_date(get("cells", 0)), "cells": numeric_cells}
        )
        .select(
            "symbol",
            "record_no",
            "header",
            "period",
            *(get_cell_by_name(name).alias(name) for name in DISPLAY_METRICS),
        )
    )


def matrix_cells(files: DataFrame) -> DataFrame:
    """Unpivot the matrix files to one ``value`` per company, metric and year, keeping the first of any duplicates."""
    return (
        _unpivot_matrix(_parse_csv_records(FileKind.MATRIX.select(files)))
        .where("year IS NOT NULL AND column_no <=> array_position(years, heading)")
        .groupBy("symbol", col("name").alias("metric"), "year")
        .agg(min_by("number", "record_no").alias("value"))
    )


def scaled_cells(files: DataFrame) -> DataFrame:
    """Unpivot scaled matrices whose header lists the years twice to one ``z`` per company, feature, block and year."""
    block = expr("if(2 * column_no <= size(years), 'level', 'ratio') AS block")
    return (
        _unpivot_matrix(
            _parse_csv_records(
                FileKind.SCALED_MATRIX.select(files),
                keep=_has_duplicated_year_columns(),
            )
        )
        .groupBy("symbol", col("name").alias("feature"), block, "year")
        .agg(min_by("number", "record_no").alias("z"))
    )


def company_documents(files: DataFrame) -> DataFrame:
    """Return each company's snapshot metrics and trend arrays, if either file is a valid, non-empty JSON object."""

    def parse_documents(kind: FileKind, schema: str, alias: str) -> DataFrame:
        non_empty_files = kind.select(files).where(col("content").rlike(r'\A\s*\{\s*"'))
        document = json_object(col("content"), schema, allow_non_finite=True)
        return non_empty_files.select("symbol", document.alias(alias))

    return (
        parse_documents(FileKind.METRICS, METRICS_FIELDS, "metrics")
        .join(
            parse_documents(FileKind.TRENDS, TRENDS_FIELDS, "trends"), "symbol", "full"
        )
        .selectExpr(
            "symbol",
            "metrics IS NOT NULL AS has_metrics",
            "trends IS NOT NULL AS has_trends",
            *(
                f"nanvl(metrics.{metric}, NULL) AS {metric}"
                for metric in DISPLAY_METRICS
            ),
            "trends.years",
            *(
                f"transform(trends.{metric}, x -> nanvl(x, NULL)) AS trend_{metric}"
                for metric in TREND_METRICS
            ),
        )
        .where("has_metrics OR has_trends")
    )


def statement_files_without_year(files: DataFrame) -> DataFrame:
    """Find statement files with no year column, whose lines cannot be loaded into the panel."""
    return _find_invalid_files(
        FileKind.STATEMENTS.select(files),
        array_contains("header", "year"),
        "no_year_column",
    )


def invalid_scaled_files(files: DataFrame) -> DataFrame:
    """Find scaled matrix files that are skipped because of an invalid header."""
    return _find_invalid_files(
        FileKind.SCALED_MATRIX.select(files),
        _has_duplicated_year_columns(),
        "invalid_header",
    )


def unreadable_matrix_files(files: DataFrame) -> DataFrame:
    """Find matrix files that yield no cells because they have no year column or no record with a metric name."""
    has_year = F.exists(
        _array_tail("header"), lambda cell: parse_strict_year(cell).isNotNull()
    )
    has_metric = F.exists(
        _array_tail("records"), lambda record: csv_cells(record)[0].isNotNull()
    )
    return _find_invalid_files(
        FileKind.MATRIX.select(files), has_year & has_metric, "no_cells"
    )


def _with_header(files: DataFrame) -> DataFrame:
    """Split each file or part into ``records`` and parse the file's first record into the ``header`` array."""
    parts = (
        to_csv_parts(files, "file_path")
        .withColumn("records", split_csv_records(col("content")))
        .drop("content")
    )
    return parts.withColumn("header", csv_cells(coalesce("header", get("records", 0))))


def _parse_csv_records(files: DataFrame, keep: Column | None = None) -> DataFrame:
    """Return one row per record with its ``cells`` and file ``header``, optionally filtering files by ``keep``."""
    records = when(col("first_record") == 0, _array_tail("records")).otherwise(
        col("records")
    )
    indexed_records = posexplode(
        records if keep is None else when(keep, records)
    ).alias("index", "record")
    record_no = expr("int(greatest(first_record, 1) + index)")
    return (
        _with_header(files)
        .select("file_path", "symbol", "header", "first_record", indexed_records)
        .withColumns({"record_no": record_no, "cells": csv_cells(col("record"))})
    )


def _array_tail(column_name: str) -> Column:
    return expr(f"slice({column_name}, 2, size({column_name}))")


def _unpivot_matrix(records: DataFrame) -> DataFrame:
    """Unpivot each named record to one row per header column, excluding the first column."""
    return (
        records.withColumn("years", _array_tail("header"))
        .selectExpr(
            "*", "posexplode(if(cells[0] IS NULL, NULL, years)) AS (offset, heading)"
        )
        .select(
            "symbol",
            "record_no",
            "years",
            "heading",
            expr("cells[0] AS name"),
            expr("offset + 1 AS column_no"),
            parse_strict_year(col("heading")).alias("year"),
            stored_number(expr("get(cells, offset + 1)")).alias("number"),
        )
    )


def _has_duplicated_year_columns() -> Column:
    years = _array_tail("header")
    distinct_years = array_distinct(years)
    all_years_valid = forall(years, lambda cell: parse_strict_year(cell).isNotNull())
    return (
        (size(years) > 0)
        & all_years_valid
        & (years == concat(distinct_years, distinct_years))
    )


def _find_invalid_files(files: DataFrame, is_valid: Column, reason: str) -> DataFrame:
    """Find files that fail validation. Uses ``explode`` instead of a filter so that each file is parsed only once."""
    failure_reason = (
        when(isnull("header"), "empty_file").when(is_valid, None).otherwise(reason)
    )
    first_parts = _with_header(files).where("first_record = 0")
    return first_parts.select(
        "file_path", explode(array_compact(array(failure_reason))).alias("reason")
    )
