"""Parse stored web pages into statement lines, overview pairs, articles and profiles.

Each ``parse_*`` function returns one row per page, with the extracted records in an array. Bodies are
parsed in the task that reads them and then dropped, so deduplication shuffles the small parsed results
rather than the HTML. Pages without records are retained, with ``problem`` set if parsing failed.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    lower,
    max_by,
    regexp_extract,
    replace,
    struct,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from ledgerloom.figures import PROFILE_AMOUNTS
from ledgerloom.functions import markup
from ledgerloom.functions.numbers import strict_amount
from ledgerloom.functions.text import WHITE_SPACE
from ledgerloom.session import limit_arrow_batches

PAGE_COLUMNS = ("page_id", "symbol", "url", "fetched_at")

# Vietnamese for "year" (column headings), "please log in" (prompt), and "page", "view" and "log in" (navigation).
YEAR_WORD = "Năm"
LOGIN_PROMPT = "Hãy đăng nhập"
NAVIGATION_WORDS = ("trang", "xem", "đăng nhập")

# Flush parsed results to Spark at this size. Measure the output rather than the input, because an unclosed element
# contains all subsequent text, so a page can produce hundreds of times its own size.
_SLICE_BYTES = 2**20
# A worker holds one batch while receiving the next, and Spark's default batches grow with the task up to 64 MB.
_BATCH_BYTES = 2 * 2**20
# Number of recent page IDs each task caches to detect duplicates across batches.
_RECENT_PAGES = 10_000


def parse_statement_pages(pages: DataFrame) -> DataFrame:
    """Parse and deduplicate statement pages. ``found`` holds each non-empty amount with its label and year."""
    fields_ddl = "headings array<string>, rows array<struct<label string, amounts array<string>>>"
    year_pattern = f"{YEAR_WORD}{WHITE_SPACE}*+([^{WHITE_SPACE}]*+)"
    years = transform(
        F.filter("headings", lambda heading: heading.contains(YEAR_WORD)),
        lambda heading: regexp_extract(heading, year_pattern, 1),
    )
    # A "year" heading with no value makes the columns ambiguous, so the page yields no records.
    cells = """
        if(array_contains(years, ''), NULL, filter(
            flatten(transform(rows, line ->
                zip_with(years, line.amounts, (year, amount) -> struct(line.label, year, amount)))),
            cell -> cell.year IS NOT NULL AND cell.amount NOT IN ('', '-')))"""
    return (
        _extract_page_fields(pages, "statement", markup.statement_parts, fields_ddl)
        .withColumn("years", years)
        .selectExpr(*PAGE_COLUMNS, "problem", f"{cells} AS found")
        .dropDuplicates(["page_id"])
    )


def parse_overview_pages(pages: DataFrame) -> DataFrame:
    """Parse and deduplicate overview pages. ``found`` holds label and amount pairs, excluding navigation rows."""

    def is_data_row(row: Column) -> Column:
        is_navigation = lower(_remove_line_breaks(row["label"])).rlike(
            "|".join(NAVIGATION_WORDS)
        )
        requires_login = row["amount"].startswith(LOGIN_PROMPT)
        return (
            (row["label"] != "")
            & (row["amount"] != "")
            & ~requires_login
            & ~is_navigation
        )

    fields_ddl = "rows array<struct<label string, amount string>>"
    return (
        _extract_page_fields(pages, "overview", markup.overview_parts, fields_ddl)
        .select(*PAGE_COLUMNS, "problem", F.filter("rows", is_data_row).alias("found"))
        .dropDuplicates(["page_id"])
    )


def parse_news_pages(pages: DataFrame) -> DataFrame:
    """Parse and deduplicate news pages. ``found`` holds the complete items. Supports streaming DataFrames.

    ``profile`` is null unless the page has a news item, which indicates that it finished loading.
    """
    item_ddl = ", ".join(f"{field} string" for field in (*markup.NEWS_FIELDS, "url"))
    profile_ddl = ", ".join(f"{field} string" for field in markup.PROFILE_FIELDS)
    is_complete = " AND ".join(
        f"item.{field} IS NOT NULL" for field in markup.NEWS_FIELDS
    )
    return (
        _extract_page_fields(
            pages,
            "news",
            markup.news_parts,
            f"items array<struct<{item_ddl}>>, profile struct<{profile_ddl}>",
        )
        .selectExpr(
            *PAGE_COLUMNS,
            "problem",
            f"filter(items, item -> {is_complete}) AS found",
            "if(array_size(items) > 0, profile, NULL) AS profile",
        )
        .dropDuplicates(["page_id"])
    )


def statement_lines(parsed: DataFrame, *keep: str) -> DataFrame:
    """Explode parsed statement pages to one row per amount, in document order, retaining the ``keep`` columns."""
    return _explode_parsed_rows(
        parsed, col("item.label").alias("metric"), "item.year", _amount(), *keep
    )


def overview_pairs(parsed: DataFrame) -> DataFrame:
    """Explode parsed overview pages to one row per label and amount pair, in document order."""
    return _explode_parsed_rows(
        parsed, _remove_line_breaks(col("item.label")).alias("metric"), _amount()
    )


def news_items(parsed: DataFrame, *keep: str) -> DataFrame:
    """Explode parsed news pages to one row per complete item, retaining the ``keep`` columns."""
    return _explode_parsed_rows(parsed, "item.*", *keep)


def profiles(parsed: DataFrame, *keep: str) -> DataFrame:
    """Extract the company profile from each parsed news page that has one, retaining the ``keep`` columns."""
    return (
        parsed.where("profile IS NOT NULL")
        .selectExpr(
            "page_id", "symbol", "profile.*", "date(fetched_at) AS crawled_date", *keep
        )
        .withColumns({field: strict_amount(col(field)) for field in PROFILE_AMOUNTS})
    )


def empty_pages(parsed: DataFrame, has_content: Column | None = None) -> DataFrame:
    """Return the pages where ``has_content`` is false (by default, those with no parsed rows), with a ``reason``."""
    has_content = _has_parsed_rows() if has_content is None else has_content
    return parsed.where(~has_content).selectExpr(
        *PAGE_COLUMNS, "coalesce(problem, 'nothing_found') AS reason"
    )


def latest_nonempty_pages(
    parsed: DataFrame, has_content: Column | None = None
) -> DataFrame:
    """Return each symbol's most recently fetched page matching ``has_content`` (by default, having parsed rows)."""
    page = struct(*parsed.drop("symbol").columns)
    return (
        parsed.where(_has_parsed_rows() if has_content is None else has_content)
        .groupBy("symbol")
        .agg(max_by(page, struct("fetched_at", "page_id")).alias("page"))
        .select("symbol", "page.*")
    )


def article_occurrences(parsed: DataFrame) -> DataFrame:
    """Return the latest title, page count, and first and last fetch times per company and article URL.

    URLs are deduplicated within each page's array, keeping the first item. Counting distinct pages then
    needs no distinct aggregation, so this supports streaming DataFrames.
    """
    first_titles = """
        transform(array_distinct(array_compact(found.url)), address ->
            struct(address AS url, found[array_position(found.url, address) - 1].title))"""
    latest = F.max(struct("fetched_at", "page_id", "title"))
    return (
        parsed.selectExpr("symbol", "page_id", "fetched_at", f"inline({first_titles})")
        .groupBy("symbol", "url")
        .agg(
            latest["title"].alias("title"),
            count("*").alias("pages"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )


def _extract_page_fields(
    pages: DataFrame,
    kind: str,
    extractor: Callable[[markup.PageIndex, str], dict],
    fields_ddl: str,
) -> DataFrame:
    """Apply ``extractor`` to pages of the given ``kind``, replacing each body with the fields in ``fields_ddl``."""
    result_type = StructType.fromDDL(f"problem string, {fields_ddl}")
    arrow_type = to_arrow_type(result_type)
    id_type = to_arrow_type(pages.schema["page_id"].dataType)

    def parse_page(body: str | None, url: str) -> dict:
        if not body:
            return {"problem": "empty_body"}
        try:
            return extractor(markup.PageIndex(body), url)
        except ValueError:
            return {"problem": "unreadable_markup"}

    def read_next_slice(results: Iterator[dict]) -> pa.Array:
        buffer, size_bytes = [], 0
        for result in results:
            buffer.append(result)
            size_bytes += markup.parts_size(result)
            if size_bytes >= _SLICE_BYTES:
                break
        return pa.array(buffer, arrow_type)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        recent_ids = pa.array([], id_type)
        for batch in batches:
            # Deduplicate locally first: streaming shuffles a page's remaining duplicates to the task holding its state.
            ids = batch["page_id"]
            new_ids = ids.filter(pc.invert(pc.is_in(ids, recent_ids))).unique()
            recent_ids = pa.concat_arrays([recent_ids, new_ids])[-_RECENT_PAGES:]
            first_indices = pc.index_in(new_ids, ids)
            bodies, urls = batch["body"], batch["url"]
            results = (
                parse_page(bodies[index].as_py(), urls[index].as_py())
                for index in first_indices.to_pylist()
            )
            pending_rows = batch.drop_columns("body").take(first_indices)
            while pending_rows.num_rows:
                result_slice = read_next_slice(results)
                yield pending_rows.slice(0, len(result_slice)).append_column(
                    "parts", result_slice
                )
                pending_rows = pending_rows.slice(len(result_slice))

    limit_arrow_batches(pages.sparkSession, _BATCH_BYTES)
    filtered_pages = pages.where(col("kind") == kind).selectExpr(
        *PAGE_COLUMNS, "make_valid_utf8(body) AS body"
    )
    schema = StructType(
        [*filtered_pages.drop("body").schema, StructField("parts", result_type)]
    )
    return filtered_pages.mapInArrow(parse_batches, schema).select(
        *PAGE_COLUMNS, "parts.*"
    )


def _explode_parsed_rows(parsed: DataFrame, *columns: Column | str) -> DataFrame:
    return parsed.selectExpr("*", "posexplode(found) AS (index, item)").select(
        "page_id",
        expr("index + 1 AS position"),
        "symbol",
        *columns,
        expr("date(fetched_at) AS crawled_date"),
    )


def _has_parsed_rows() -> Column:
    return expr("(array_size(found) > 0) IS TRUE")


def _amount() -> Column:
    return strict_amount(col("item.amount")).alias("value")


def _remove_line_breaks(label: Column) -> Column:
    return replace(replace(label, lit("\n"), lit(" ")), lit("\r"))
