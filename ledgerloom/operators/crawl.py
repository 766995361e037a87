"""Build crawl URLs and match them against stored pages."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    concat_ws,
    count_distinct,
    expr,
    lit,
    map_from_entries,
    max_by,
    struct,
)

from ledgerloom.functions.reshape import stack
from ledgerloom.functions.text import slug
from ledgerloom.operators.skew import bloom_semi_join

BASE_URL = "https://finance.example"
PAGE_KINDS = ("statement", "overview", "news")


def with_urls(companies: DataFrame, base_url: str = BASE_URL) -> DataFrame:
    """Add the company name's ``slug`` and a ``<kind>_url`` column for each page kind."""

    def build_url(*parts: Column) -> Column:
        return concat(lit(base_url.rstrip("/")), *parts)

    data_path = expr("'/du-lieu/' || lower(exchange) || '/' || lower(symbol)")
    return companies.withColumn("slug", slug(col("name"))).withColumns(
        {
            "statement_url": build_url(data_path, lit(".chn")),
            "overview_url": build_url(concat_ws("-", data_path, "slug"), lit(".chn")),
            "news_url": build_url(
                expr("'/doanh-nghiep/' || symbol || '/tin-doanh-nghiep'")
            ),
        }
    )


def page_targets(companies: DataFrame, base_url: str = BASE_URL) -> DataFrame:
    """Return the three crawl URLs for each master record with a non-null symbol."""
    return with_urls(companies.where("symbol IS NOT NULL"), base_url).select(
        "line_no", "symbol", "slug", *(f"{kind}_url" for kind in PAGE_KINDS)
    )


def pending_urls(
    companies: DataFrame, pages: DataFrame, base_url: str = BASE_URL
) -> DataFrame:
    """Return the URLs of each symbol's latest record that have not yet been fetched with a non-empty body."""
    latest_records = (
        companies.where("symbol IS NOT NULL")
        .groupBy("symbol")
        .agg(max_by(struct("name", "exchange"), "line_no").alias("entry"))
        .select("symbol", "entry.*")
    )
    target_urls = with_urls(latest_records, base_url).select(
        "symbol",
        stack([(kind, col(f"{kind}_url")) for kind in PAGE_KINDS], "kind", "url"),
    )
    fetch_stats = pages.groupBy("url").agg(
        count_distinct("page_id").alias("attempts"),
        F.max("fetched_at").alias("last_attempt"),
        expr("bool_or(body != '') AS done"),
    )
    return (
        target_urls.join(fetch_stats, "url", "left")
        .where("done IS NOT TRUE")
        .selectExpr(
            "symbol", "kind", "url", "coalesce(attempts, 0) AS attempts", "last_attempt"
        )
    )


def select_latest_pages(
    listed_companies: DataFrame, pages: DataFrame, base_url: str = BASE_URL
) -> DataFrame:
    """Return the IDs of the latest stored statement and news pages for each listed company, matched by URL.

    Page bodies are not read here; only the selected pages are parsed downstream.
    """
    selected_pages = with_urls(listed_companies, base_url)
    for kind in ("statement", "news"):
        latest_pages = (
            pages.where(col("kind") == kind)
            .groupBy(col("url").alias(f"{kind}_url"))
            .agg(
                F.max(struct("fetched_at", "page_id"))["page_id"].alias(
                    f"{kind}_page_id"
                )
            )
        )
        selected_pages = selected_pages.join(latest_pages, f"{kind}_url", "left")
    return selected_pages.select(
        "symbol", "exchange", "statement_page_id", "news_page_id"
    )


def parse_selected_pages(
    parse: Callable[[DataFrame], DataFrame], pages: DataFrame, page_ids: DataFrame
) -> DataFrame:
    """Parse the pages in ``page_ids``. A Bloom filter prunes the scan, so only parsed rows need the exact semi join."""
    target_ids = page_ids.toDF("page_id").dropna()
    return parse(bloom_semi_join(pages, target_ids)).join(target_ids, "page_id", "semi")


def crawl_yield(
    selected_pages: DataFrame, lines: DataFrame, news: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Count the statement and news rows parsed from each company's selected pages, and flag whether it has a profile.

    Many companies have no page. Only non-null page IDs are joined, to avoid skew from null join keys.
    """
    rows_per_page = (
        lines.selectExpr("page_id", "'line' AS kind")
        .union(news.selectExpr("page_id", "'article'"))
        .union(profiles.selectExpr("page_id", "'profile'"))
        .groupBy("page_id", "kind")
        .count()
    )
    rows_per_company = (
        selected_pages.selectExpr(
            "symbol", "explode(array(statement_page_id, news_page_id)) AS page_id"
        )
        .join(rows_per_page, "page_id")
        .groupBy("symbol")
        .agg(map_from_entries(collect_list(struct("kind", "count"))).alias("rows"))
    )
    return selected_pages.join(rows_per_company, "symbol", "left").selectExpr(
        *selected_pages.columns,
        "coalesce(rows['line'], 0) AS statement_rows",
        "coalesce(rows['article'], 0) AS news_rows",
        "rows['profile'] IS NOT NULL AS has_profile",
    )
