"""Jobs that parse stored responses and pages into tables. Fetching is out of scope for this library."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from ledgerloom.jobs.stages import StageRunner
from ledgerloom.operators import crawl, listing, pages
from ledgerloom.operators.companies import with_name
from ledgerloom.operators.panel import build_panel, latest_rows, with_year_count
from ledgerloom.operators.scores import with_altman_score
from ledgerloom.session import run_concurrently
from ledgerloom.sources.sinks import Output, sort_by_symbol
from ledgerloom.sources.storage import materialize
from ledgerloom.sources.tables import read_for_parsing, read_table


def ingest_listings(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the company master from stored listing responses.

    Writes ``company_master`` as CSV and ``rejected_responses`` with rejection reasons. Returns the master entries.
    """
    entries = _write_master(
        read_for_parsing(spark, input_dir, "listing_responses"),
        Output(spark, output_dir),
    )
    return entries.drop("fetched_at")


def extract_statements(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract yearly statement lines from all stored statement pages.

    Writes and returns ``statement_lines``. Also writes ``pages_without_statement_lines``.
    """
    parsed = materialize(
        pages.parse_statement_pages(_read_raw_pages(spark, input_dir)), "pages"
    )
    return _write_parsed_rows(
        parsed, pages.statement_lines, Output(spark, output_dir), "statement_lines"
    )


def extract_overviews(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract label-amount pairs from all stored overview pages.

    The pairs have no year, so they are stored separately from the statement lines. Writes and returns
    ``overview_pairs``. Also writes ``pages_without_overview_pairs``.
    """
    parsed = materialize(
        pages.parse_overview_pages(_read_raw_pages(spark, input_dir)), "pages"
    )
    return _write_parsed_rows(
        parsed, pages.overview_pairs, Output(spark, output_dir), "overview_pairs"
    )


def extract_news(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract complete news items from all stored news pages, resolving links to absolute URLs.

    Writes and returns ``news_items``. Also writes ``pages_without_news_items``.
    """
    parsed = materialize(
        pages.parse_news_pages(_read_raw_pages(spark, input_dir)), "pages"
    )
    return _write_parsed_rows(
        parsed, pages.news_items, Output(spark, output_dir), "news_items"
    )


def extract_profiles(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the company profile from each stored news page.

    Writes and returns ``profiles``. Also writes ``pages_without_profiles``.
    """
    parsed = pages.parse_news_pages(_read_raw_pages(spark, input_dir))
    return _write_profiles(
        materialize(parsed.drop("found"), "pages"), Output(spark, output_dir)
    )


def process_crawl(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    base_url: str = crawl.BASE_URL,
) -> DataFrame:
    """Process a stored crawl end to end: list the companies, then select and parse their latest pages.

    Writes the outputs of the listing, statement, news and profile jobs, plus ``chosen_pages``. Returns an
    extraction summary per company. An interrupted run resumes from the first incomplete stage.
    """
    output = Output(spark, output_dir)
    runner = StageRunner(
        output, input_dir, ["listing_responses", "raw_pages"], base_url=base_url
    )

    def write_master_and_selected_pages() -> None:
        entries = _write_master(
            read_for_parsing(spark, input_dir, "listing_responses"), output
        )
        raw_pages = read_table(spark, input_dir, "raw_pages")
        output.parquet(
            "chosen_pages",
            crawl.select_latest_pages(
                listing.newest_entries(entries), raw_pages, base_url
            ),
        )

    selected = runner.table("chosen_pages", write_master_and_selected_pages)

    def parse_selected(
        parse: Callable[[DataFrame], DataFrame], id_column: str
    ) -> DataFrame:
        return materialize(
            crawl.parse_selected_pages(
                parse, _read_raw_pages(spark, input_dir), selected.select(id_column)
            ),
            "pages",
        )

    def write_statements() -> None:
        parsed = parse_selected(pages.parse_statement_pages, "statement_page_id")
        _write_parsed_rows(parsed, pages.statement_lines, output, "statement_lines")

    def write_news_and_profiles() -> None:
        parsed = parse_selected(pages.parse_news_pages, "news_page_id")
        run_concurrently(
            spark,
            lambda: _write_parsed_rows(parsed, pages.news_items, output, "news_items"),
            lambda: _write_profiles(parsed, output),
        )

    lines = runner.table("statement_lines", write_statements)
    news = runner.table("news_items", write_news_and_profiles)
    return crawl.crawl_yield(selected, lines, news, output.read("profiles"))


def score_pages(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each company's Altman score from stored statement pages.

    Uses each company's latest page that contains statement lines. Writes ``statement_lines``, ``panel`` and
    ``scores``, and returns the scores. An interrupted run resumes from the first incomplete stage.
    """
    output = Output(spark, output_dir)
    runner = StageRunner(output, input_dir, ["raw_pages", "companies"])

    def write_lines() -> None:
        parsed = pages.parse_statement_pages(_read_raw_pages(spark, input_dir))
        output.parquet(
            "statement_lines",
            pages.statement_lines(sort_by_symbol(pages.latest_nonempty_pages(parsed))),
        )

    lines = runner.table("statement_lines", write_lines).withColumnRenamed(
        "position", "line_no"
    )
    panel = runner.table(
        "panel", lambda: output.by_company_year("panel", build_panel(lines))
    )

    def write_scores() -> None:
        source_pages = lines.select("symbol", "page_id").distinct()
        scores = with_altman_score(latest_rows(with_year_count(panel))).join(
            source_pages, "symbol"
        )
        columns = [
            "symbol",
            "name",
            "page_id",
            "years",
            "year",
            "z_score",
            "health_score",
            "risk_level",
        ]
        output.parquet(
            "scores",
            with_name(scores, read_table(spark, input_dir, "companies")).select(
                columns
            ),
        )

    return runner.table("scores", write_scores)


def _read_raw_pages(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_for_parsing(spark, input_dir, "raw_pages")


def _write_master(responses: DataFrame, output: Output) -> DataFrame:
    parsed = materialize(listing.parse_responses(responses), "responses")
    entries = listing.listing_entries(parsed)
    run_concurrently(
        output.spark,
        lambda: output.csv("company_master", entries.drop("fetched_at")),
        lambda: output.parquet(
            "rejected_responses", listing.rejected_responses(parsed)
        ),
    )
    return entries


def _write_parsed_rows(
    parsed: DataFrame,
    extract_rows: Callable[[DataFrame], DataFrame],
    output: Output,
    name: str,
) -> DataFrame:
    """Write extracted rows and empty pages. Sorting pages first orders the rows far more cheaply than a row sort."""
    rows, _ = run_concurrently(
        output.spark,
        lambda: output.parquet(name, extract_rows(sort_by_symbol(parsed, "page_id"))),
        lambda: output.parquet(f"pages_without_{name}", pages.empty_pages(parsed)),
    )
    return rows


def _write_profiles(parsed: DataFrame, output: Output) -> DataFrame:
    profiles, _ = run_concurrently(
        output.spark,
        lambda: output.parquet(
            "profiles", sort_by_symbol(pages.profiles(parsed), "page_id")
        ),
        lambda: output.parquet(
            "pages_without_profiles", pages.empty_pages(parsed, isnotnull("profile"))
        ),
    )
    return profiles
