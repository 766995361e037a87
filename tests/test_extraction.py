"""Tests for the page extraction jobs, checked against a naive reference implementation."""

from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ledgerloom.jobs import extraction
from ledgerloom.operators import pages
from ledgerloom.sources.sinks import Output, read_csv
from ledgerloom.streaming import track_articles
from tests import naive_pages as naive
from tests.odd_rows import NOON, statement_page
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    failing_once,
    list_data_files,
    table_rows,
)


@pytest.mark.parametrize(
    ("job", "kind", "rule"),
    [
        (extraction.extract_statements, "statement", naive.statement_lines),
        (extraction.extract_overviews, "overview", naive.overview_pairs),
        (extraction.extract_news, "news", naive.news_items),
    ],
)
def test_extracted_rows_match_reference_and_are_sorted_by_company(
    spark, rough_dir, output_dir, job, kind, rule
):
    extracted = naive.extract(rough_dir, kind, rule)
    expected = [
        (result.page["page_id"], position, result.page["symbol"], *row, result.day)
        for result in extracted
        for position, row in enumerate(result.found, 1)
    ]
    assert_same_rows(job(spark, rough_dir, output_dir), expected)

    empty_pages_df = (
        Output(spark, output_dir)
        .read(f"pages_without_{rule.__name__}")
        .select("page_id")
    )
    assert_same_rows(
        empty_pages_df,
        [(result.page["page_id"],) for result in extracted if not result.found],
    )
    stored_keys = [
        (row["symbol"], row["page_id"], row["position"])
        for part_file in sorted(Path(output_dir, rule.__name__).glob("*.parquet"))
        for row in pq.read_table(part_file).to_pylist()
    ]
    assert stored_keys == sorted(stored_keys)


def test_extracted_profiles_match_reference(spark, rough_dir, output_dir):
    extracted = naive.extract(rough_dir, "news", naive.profile)
    expected = [
        (result.page["page_id"], result.page["symbol"], *row, result.day)
        for result in extracted
        for row in result.found
    ]
    assert_same_rows(
        extraction.extract_profiles(spark, rough_dir, output_dir), expected
    )
    empty_pages_df = (
        Output(spark, output_dir).read("pages_without_profiles").select("page_id")
    )
    assert_same_rows(
        empty_pages_df,
        [(result.page["page_id"],) for result in extracted if not result.found],
    )


def test_bad_pages_are_recorded_and_rerun_is_idempotent(spark, tables, output_dir):
    # Synthetic corruption: a numeric character reference that exceeds Python's integer conversion limit.
    corrupt_page = statement_page(["Năm 2023"], (f"&#{'9' * 5000};", "1"))
    bodies = [
        statement_page(["Năm 2023"], ("Tổng nợ", "1")),
        None,
        "<p>503",
        corrupt_page,
    ]
    input_dir = tables(
        raw_pages=[
            (page_id, "A", "statement", "u", NOON, body)
            for page_id, body in enumerate(bodies)
        ]
    )
    extraction.extract_statements(spark, input_dir, output_dir)
    lines_df = extraction.extract_statements(spark, input_dir, output_dir)
    assert_same_rows(lines_df, [(0, 1, "A", "Tổng nợ", "2023", 1.0, NOON.date())])
    assert_same_rows(
        Output(spark, output_dir)
        .read("pages_without_statement_lines")
        .select("page_id", "reason"),
        [(1, "empty_body"), (2, "nothing_found"), (3, "unreadable_markup")],
    )


def test_listing_rejections_have_reasons_and_rerun_overwrites_master(
    spark, tables, output_dir
):
    def ingest(*bodies):
        responses = [
            (response_id, "u", NOON, body) for response_id, body in enumerate(bodies)
        ]
        return extraction.ingest_listings(
            spark, tables(listing_responses=responses * 2), output_dir
        )

    ingest('{"Success": true, "Data": [{"Symbol": "OLD"}]}')
    entries_df = ingest(
        '{"Success": true, "Data": [{"Symbol": "NEW", "TradeCenterId": 8}]}',
        None,
        "<p>",
        "{}",
    )
    master_df = read_csv(spark, f"{output_dir}/company_master", entries_df.schema)
    assert_same_rows(master_df, [(0, 1, "NEW", None, "UPCOM", None, 0.0, NOON.date())])
    assert_same_rows(
        Output(spark, output_dir)
        .read("rejected_responses")
        .select("response_id", "reason"),
        [(1, "empty_body"), (2, "not_a_listing_document"), (3, "not_successful")],
    )


def test_process_crawl_resumes_after_failure(spark, rough_dir, output_dir):
    with failing_once(pages, "parse_news_pages"):
        extraction.process_crawl(spark, rough_dir, output_dir)
    completed_files = list_data_files(output_dir, "company_master", "statement_lines")
    summary_df = extraction.process_crawl(spark, rough_dir, output_dir)
    assert (
        list_data_files(output_dir, "company_master", "statement_lines")
        == completed_files
    )

    fetch_times = {
        row["response_id"]: row["fetched_at"]
        for row in table_rows(rough_dir, "listing_responses")
    }
    entries = run_sql_definition("listing_entries", rough_dir)
    entries.sort(
        key=lambda entry: (
            fetch_times[entry["response_id"]],
            entry["response_id"],
            entry["position"],
        )
    )
    exchanges = {
        entry["symbol"]: entry["exchange"] for entry in entries if entry["symbol"]
    }

    def summarize_by_url(kind, rule):
        extracted = naive.extract(rough_dir, kind, rule)
        return {
            result.page["url"]: (result.page["page_id"], len(result.found))
            for result in extracted
        }

    statement_stats = summarize_by_url("statement", naive.statement_lines)
    news_stats = summarize_by_url("news", naive.news_items)
    profile_stats = summarize_by_url("news", naive.profile)
    expected = []
    for symbol, exchange in exchanges.items():
        news_url = f"https://finance.example/doanh-nghiep/{symbol}/tin-doanh-nghiep"
        statement = statement_stats.get(
            f"https://finance.example/du-lieu/{exchange}/{symbol}.chn".lower(),
            (None, 0),
        )
        news = news_stats.get(news_url, (None, 0))
        has_profile = profile_stats.get(news_url, (None, 0))[1] > 0
        expected.append(
            (
                symbol,
                exchange,
                statement[0],
                news[0],
                statement[1],
                news[1],
                has_profile,
            )
        )
    assert_same_rows(summary_df, expected)


def test_score_pages_resumes_after_failure(spark, rough_dir, output_dir):
    with failing_once(extraction, "with_altman_score"):
        extraction.score_pages(spark, rough_dir, output_dir)
    completed_files = list_data_files(output_dir, "statement_lines", "panel")
    scores_df = extraction.score_pages(spark, rough_dir, output_dir)
    assert list_data_files(output_dir, "statement_lines", "panel") == completed_files

    latest_by_symbol = naive.get_latest_nonempty_extractions(
        rough_dir, "statement", naive.statement_lines
    )
    cells = [
        (symbol, result.day, *row)
        for symbol, result in latest_by_symbol.items()
        for row in result.found
    ]
    lines = [
        (line_id, symbol, label, year, f"{value or 0:f}", crawled_date)
        for line_id, (symbol, crawled_date, label, year, value) in enumerate(cells)
    ]
    year_counts = Counter(
        row["symbol"]
        for row in run_sql_definition(
            "statement_panel", rough_dir, statement_lines=lines
        )
    )
    expected = [
        (
            symbol,
            name,
            latest_by_symbol[symbol].page["page_id"],
            year_counts[symbol],
            *score,
        )
        for symbol, name, *score in map(
            dict.values,
            run_sql_definition(
                "tracked_health_scores", rough_dir, statement_lines=lines
            ),
        )
    ]
    assert_same_rows(scores_df, expected)


def test_streaming_deduplicates_articles(spark, rough_dir):
    occurrences = defaultdict(list)
    for result in naive.extract(rough_dir, "news", naive.news_items):
        first_titles = {
            url: title for title, _, _, url in reversed(result.found) if url is not None
        }
        for url, title in first_titles.items():
            occurrences[result.page["symbol"], url].append(
                (result.page["fetched_at"], title)
            )
    expected = [
        (*key, history[-1][1], len(history), history[0][0], history[-1][0])
        for key, history in occurrences.items()
    ]
    assert_same_rows(track_articles(spark, rough_dir), expected)
