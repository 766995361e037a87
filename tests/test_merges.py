"""Tests that merging a new crawl into stored tables matches a brute-force reference and is idempotent."""

from datetime import date

import pytest

from ledgerloom.jobs import merges, panel
from ledgerloom.sources.keyed_table import KeyedTable
from ledgerloom.sources.sinks import Output
from tests import naive_pages as naive
from tests.support import assert_same_rows, run_sql_definition, records, table_rows


def test_company_master_merge_is_idempotent(spark, rough_dir, output_dir):
    first_run_df = merges.merge_company_master(spark, rough_dir, output_dir)
    rerun_df = merges.merge_company_master(spark, rough_dir, output_dir)
    assert_same_rows(
        rerun_df, [row | {"action": "kept"} for row in records(first_run_df)]
    )
    assert_same_rows(
        merges.stored_companies(Output(spark, output_dir)).read(),
        first_run_df.drop("action"),
    )


def test_newer_profiles_replace_stored_profiles(spark, rough_dir, output_dir):
    expected = {
        row["symbol"]: (*row.values(), "kept")
        for row in table_rows(rough_dir, "company_profiles")
    }
    for symbol, extraction in naive.get_latest_nonempty_extractions(
        rough_dir, "news", naive.profile
    ).items():
        if symbol not in expected or extraction.day > expected[symbol][-2]:
            expected[symbol] = (
                symbol,
                *extraction.found[0],
                extraction.day,
                "updated" if symbol in expected else "inserted",
            )
    assert_same_rows(
        merges.merge_profiles(spark, rough_dir, output_dir), expected.values()
    )
    rerun_df = merges.merge_profiles(spark, rough_dir, output_dir)
    assert_same_rows(rerun_df, [(*row[:-1], "kept") for row in expected.values()])


def test_newer_pages_replace_all_lines_of_a_company(spark, rough_dir, output_dir):
    amounts = {
        row["line_no"]: row["lenient_value"]
        for row in run_sql_definition("amount_parsing", rough_dir)
    }
    lines_by_symbol = {}
    for line_no, symbol, label, year, _, crawled_date in map(
        dict.values, table_rows(rough_dir, "statement_lines")
    ):
        lines_by_symbol.setdefault(symbol, []).append(
            (symbol, line_no, "stored", label, year, amounts[line_no], crawled_date)
        )
    for symbol, extraction in naive.get_latest_nonempty_extractions(
        rough_dir, "statement", naive.statement_lines
    ).items():
        if all(extraction.day > line[-1] for line in lines_by_symbol.get(symbol, [])):
            lines_by_symbol[symbol] = [
                (symbol, position, "page", *row, extraction.day)
                for position, row in enumerate(extraction.found, 1)
            ]
    expected = [line for lines in lines_by_symbol.values() for line in lines]
    for _ in range(2):
        assert_same_rows(
            merges.refresh_statement_lines(spark, rough_dir, output_dir), expected
        )


def test_news_merge_deduplicates_new_articles_by_symbol_and_url(
    spark, rough_dir, output_dir
):
    stored_rows = table_rows(rough_dir, "news_articles")
    seen_keys = {(row["symbol"], row["url"]) for row in stored_rows}
    new_rows = []
    for extraction in naive.extract(rough_dir, "news", naive.news_items):
        for *text_fields, url in extraction.found:
            if (
                url is not None
                and (key := (extraction.page["symbol"], url)) not in seen_keys
            ):
                seen_keys.add(key)
                new_rows.append((*key, *text_fields, extraction.day))
    assert_same_rows(merges.merge_news(spark, rough_dir, output_dir), new_rows)
    assert merges.merge_news(spark, rough_dir, output_dir).isEmpty()
    unscored_rows = [
        (symbol, *text_fields, url, None, crawled_date)
        for symbol, url, *text_fields, crawled_date in new_rows
    ]
    assert_same_rows(
        merges.stored_news(Output(spark, output_dir)).read(),
        unscored_rows + stored_rows,
    )


def test_refresh_returns_only_changed_panel_rows(spark, rough_dir, output_dir):
    lines = [tuple(row.values()) for row in table_rows(rough_dir, "statement_lines")]
    lines_before_cutoff = [line for line in lines if line[-1] < date(2025, 7, 1)]
    old_panel = {
        (row["symbol"], row["year"]): row
        for row in run_sql_definition(
            "statement_panel", rough_dir, statement_lines=lines_before_cutoff
        )
    }
    new_panel = {
        (row["symbol"], row["year"]): row
        for row in run_sql_definition("statement_panel", rough_dir)
    }
    expected = [
        (*key, "updated" if key in old_panel else "inserted", *list(row.values())[2:])
        for key, row in new_panel.items()
        if row != old_panel.get(key)
    ]
    assert_same_rows(panel.refresh_panel(spark, rough_dir, output_dir), expected)
    assert panel.refresh_panel(spark, rough_dir, output_dir).isEmpty()
    assert_same_rows(
        Output(spark, output_dir).keyed_table("panel", "symbol", "year").read(),
        new_panel.values(),
    )


def test_refresh_recovers_from_failure_between_commits(
    spark, rough_dir, output_dir, monkeypatch
):
    original_upsert = KeyedTable.upsert

    def fail_on_panel_upsert(table, rows):
        if "roa" in rows.columns:
            raise InterruptedError
        original_upsert(table, rows)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", fail_on_panel_upsert)
        panel.refresh_panel(spark, rough_dir, output_dir)
    panel.refresh_panel(spark, rough_dir, output_dir)
    stored_df = Output(spark, output_dir).keyed_table("panel", "symbol", "year").read()
    assert_same_rows(stored_df, run_sql_definition("statement_panel", rough_dir))
