"""Tests for company lookups from a prepared store and for score history."""

import json
from pathlib import Path

import pytest

from ledgerloom.jobs import company_reports, history, lookups, panel
from ledgerloom.plans import statements
from tests.odd_rows import DAY, LATER_DAY, add_row_numbers
from tests.support import assert_same_rows, run_sql_definition, records, table_rows


@pytest.fixture(scope="module")
def store(spark, rough_dir, tmp_path_factory) -> str:
    store_dir = str(tmp_path_factory.mktemp("store"))
    lookups.prepare_lookups(
        spark,
        rough_dir,
        store_dir,
        shard_companies=len(run_sql_definition("batch_scores", rough_dir)) // 24,
    )
    return store_dir


def test_company_history_reads_stored_panel_when_up_to_date(spark, tables):
    data_dir = tables(
        statement_lines=add_row_numbers(
            *((symbol, "Tổng nợ", "2020", "1", DAY) for symbol in "AB")
        )
    )
    panel.build_statement_panel(spark, data_dir, data_dir)
    history_df = statements.company_history(spark, data_dir, symbols=["B"])
    assert_same_rows(history_df.select("symbol", "total_debt"), [("B", 1.0)])
    assert {Path(file).parent.name for file in history_df.inputFiles()} == {"panel"}


def test_report_from_stored_panel_matches_report_from_statement_lines(
    spark, tables, monkeypatch
):
    lines = [
        (symbol, label, "2020", "4", DAY)
        for symbol in "AB"
        for label in ("Tổng nợ", "Tổng tài sản")
    ]
    data_dir = tables(statement_lines=add_row_numbers(*lines))
    report_from_lines = records(
        company_reports.report_companies(spark, data_dir, symbols=["B", "C"])
    )
    assert [(row["symbol"], row["debt_ratio"]) for row in report_from_lines] == [
        ("B", 1.0)
    ]
    panel.build_statement_panel(spark, data_dir, data_dir)
    monkeypatch.setattr(
        statements, "read_table", lambda *_: pytest.fail("the lines were read")
    )
    assert_same_rows(
        company_reports.report_companies(spark, data_dir, symbols=["B", "C"]),
        report_from_lines,
    )


def test_scores_as_of_date_use_only_lines_crawled_by_that_date(
    spark, rough_dir, output_dir
):
    history.backfill_score_history(spark, rough_dir, output_dir)
    lines = [tuple(row.values()) for row in table_rows(rough_dir, "statement_lines")]
    columns = ["symbol", "year", "z_score", "health_score", "risk_level"]
    for as_of_date in (DAY.replace(year=2024), DAY, LATER_DAY, DAY.replace(year=2030)):
        expected = run_sql_definition(
            "altman_health_score",
            rough_dir,
            statement_lines=[line for line in lines if line[-1] <= as_of_date],
        )
        scores_df = history.scores_as_of(spark, output_dir, day=str(as_of_date))
        assert_same_rows(
            scores_df.select(columns),
            [tuple(map(row.get, columns)) for row in expected],
        )
