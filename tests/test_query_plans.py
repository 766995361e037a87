"""Tests for physical plan properties that affect scalability: shuffles, sorts, scans and pushdown."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from ledgerloom.jobs.panel import build_statement_panel
from ledgerloom.operators import lines, pages
from ledgerloom.operators.crawl import parse_selected_pages
from ledgerloom.operators.display import display_panel, trend_arrays
from ledgerloom.operators.features import early_features, scaled_vectors
from ledgerloom.operators.panel import build_panel
from ledgerloom.operators.risk import assess_risk
from ledgerloom.plans import archive, filings, risk, statements
from ledgerloom.sources.tables import read_table
from tests.support import assert_same_rows, physical_plan


@pytest.mark.parametrize(
    "report",
    [
        assess_risk,
        lambda panel_df: trend_arrays(display_panel(panel_df)),
        lambda panel_df: early_features(scaled_vectors(panel_df)),
    ],
    ids=["risk", "trends", "features"],
)
def test_company_reports_use_partial_aggregation_two_shuffles_and_no_python_udfs(
    spark, rough_dir, report
):
    plan = physical_plan(
        report(build_panel(read_table(spark, rough_dir, "statement_lines")))
    )
    assert plan.count("Exchange hashpartitioning") == 2
    assert "partial_min_by" in plan.split("Exchange hashpartitioning")[-1]
    assert not re.search("Python|MapIn|SortAggregate", plan)


def test_symbol_filter_is_pushed_down_to_statement_lines_scan(spark, rough_dir):
    plan = physical_plan(
        risk.altman_health_score(spark, rough_dir).where("symbol = 'ZOVA9'")
    )
    assert "EqualTo(symbol,ZOVA9)" in plan


def test_panel_job_scans_statement_lines_twice(spark, rough_dir, monkeypatch):
    scan_counts = []
    write_parquet = DataFrameWriter.parquet

    def count_scans(writer, path):
        scan_counts.append(
            len(
                re.findall(
                    r"FileScan parquet \[[^]]*metric#", physical_plan(writer._df)
                )
            )
        )
        write_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", count_scans)
    build_statement_panel(spark, rough_dir)
    assert sum(scan_counts) == 2


def test_canonical_lines_deduplicates_without_sorting(spark, rough_dir):
    plan = physical_plan(
        lines.canonical_lines(read_table(spark, rough_dir, "statement_lines"))
    )
    assert plan.count("Exchange") == 1 and "Sort" not in plan


def test_page_selection_does_not_shuffle_bodies_with_auto_broadcast_disabled(
    spark, rough_dir
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    raw_pages_df = read_table(session, rough_dir, "raw_pages")
    selected_df = parse_selected_pages(
        pages.parse_statement_pages, raw_pages_df, session.range(0, 10_000, 2)
    )
    after_parsing, before_parsing = physical_plan(selected_df).split("MapInArrow")
    assert "SortMergeJoin" in after_parsing and "body" not in after_parsing
    assert "Exchange" not in before_parsing.partition("FileScan")[0]
    expected_df = raw_pages_df.where(
        "kind = 'statement' AND page_id % 2 = 0 AND page_id BETWEEN 0 AND 9999"
    )
    assert_same_rows(
        selected_df.select("page_id"), expected_df.select("page_id").distinct()
    )


def test_page_bodies_are_parsed_once_and_never_shuffled(spark, rough_dir):
    parsed_df = pages.parse_statement_pages(read_table(spark, rough_dir, "raw_pages"))
    after_parsing, before_parsing = physical_plan(
        pages.statement_lines(parsed_df)
    ).split("MapInArrow")
    assert "body" not in after_parsing
    assert "Exchange" not in before_parsing
    assert "EqualTo(kind,statement)" in before_parsing


def test_scans_use_predicate_pushdown_and_column_pruning(spark, rough_dir):
    assert "PushedFilters: [In(symbol" in physical_plan(
        statements.company_history(spark, rough_dir)
    )
    assert "StringStartsWith(file_path,unscaled/)" in physical_plan(
        archive.archived_matrices(spark, rough_dir)
    )
    assert "summary" not in physical_plan(filings.news_statistics(spark, rough_dir))


def test_restatements_aggregate_per_crawled_column_not_per_line(spark, rough_dir):
    plan = physical_plan(
        lines.restatements(read_table(spark, rough_dir, "statement_lines"))
    )
    grouping_keys = re.findall(r"HashAggregate\(keys=\[([^]]*)]", plan)
    assert (
        grouping_keys
        and not any("metric" in key for key in grouping_keys)
        and "Sort" not in plan
    )
