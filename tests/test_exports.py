"""Tests for per-company CSV documents, company lists and score JSON, checked against the standard library."""

import csv
import io
import json
import math
from itertools import groupby

import pytest

from ledgerloom.jobs import files, publishing
from ledgerloom.sources import archive
from ledgerloom.sources.sinks import Output
from tests.odd_rows import BYTE_ORDER_MARK, DAY, normalize_nfd, add_row_numbers
from tests.support import assert_same_rows, records, table_rows

EDGE_CASE_TEXT = normalize_nfd(' Công ty "A, B"\r\n\\ \r')
RATIOS = {
    "roa": 0.1,
    "roe": 0.2,
    "debt_ratio": 0.3,
    "current_ratio": 4,
    "gross_margin": 0.5,
}
METRICS = RATIOS | {"net_profit_margin": 0.6, "revenue_growth": -1e-7}


def test_news_documents_contain_all_articles_in_order(spark, rough_dir, output_dir):
    def sort_key(row: dict) -> tuple:
        return (
            row["symbol"],
            row["crawled_date"],
            *(row[name] or "" for name in ("url", "title", "date", "summary")),
        )

    articles = sorted(table_rows(rough_dir, "news_articles"), key=sort_key)
    expected = [
        (
            symbol,
            record_no,
            *(row[name] or None for name in ("title", "date", "summary", "url")),
            row["crawled_date"],
        )
        for symbol, rows in groupby(articles, lambda row: row["symbol"])
        for record_no, row in enumerate(rows, 1)
    ]
    assert_same_rows(files.export_news(spark, rough_dir, output_dir), expected)
    loaded_df = archive.news_records(
        files.fetch_documents(spark, output_dir, "news_documents", "ZOVA9")
    )
    assert_same_rows(
        loaded_df.select("record_no", "title"),
        [row[1:3] for row in expected if row[0] == "ZOVA9"],
    )


def test_profile_documents_preserve_text_and_numbers(spark, tables, output_dir):
    profiles = [
        ("A", EDGE_CASE_TEXT, "", None, 0.1 + 0.2, math.inf, -math.inf, math.nan, DAY),
        ("", *[None] * 7, DAY),
    ]
    exported_rows = records(
        files.export_profiles(
            spark, tables(company_profiles=profiles), output_dir
        ).orderBy("symbol")
    )
    assert [tuple(row.values()) for row in exported_rows] == [
        profiles[1],
        ("A", EDGE_CASE_TEXT, None, None, 0.1 + 0.2, math.inf, -math.inf, None, DAY),
    ]
    content = (
        files.fetch_documents(spark, output_dir, "profile_documents", "A")
        .first()
        .content
    )
    (record,) = csv.DictReader(io.StringIO(content, newline=""))
    assert (record["company_name"], record["profit"], record["employees"]) == (
        EDGE_CASE_TEXT,
        "-inf",
        "",
    )


def test_display_document_lists_reported_metrics_first_and_is_overwritten(
    spark, tables, output_dir
):
    lines = add_row_numbers(
        ("A", "Doanh thu", "2022", "0", DAY), ("A", "Giá vốn", "2022", "3", DAY)
    )
    files.export_display_panels(spark, tables(statement_lines=lines), output_dir)
    updated_lines = [*lines, (1, "A", "Doanh thu", "2023", "-2", DAY)]
    exported_df = files.export_display_panels(
        spark, tables(statement_lines=updated_lines), output_dir
    )
    header = (
        ",cost_of_goods_sold,revenue,revenue_growth,gross_profit,net_income,total_assets,total_debt,current_assets"
        ",current_liabilities,equity,debt_ratio,current_ratio,gross_margin,net_profit_margin,net_income_growth,roa"
        ",total_equity,roe"
    )
    assert_same_rows(
        exported_df.select("record_no", "header"), [(1, header), (2, header)]
    )
    (document,) = files.fetch_documents(
        spark, output_dir, "display_documents", "A"
    ).collect()
    assert document.content.splitlines()[2].startswith("2023-01-01,0.0,-2.0,-inf,")


def test_company_lists_in_directory_are_read_by_column_name(
    spark, tmp_path, output_dir
):
    company_lists = {
        "short": f'{BYTE_ORDER_MARK}name,extra,symbol\r\n"x\r\ny",1,A\r\n\r\nnameless\r\n',
        "priced": "price,symbol,crawled_date\n1.5,B,2025-03-01\ninf,B,soon\n",
        "unkeyed": "name,price\nC,1\n",
    }
    (tmp_path / "lists").mkdir()
    for name, content in company_lists.items():
        (tmp_path / "lists" / f"{name}.csv").write_bytes(content.encode())
    expected = [
        ("short", 1, "A", "x\r\ny", None, None, None, None),
        ("short", 2, None, "nameless", None, None, None, None),
        ("priced", 1, "B", None, None, None, 1.5, DAY),
        ("priced", 2, "B", None, None, None, None, None),
    ]
    assert_same_rows(
        files.load_company_lists(spark, str(tmp_path / "lists"), output_dir), expected
    )
    assert_same_rows(
        spark.read.csv(f"{output_dir}/lists_without_symbol", header=True),
        [("unkeyed", "name,price")],
    )
    with pytest.raises(ValueError, match="unkeyed has no symbol"):
        files.import_archive(
            spark,
            str(tmp_path / "lists"),
            output_dir,
            companies_csv=str(tmp_path / "lists"),
        )


def test_company_master_round_trips(spark, tables, output_dir):
    companies = add_row_numbers(
        ("B", EDGE_CASE_TEXT, "HNX", "x", 0.1 + 0.2, DAY),
        (None, None, "HOSE", None, None, DAY),
    )
    input_dir = tables(companies=companies)
    files.export_company_master(spark, input_dir, output_dir)
    files.import_archive(
        spark,
        input_dir,
        output_dir,
        companies_csv=Output(spark, output_dir).path("companies"),
    )
    assert_same_rows(table_rows(output_dir, "companies"), companies)


def test_published_scores_round_trip_through_json(spark, rough_dir, output_dir):
    published_df = publishing.publish_display(spark, rough_dir, output_dir)
    assert_same_rows(
        publishing.load_published_scores(spark, output_dir), published_df.drop("year")
    )


def test_loads_score_arrays_and_reports_malformed_or_missing_files(
    spark, tmp_path, output_dir
):
    def make_record(symbol: str) -> dict:
        return dict(
            metrics=METRICS,
            risk_level="Low",
            more=[1],
            health_score=70,
            name=EDGE_CASE_TEXT,
            symbol=symbol,
        )

    def read_error_reasons() -> list[str]:
        return [
            row.reason
            for row in spark.read.csv(
                f"{output_dir}/unreadable_score_files", header=True
            ).collect()
        ]

    # The last two are deliberately truncated.
    contents = [
        json.dumps([make_record("A"), make_record("B")], indent=2),
        BYTE_ORDER_MARK + json.dumps([make_record("C")], ensure_ascii=False),
        "[]",
        json.dumps([make_record("D"), make_record("E")])[:-9],
        f"{json.dumps(make_record('F'))}\n{json.dumps(make_record('G'))[:-3]}",
    ]
    (tmp_path / "scores").mkdir()
    for index, content in enumerate(contents):
        (tmp_path / "scores" / f"{index}.json").write_bytes(content.encode())
    loaded_df = publishing.load_published_scores(
        spark, str(tmp_path / "scores"), output_dir
    )
    assert_same_rows(
        loaded_df,
        [(symbol, EDGE_CASE_TEXT, 70, "Low", *METRICS.values()) for symbol in "ABC"],
    )
    assert read_error_reasons() == ["broken"] * 2
    empty_df = publishing.load_published_scores(
        spark, str(tmp_path / "absent.json"), output_dir
    )
    assert (empty_df.dtypes, empty_df.count(), read_error_reasons()) == (
        loaded_df.dtypes,
        0,
        ["missing"],
    )
