"""Tests for the output written by the panel, publishing and export jobs."""

import json
from pathlib import Path

from ledgerloom.figures import RATIOS
from ledgerloom.jobs import files, panel, publishing
from ledgerloom.plans import risk
from ledgerloom.sources import archive
from ledgerloom.sources.sinks import Output
from tests.odd_rows import DAY, LATER_DAY, add_row_numbers
from tests.support import assert_same_rows, run_sql_definition, list_data_files


def read_json_lines(output_dir: str, name: str) -> list[dict]:
    return [
        json.loads(line)
        for part_file in list_data_files(output_dir, name)
        for line in part_file.read_text().splitlines()
    ]


def test_panel_job_reconciles_line_and_company_counts(
    spark, rough_dir, tables, output_dir
):
    panel.build_statement_panel(
        spark,
        tables(statement_lines=[(1, "OLD", "Tổng nợ", "2020", "1", DAY)]),
        output_dir,
    )
    panel.build_statement_panel(spark, rough_dir, output_dir)
    output, (summary,) = Output(spark, output_dir), run_sql_definition(
        "processing_summary", rough_dir
    )
    assert_same_rows(
        output.read("panel"), run_sql_definition("statement_panel", rough_dir)
    )
    assert_same_rows(
        output.read("scaled"), run_sql_definition("scaled_panel", rough_dir)
    )
    assert_same_rows(
        output.read("rejected_lines").groupBy("reason").count(),
        [
            ("unknown_label", summary["unmapped_lines"]),
            ("bad_year", summary["bad_year_lines"]),
        ],
    )
    expected_counts = {
        key: summary[key] for key in ("companies_found", "companies_processed")
    }
    assert read_json_lines(output_dir, "summary") == [expected_counts]


def test_reports_read_stored_panel_only_when_up_to_date(spark, tables):
    def get_debt_ratio_and_sources(data_dir):
        report_df = risk.risk_assessment(spark, data_dir)
        return report_df.first().debt_ratio, {
            Path(file).parent.name for file in report_df.inputFiles()
        }

    def write_lines_with_debt(debt):
        lines = add_row_numbers(
            ("A", "Tổng nợ", "2020", debt, DAY), ("A", "Tổng tài sản", "2020", "4", DAY)
        )
        return tables(statement_lines=lines)

    data_dir = write_lines_with_debt("1")
    panel.build_statement_panel(spark, data_dir, data_dir)
    assert get_debt_ratio_and_sources(data_dir) == (0.25, {"panel"})
    assert get_debt_ratio_and_sources(write_lines_with_debt("3")) == (0.75, {"input"})


def test_republishing_overwrites_all_output_and_keeps_empty_buckets(
    spark, tables, output_dir
):
    for symbol in ("OLD", "NEW"):
        lines = add_row_numbers(
            (symbol, "Doanh thu", "2020", "0", DAY),
            (symbol, "Doanh thu", "2021", "5", DAY),
        )
        publishing.publish_display(spark, tables(statement_lines=lines), output_dir)
    expected_score = {
        "symbol": "NEW",
        "name": "NEW",
        "year": 2021,
        "health_score": 0,
        "risk_level": "High",
    }
    assert read_json_lines(output_dir, "scores_json") == [
        expected_score | {"metrics": dict.fromkeys(RATIOS, 0)}
    ]
    assert [
        row.symbol
        for row in spark.read.csv(f"{output_dir}/scores_csv", header=True).collect()
    ] == ["NEW"]
    assert [
        row["revenue_growth"] for row in read_json_lines(output_dir, "snapshots")
    ] == ["Infinity"]
    (trends,) = read_json_lines(output_dir, "trends")
    assert (trends["years"], trends["revenue"]) == (["2020", "2021"], [0, 5])
    symbols_by_bucket = {
        partition_dir.name: [
            row["symbol"]
            for row in read_json_lines(output_dir, f"risk_buckets/{partition_dir.name}")
        ]
        for partition_dir in Path(output_dir, "risk_buckets").glob("bucket=*")
    }
    assert symbols_by_bucket == {
        "bucket=Low Risk": [None],
        "bucket=Moderate Risk": [None],
        "bucket=High Risk": ["NEW"],
    }


def test_export_upserts_documents_by_symbol(spark, tables, output_dir):
    initial_lines = add_row_numbers(
        ("A", "x", "2020", "1", DAY),
        ("A", "y", "2020", "2", DAY),
        ("B", 'a,"b"', None, "3", DAY),
    )
    files.export_statements(spark, tables(statement_lines=initial_lines), output_dir)
    files.export_statements(
        spark,
        tables(statement_lines=[(9, "A", "z", "2021", "4", LATER_DAY)]),
        output_dir,
    )
    for symbol, csv_row in (
        ("A", "A,z,2021,4,2025-09-01"),
        ("B", 'B,"a,""b""",,3,2025-03-01'),
    ):
        assert_same_rows(
            files.fetch_documents(
                spark, output_dir, "statement_documents", symbol
            ).select("file_path", "content"),
            [
                (
                    f"raw/financial_data_{symbol}.csv",
                    f"symbol,metric,year,value,crawled_date\n{csv_row}\n",
                )
            ],
        )


def test_exported_scaled_matrices_can_be_read_as_an_archive(
    spark, rough_dir, output_dir
):
    files.export_matrices(spark, rough_dir, output_dir)
    documents_df = (
        Output(spark, output_dir).keyed_table("scaled_documents", "symbol").read()
    )
    assert_same_rows(
        archive.scaled_cells(documents_df).select(
            "symbol", "year", "block", "feature", "z"
        ),
        [
            row
            for row in run_sql_definition("scaled_panel", rough_dir)
            if row["symbol"].isalnum()
        ],
    )
