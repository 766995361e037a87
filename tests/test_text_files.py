"""Tests that byte-range reads of large CSV and JSON files match Python's parsers and whole-file reads."""

import csv
import io
import json
import random

import pyarrow as pa
import pytest
from ledgerloom.sources import archive, company_lists
from ledgerloom.sources.score_json import read_score_json
from ledgerloom.sources.text_files import SplitConfig
from tests.odd_rows import BYTE_ORDER_MARK
from tests.support import assert_same_rows, records

SMALL_BLOCK_CONFIG = SplitConfig(whole_bytes=60, block_bytes=150)


@pytest.fixture(scope="module")
def small_splits(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    return session


def make_edge_case_text(rng: random.Random) -> str:
    tokens = [
        "a",
        "Tổng nợ ",
        '"',
        '""',
        ",",
        "\n",
        "\r\n",
        "\n\n",
        "\\",
        BYTE_ORDER_MARK,
        "{",
        "}",
        ":",
        "]",
        "🙂",
    ]
    return "".join(rng.choices(tokens, k=rng.choice([0, 1, 4, 12, 12, 150])))


def csv_text(rows: list[list[str]], line_terminator: str) -> str:
    stream = io.StringIO()
    csv.writer(stream, lineterminator=line_terminator).writerows(rows)
    return stream.getvalue()


def write(base_dir, contents: dict[str, str]) -> str:
    for path, content in contents.items():
        (base_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / path).write_bytes(content.encode())
    return str(base_dir)


def test_multiline_csv_is_read_across_multiple_partitions(small_splits, tmp_path):
    rng = random.Random(0)
    rows = [
        [make_edge_case_text(rng), "A", make_edge_case_text(rng)] for _ in range(150)
    ]
    header = ["summary", "symbol", "title", "a long heading\n" * 30]
    contents = {
        "raw/news_A.csv": BYTE_ORDER_MARK + csv_text([header, *rows], "\r\n"),
        "raw/news_B.csv": "\n" * 400
        + csv_text([header, *rows], "\n\n").removesuffix("\n\n"),
        "raw/news_C.csv": "title\nsmall\n",
    }
    parts_df = archive.read_folder(
        small_splits, write(tmp_path, contents), splitting=SMALL_BLOCK_CONFIG
    )
    expected = [
        (f"raw/news_{name}.csv", record_no, title or None, summary or None)
        for name in "AB"
        for record_no, (summary, _, title) in enumerate(rows, 1)
    ]
    columns = ["file_path", "record_no", "title", "summary", "spark_partition_id()"]
    actual_rows = archive.news_records(parts_df).selectExpr(*columns).collect()
    assert_same_rows(
        [row[:4] for row in actual_rows],
        [*expected, ("raw/news_C.csv", 1, "small", None)],
    )
    assert len({row[4] for row in actual_rows if row.file_path == "raw/news_A.csv"}) > 3


def test_csv_with_malformed_quotes_stays_split_and_matches_whole_file_read(
    small_splits, tmp_path
):
    lines = "".join(f'Doanh thu {n},{2000 + n},""\n' for n in range(80))
    # Deliberately malformed: one stray quote and one unterminated quote.
    contents = {
        "raw/financial_data_STRAY.csv": f'metric,year,value\n5" disk,2020,1\n{lines}"a\nb",2021,2\n{lines}',
        "raw/financial_data_OPEN.csv": f'metric,year,value\n{lines}"open,2020,1\n\n{lines}',
        "raw/financial_data_NOYEAR.csv": f"metric,other,value\n{lines}",
    }
    input_dir = write(tmp_path, contents)
    parts_df, unsplit_df = (
        archive.read_folder(small_splits, input_dir, splitting=config)
        for config in (SMALL_BLOCK_CONFIG, SplitConfig())
    )
    assert_same_rows(
        archive.statement_records(parts_df), archive.statement_records(unsplit_df)
    )
    assert_same_rows(
        archive.statement_files_without_year(parts_df),
        [("raw/financial_data_NOYEAR.csv", "no_year_column")],
    )
    assert (
        parts_df.selectExpr("max(length(content))").first()[0]
        < 2 * SMALL_BLOCK_CONFIG.block_bytes
    )


def test_split_company_list_preserves_record_numbers(small_splits, tmp_path):
    rows = [[f"Công ty\n{n}", f"S{n}"] for n in range(1, 500)]
    contents = {
        "long.csv": csv_text([["name", "symbol"], *rows], "\r\n"),
        "unkeyed.csv": csv_text(rows[:30], "\n"),
    }
    lists_df = company_lists.read_list_files(
        small_splits, write(tmp_path, contents), SMALL_BLOCK_CONFIG
    )
    parsed_df = company_lists.parse_company_lists(lists_df).select(
        "list_name", "record_no", "name", "symbol"
    )
    assert_same_rows(
        parsed_df, [("long", record_no, *row) for record_no, row in enumerate(rows, 1)]
    )
    assert_same_rows(
        company_lists.lists_without_symbol(lists_df).select("list_name"), [("unkeyed",)]
    )


def test_splits_score_files_on_record_boundaries_and_rejects_malformed_files(
    small_splits, tmp_path
):
    rng = random.Random(1)
    scores = [
        {
            "name": make_edge_case_text(rng),
            "metrics": {"roa": n},
            "more": [{}],
            "symbol": f"S{n}",
        }
        for n in range(20)
    ]
    json_array = json.dumps(scores)
    json_lines = "\n".join(map(json.dumps, scores))
    valid_files = {
        "array.json": json_array,
        "indented.json": BYTE_ORDER_MARK
        + json.dumps(scores, indent=2, ensure_ascii=False)
        + "\n",
        "lines.json": json_lines,
    }
    # Deliberately corrupted.
    malformed_files = {
        "no-end.json": json_array[:-1],
        "cut.json": json_array[: len(json_array) // 2],
        "no-comma.json": json_array.replace('"S9"}, ', '"S9"} '),
        "last-comma.json": json_array[:-1] + ", ]",
        "two-arrays.json": json_array + json_array,
        "lost-quote.json": json_array.replace('"S9"', 'S9"'),
        "cut-line.json": json_lines[:-1],
    }
    input_dir = write(
        tmp_path,
        valid_files
        | malformed_files
        | {"none.json": f"[{' ' * 100}]", "part-0.json": ""},
    )
    scores_df, rejected_df = read_score_json(
        small_splits, input_dir, SMALL_BLOCK_CONFIG
    )
    expected = [
        (score["symbol"], score["name"], score["metrics"]["roa"] * 1.0)
        for score in scores
    ]
    assert_same_rows(
        scores_df.select("symbol", "name", "roa"), expected * len(valid_files)
    )
    assert sorted(
        row["file_path"].rpartition("/")[2] for row in records(rejected_df)
    ) == sorted(malformed_files)
    assert (
        read_score_json(small_splits, f"{input_dir}/part-0.json")[1].first().reason
        == "empty"
    )
