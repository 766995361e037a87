"""Tests for incremental export from a store: output matches a full export and only changed companies are rewritten."""

import csv
import json
import re
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from ledgerloom.functions.csv_text import format_amount_cell
from ledgerloom.functions.numbers import lenient_amount
from ledgerloom.session import create_small_dataframe
from ledgerloom.sources.archive import FileKind
from tests.support import records

csv.field_size_limit(2**30)


def read_folder_contents(directory: str | Path) -> dict[str, bytes]:
    file_paths = (
        path
        for path in Path(directory).rglob("*")
        if path.is_file() and "_reports" not in path.parts
    )
    return {
        path.relative_to(directory).as_posix(): path.read_bytes() for path in file_paths
    }


def expected_paths(symbol: str, *kinds: FileKind) -> set[str]:
    return {kind.value.format(symbol=symbol) for kind in kinds}


def test_formatted_amount_round_trips_exactly(spark):
    amounts = [
        0.0,
        -1234.0,
        0.1 + 0.2,
        123456789012.5,
        1e-7,
        5e-324,
        1.7976931348623157e308,
    ]
    df = create_small_dataframe(
        spark, "amount double", [(amount,) for amount in amounts]
    )
    parsed_df = df.select(lenient_amount(format_amount_cell(col("amount"))))
    assert sorted(row[0] for row in parsed_df.collect()) == sorted(amounts)
