"""Tests for column expressions, checked against hand-computed expected values."""

import csv
import io
import math
import random
import unicodedata
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, concat_ws, explode, lit, transform

from ledgerloom.functions import dates, numbers
from ledgerloom.functions.csv_text import (
    csv_cells,
    format_csv_record,
    split_csv_records,
)
from ledgerloom.functions.labels import LEVEL_KEYWORDS, year_in_label
from ledgerloom.functions.text import slug
from ledgerloom.operators.lines import with_level
from ledgerloom.session import create_small_dataframe
from tests.odd_rows import BYTE_ORDER_MARK, NO_BREAK_SPACE, normalize_nfd

CASES = {
    numbers.strict_amount: {
        "1,234.5": 1234.5,
        f"{NO_BREAK_SPACE}-1,000\t": -1000,
        "1e5": 100000,
        "5.": 5,
        "+.5": 0.5,
        **dict.fromkeys(
            [
                None,
                "",
                "-",
                ".",
                "NaN",
                "inf",
                "1d",
                "0x1p3",
                "(500)",
                "1,234₫",
                "1.234.567",
                "1e999",
            ]
        ),
    },
    numbers.lenient_amount: {
        "1,234₫": 1234,
        "(500)": 500,
        "1e5": 15,
        "-.5 đ": -0.5,
        **dict.fromkeys([None, "", "-", "N/A", "1.234.567", "1-2", "9" * 400], 0),
    },
    numbers.currency_amount: {"1,234₫": 1234, "₫ 5": 5, "5 đ": None},
    numbers.stored_number: {" 1e2 ": 100, "1,234": None, "inf": None, "nan": None},
    numbers.stored_number_or_infinity: {
        "-inf": -math.inf,
        " inf": math.inf,
        "2": 2,
        "Infinity": None,
        "nan": None,
    },
    dates.fiscal_year: {
        " 2023 ": 2023,
        **dict.fromkeys([None, "0999", "+2023", "2023\n", "2023-2024", "Q4/2023"]),
    },
    dates.filing_date: {
        "2024-02-29": date(2024, 2, 29),
        "01/02/2024": date(2024, 2, 1),
        **dict.fromkeys(
            ["2023-02-29", "1/2/2024", "2024-02-01 ", "0000-01-01", "2024", ""]
        ),
    },
    dates.publication_time: {
        "01/02/2024 03:04": datetime(2024, 2, 1, 3, 4),
        "2024-02-01 03:04:05": datetime(2024, 2, 1, 3, 4, 5),
        **dict.fromkeys(
            [
                "01/02/2024 24:00",
                "2024-02-01 03:04",
                "2024-02-01 03:04:60",
                "5 giờ trước",
            ]
        ),
    },
    slug: {
        "Công ty Cổ phần Đầu tư & Xây dựng": "cong-ty-co-phan-dau-tu-xay-dung",
        normalize_nfd(" MỸ_LỆ\n7 - "): "myle7",
        f"Müller{NO_BREAK_SPACE}AG": "müllerag",
        "&": "",
        **dict.fromkeys([None, "", f" {NO_BREAK_SPACE}\n"]),
    },
    year_in_label: {
        "Doanh thu NĂM 2021": 2021,
        normalize_nfd("năm 21, năm  20225"): 2022,
        "năm2021": None,
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_column_expression_returns_expected_values(spark, function):
    df = spark.range(1).select(explode(lit(list(CASES[function]))).alias("text"))
    assert dict(df.select("text", function(col("text"))).collect()) == CASES[function]


def test_first_matching_keyword_determines_level(spark):
    expected_levels = {
        "Tổng tài sản lưu động ngắn hạn": "current_assets",
        "Lợi nhuận sau thuế của công ty mẹ": "net_income",
        "Lợi nhuận gộp trên doanh thu": "revenue",
        normalize_nfd("TỔNG NỢ"): "total_debt",
        **dict.fromkeys(
            [
                None,
                "EPS",
                "Tong no",
                f"Tổng{NO_BREAK_SPACE}nợ",
                normalize_nfd("Doanh thú"),
            ]
        ),
    }
    labels_df = spark.range(1).select(
        explode(lit(list(expected_levels))).alias("metric")
    )
    assert dict(with_level(labels_df).collect()) == expected_levels


def test_level_matching_is_independent_of_unicode_normalization(spark):
    rng = random.Random(3)
    combining_marks = "\u0300\u0301\u0302\u0309\u031b\u0323\u0331\u0341"

    def make_unicode_variant(letter: str) -> str:
        base, *diacritics = normalize_nfd(rng.choice([letter, letter.upper()]))
        decomposed = base + "".join(rng.sample(diacritics, len(diacritics)))
        split_index = rng.randint(1, 3)
        return (
            unicodedata.normalize("NFC", decomposed[:split_index])
            + decomposed[split_index:]
        )

    def get_expected_level(label: str) -> str | None:
        normalized = unicodedata.normalize("NFC", label).lower()
        return next(
            (
                level
                for keyword, level in LEVEL_KEYWORDS.items()
                if keyword in normalized
            ),
            None,
        )

    phrases = (
        " ".join(rng.sample(list(LEVEL_KEYWORDS), rng.randint(1, 2)))
        for _ in range(3000)
    )
    labels = {
        "".join(map(make_unicode_variant, phrase)) + rng.choice(["", *combining_marks])
        for phrase in phrases
    }
    result_df = with_level(
        create_small_dataframe(spark, "metric string", [(label,) for label in labels])
    )
    assert dict(result_df.collect()) == {
        label: get_expected_level(label) for label in labels
    }


def test_csv_text_round_trips(spark):
    rng = random.Random(7)
    alphabet = [*'ab ,"\\\n\rđ', "\r\n", BYTE_ORDER_MARK]
    rows = [
        ["".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in range(3)]
        for _ in range(500)
    ]
    record_col = format_csv_record(*(col("cells")[index] for index in range(3)))
    parsed_col = transform(
        split_csv_records(concat_ws("\r\n", record_col, record_col)), csv_cells
    )
    df = spark.createDataFrame([(row,) for row in rows], "cells array<string>")
    for cells, text, parsed in df.select("cells", record_col, parsed_col).collect():
        assert list(csv.reader(io.StringIO(text, newline=""))) == [cells]
        assert parsed == [[cell or None for cell in cells]] * 2
