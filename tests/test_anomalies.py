"""Tests that anomaly detection flags injected anomalies with no false positives."""

import random

from ledgerloom.plans import market
from tests.odd_rows import DAY, add_row_numbers
from tests.support import assert_same_rows


def test_flags_only_injected_anomalies(spark, tables):
    rng, lines = random.Random(11), []

    def add_company(symbol, first_year, margins):
        revenue = 1000
        for year, margin in enumerate(margins, first_year):
            revenue *= rng.uniform(0.9, 1.2)
            lines.append((symbol, "Doanh thu", str(year), f"{revenue:f}", DAY))
            lines.append(
                (symbol, "Lợi nhuận gộp", str(year), f"{revenue * margin:f}", DAY)
            )

    for index in range(40):
        add_company(f"OLD{index}", 2021, [rng.uniform(0.15, 0.25) for _ in range(4)])
    # First-year growth is undefined, so with these companies undefined 2024 growth rates outnumber valid ones.
    for index in range(100):
        add_company(f"NEW{index}", 2024, [rng.uniform(0.15, 0.25)])
    add_company("ALWAYS", 2021, [0.8, 0.81, 0.8, 0.79])
    add_company("ONCE", 2021, [0.2, 0.21, -0.9, 0.19])
    add_company("ALONE", 2001, [0.2, 0.21, 0.9, 0.19])

    flagged_df = market.anomalous_companies(
        spark, tables(statement_lines=add_row_numbers(*lines))
    )
    assert_same_rows(
        flagged_df.select(
            "symbol",
            "market_anomalies",
            "history_anomalies",
            "last_year",
            "worst_metric",
        ),
        [
            ("ALWAYS", 4, 0, 2024, "gross_margin"),
            ("ONCE", 1, 1, 2023, "gross_margin"),
            ("ALONE", 0, 1, 2003, "gross_margin"),
        ],
    )
