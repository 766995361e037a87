"""Tests for ratios, scores and ratings using hand-calculated examples and boundary values."""

import math

import pytest

from ledgerloom.figures import LEVEL_METRICS
from ledgerloom.operators import reports, risk
from ledgerloom.operators.display import display_panel
from ledgerloom.operators.panel import build_panel, complete_panel, latest_rows
from ledgerloom.operators.scores import with_altman_score, with_batch_score
from ledgerloom.session import create_small_dataframe
from ledgerloom.sources.storage import materialize
from ledgerloom.sources.tables import SCHEMAS
from tests.odd_rows import DAY, LATER_DAY, add_row_numbers
from tests.support import assert_same_rows

# ONE: single year. NEW: zero initial revenue. END: all-zero final balance sheet. FUND: null revenue.
COMPANY_YEARS = [
    ("ONE", 2023),
    ("NEW", 2020),
    ("NEW", 2021),
    ("END", 2010),
    ("END", 2011),
    ("FUND", 2014),
]
FIGURES = {
    "revenue": [3000, 0, 100, 170, 160, None],
    "profit_before_tax": [40, 1, 20, 3, 10, 100],
    "net_income": [30, 1, 16, 2, 8, 110],
    "current_assets": [900, 8, 360, 160, 0, 600],
    "total_assets": [1000, 15, 2000, 180, 0, 800],
    "current_liabilities": [600, 1, 300, 150, 0, 40],
    "total_debt": [625, 1, 1400, 150, 0, 750],
    "equity": [400, 14, 600, 30, 0, 50],
}


@pytest.fixture(scope="module")
def panel(spark):
    columns = [
        FIGURES.get(metric, [None] * len(COMPANY_YEARS)) for metric in LEVEL_METRICS
    ]
    rows = [
        (*key, *values) for key, *values in zip(COMPANY_YEARS, *columns, strict=True)
    ]
    schema = "symbol string, year int, " + ", ".join(
        f"{metric} double" for metric in LEVEL_METRICS
    )
    return materialize(
        complete_panel(create_small_dataframe(spark, schema, rows)), "panel"
    )


def test_panel_and_display_ratios_differ_on_denominator_edge_cases(panel):
    columns = ["symbol", "roa", "roe", "net_profit_margin", "revenue_growth"]
    assert_same_rows(
        latest_rows(panel).select(columns),
        [
            ("ONE", 0.03, 30 / 400, 0.01, 0),
            ("NEW", 0.008, 16 / 600, 0.16, 0),
            ("END", 0, 0, 0.05, -1 / 17),
            ("FUND", 0.1375, 2.2, None, None),
        ],
    )
    assert_same_rows(
        latest_rows(display_panel(panel)).select(columns),
        [
            ("ONE", 0.03, 30 / 375, 0.01, 0),
            ("NEW", 0.008, 16 / 600, 0.16, math.inf),
            ("END", 8, 8, 0.05, -1 / 17),
            ("FUND", 0.1375, 2.2, 110, 0),
        ],
    )


def test_altman_and_batch_scores_match_expected_values(panel):
    scores_df = with_batch_score(with_altman_score(latest_rows(panel)))
    assert_same_rows(
        scores_df.select(
            "symbol", "z_score", "health_score", "zone", "batch_score", "batch_risk"
        ),
        [
            ("ONE", 4.44, 84.46, "Safe", 83.49, "Low"),
            ("NEW", 0.8, 17.52, "Distress", 8.56, "High"),
            ("END", None, None, None, 0, "High"),
            ("FUND", None, None, None, 32.82, "High"),
        ],
    )


def test_z_scores_on_zone_boundaries_get_higher_risk_level(spark):
    expected = {
        -1.0: (1, "High"),
        1.81: (39.82, "High"),
        1.82: (40.25, "Moderate"),
        2.99: (69.5, "Moderate"),
        3.0: (70.1, "Low"),
        9.0: (100, "Low"),
    }
    zero_exprs = [
        f"0D AS {metric}"
        for metric in (
            "current_assets",
            "current_liabilities",
            "equity",
            "profit_before_tax",
        )
    ]
    revenue_only_df = create_small_dataframe(
        spark, "revenue double", [(z,) for z in expected]
    ).selectExpr("revenue", "1D AS total_assets", "1D AS total_debt", *zero_exprs)
    scores_df = with_altman_score(revenue_only_df).select(
        "z_score", "health_score", "risk_level"
    )
    assert {
        z: (score, risk_level) for z, score, risk_level in scores_df.collect()
    } == expected


def test_rule_risk_applies_thresholds_and_counts_high_ratings(spark):
    expected = {
        (0.6, 1.5, 0.05): ["Low", "Low", "Low", "Low"],
        (0.8, 1.0, 0.0): ["Moderate", "Moderate", "Moderate", "Low"],
        (0.81, None, 0.04): ["High", None, "Moderate", "Moderate"],
        (None, 0.99, -0.01): [None, "High", "High", "High"],
    }
    ratings_df = risk.with_rule_risk(
        create_small_dataframe(
            spark, "debt_ratio double, current_ratio double, roa double", expected
        )
    )
    assert {row[:3]: list(row[3:]) for row in ratings_df.collect()} == expected


def test_panel_keeps_first_line_of_latest_crawl_and_computes_growth_across_gaps(spark):
    lines = add_row_numbers(
        ("A", "Doanh thu", "2019", "100", LATER_DAY),
        ("A", "Doanh thu thuần", "2019", "90", LATER_DAY),
        ("A", "Doanh thu", "2019", "80", DAY),
        ("A", "Tổng nợ", "2020", "5", DAY),
        ("A", "Doanh thu", "2023", "150", DAY),
    )
    panel_df = build_panel(
        create_small_dataframe(spark, SCHEMAS["statement_lines"], lines)
    )
    assert_same_rows(
        panel_df.select("year", "revenue", "revenue_growth", "total_debt", "equity"),
        [(2019, 100, 0, 0, None), (2020, 0, 0, 5, None), (2023, 150, 0.5, 0, None)],
    )


def test_supplied_fixed_assets_are_subtracted_from_other_assets(panel):
    structure_df = reports.financial_structure(
        panel.where("symbol = 'ONE'").selectExpr("*", "70D AS fixed_assets")
    )
    assets_df = structure_df.where("side = 'Assets'").select("component", "amount")
    assert dict(assets_df.collect()) == {
        "Current Assets": 900,
        "Fixed Assets": 70,
        "Other Assets": 30,
    }
