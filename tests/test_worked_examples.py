"""Tests for reports on small market datasets with hand-calculated expected rows."""

import math
from datetime import date, datetime

import pytest

from ledgerloom.figures import RISK_LEVELS
from ledgerloom.functions.labels import LEVEL_KEYWORDS
from ledgerloom.jobs.company_reports import report_companies
from ledgerloom.jobs.segmentation import standardize_features
from ledgerloom.plans import (
    crawl,
    dashboard,
    filings,
    market,
    risk,
    segments,
    statements,
)
from ledgerloom.sources.sinks import Output
from tests.odd_rows import (
    DAY,
    LATER_DAY,
    LATER_NOON,
    NOON,
    normalize_nfd,
    add_row_numbers,
)
from tests.support import assert_same_rows, write_tables

LABELS = {level: keyword for keyword, level in LEVEL_KEYWORDS.items()}
HEALTHY_LEVEL_NAMES = "revenue gross_profit profit_before_tax net_income current_assets total_assets current_liabilities"
HEALTHY_LEVELS = [*HEALTHY_LEVEL_NAMES.split(), "total_debt", "equity"]
FUND_LEVELS = ["net_income", "total_assets", "total_debt", "equity"]


def statement(symbol: str, year: int, levels: list[str], *values: float) -> list[tuple]:
    return [
        (symbol, LABELS[level], str(year), str(value), DAY)
        for level, value in zip(levels, values, strict=True)
    ]


def article(symbol: str, published: str | None, score: float | None) -> tuple:
    return symbol, None, published, None, None, score, DAY


@pytest.fixture(scope="module")
def small_market(spark, tmp_path_factory) -> str:
    """Write input tables for a small market.

    A's Z-score rises from 2.93 to 3.01, tying with B. C has no revenue and zero assets in its latest year.
    D has zero revenue in its first year.
    """
    lines = [
        *statement("A", 2022, HEALTHY_LEVELS, 100, 40, 10, 10, 50, 100, 25, 50, 50),
        *statement("A", 2023, HEALTHY_LEVELS, 150, 60, 40, 30, 100, 200, 50, 100, 100),
        *statement("B", 2023, HEALTHY_LEVELS, 150, 60, 40, 10, 100, 200, 50, 100, 100),
        *statement("C", 2021, FUND_LEVELS, -20, 100, 90, 10),
        *statement("C", 2023, FUND_LEVELS, 10, 0, 60, 0),
        *statement("D", 2022, ["revenue"], 0),
        *statement("D", 2023, ["revenue"], 8),
    ]
    companies = [("A", "Old", "Food"), ("A", "Alpha", "Food"), ("A", None, "Steel")]
    companies += [("B", "", "Steel"), ("C", None, "Steel")]
    return write_tables(
        tmp_path_factory.mktemp("market"),
        statement_lines=add_row_numbers(*lines),
        companies=add_row_numbers(
            *(
                (symbol, name, "HNX", category, None, DAY)
                for symbol, name, category in companies
            )
        ),
        cluster_labels=add_row_numbers(
            ("A", 0), ("A", 2), ("B", 2), ("C", 2), ("D", 3)
        ),
        simple_statements=add_row_numbers(
            *[("A", "2024-03-31", "10", "6", "5", "1")] * 2,
            ("A", "30/06/2024", "10", "5", "1", "0"),
            ("B", "2024-03-31", "10", "5", "1", "0"),
            ("C", "2024-03-31", "11", "1", "1", "0"),
            ("C", "2024-09-30", "11", "1", "0", "0"),
            ("N", "2024-03-31", "1", "0", "1", "0"),
        ),
        news_articles=[
            article("B", "31/01/2024 08:00", -2.0),
            article("B", "2024-02-30 08:00:00", 0.0),
            article("B", None, 2.0),
            article("B", "2024-03-01 09:30:15", math.nan),
            *(article("N", "Hôm qua", score) for score in (-3.0, 0.0, 3.0)),
            article("ONE", None, 1.5),
            article("NONE", None, math.inf),
        ],
    )


@pytest.fixture(scope="module")
def revenue_market(spark, tmp_path_factory) -> str:
    """Write a market where each revenue-only feature vector has two entries, with z-scores of 1 and -1 or both 0."""
    revenues = [
        ("UP", 2021, 1),
        ("UP", 2022, 2),
        ("UP", 2023, 6),
        ("ONCE", 2023, 3),
        ("ZERO", 2023, 0),
    ]
    lines = [
        line
        for symbol, year, value in revenues
        for line in statement(symbol, year, ["revenue"], value)
    ]
    extra_lines = statement("LOSS", 2023, ["revenue"], -2) + statement(
        "DEBT", 2023, ["total_debt"], 5
    )
    return write_tables(
        tmp_path_factory.mktemp("revenues"),
        statement_lines=add_row_numbers(*lines, *extra_lines),
    )


@pytest.fixture(scope="module")
def scraped(spark, tmp_path_factory) -> str:
    base_url = "https://finance.example/du-lieu/hnx/a"
    return write_tables(
        tmp_path_factory.mktemp("scraped"),
        statement_lines=add_row_numbers(
            ("A", "Doanh thu", "2023", "-4", DAY),
            ("A", "Doanh thu", " 2023", "1,002₫", LATER_DAY),
            ("A", "Doanh thu", "2023", "9", LATER_DAY),
            ("A", "Tổng nợ", "2021", None, DAY),
            ("A", normalize_nfd("Tổng nợ NĂM 2020"), "2021", "5", LATER_DAY),
            ("B", "Doanh thu", "Q4/2023", "1", DAY),
            ("B", "Lợi nhuận sau thuế mẹ", "0999", "1", DAY),
            ("C", "LNST", "2022", "x", DAY),
            ("C", None, None, None, DAY),
            start=1,
        ),
        metric_labels=[
            ("Doanh thu", "revenue"),
            ("Lợi nhuận sau thuế mẹ", "parent"),
            ("LNST", "net_income"),
        ],
        companies=add_row_numbers(
            ("A", "Cũ", "HOSE", None, None, DAY),
            ("A", "Đá Mới", "HNX", None, None, DAY),
        ),
        raw_pages=[
            (1, "OTHER", "news", f"{base_url}.chn", NOON, "x"),
            *[(2, "A", "overview", f"{base_url}-da-moi.chn", NOON, "")] * 2,
            (3, "A", "overview", f"{base_url}-da-moi.chn", LATER_NOON, None),
        ],
    )


def test_scaled_panel(spark, revenue_market):
    z_scores = [
        ("ONCE", "level", 1),
        ("ONCE", "ratio", 0),
        ("LOSS", "level", -1),
        ("LOSS", "ratio", 0),
    ]
    z_scores += [
        ("UP", "level", 1),
        ("UP", "ratio", -1),
        ("ZERO", "level", 0),
        ("ZERO", "ratio", 0),
    ]
    expected = [
        ("DEBT", 2023, block, "total_debt", 0.0) for block in ("level", "ratio")
    ]
    for symbol, block, z in z_scores:
        expected += [
            (symbol, 2023, block, "revenue", 1.0 * z),
            (symbol, 2023, block, "revenue_growth", -1.0 * z),
        ]
    assert_same_rows(
        segments.scaled_panel(spark, revenue_market).where("year = 2023"), expected
    )


def test_classifier_features(spark, tables):
    lines = [
        (symbol, "Doanh thu", year, year, DAY)
        for year in ("2021", "2022", "2023")
        for symbol in "XYZ"
    ]
    labels = add_row_numbers(("X", 2), ("X", 0), ("Y", None), ("Y", 1))
    features_df = segments.classifier_features(
        spark, tables(statement_lines=add_row_numbers(*lines), cluster_labels=labels)
    )
    assert_same_rows(
        features_df, [("X", "Risky", *[None] * 4, -0.75, *[None] * 4, 0.75)]
    )


def test_median_filled_features(spark, revenue_market):
    revenues = [
        ("UP", 1 / 6, 8),
        ("ONCE", 0.5, 8),
        ("ZERO", 0.0, 8),
        ("LOSS", -0.5, 8),
        ("DEBT", 1 / 12, 10),
    ]
    expected = [
        (symbol, *[0.0] * 4, -z, *[0.0] * 4, z, imputed_count)
        for symbol, z, imputed_count in revenues
    ]
    assert_same_rows(segments.median_filled_features(spark, revenue_market), expected)


def test_standardized_features(spark, revenue_market):
    stddev = math.sqrt(4.5)
    zero_growth_z = -1 / math.sqrt(3)
    expected = [
        ("UP", 2 / stddev, math.sqrt(3), None),
        ("ONCE", 2 / stddev, zero_growth_z, None),
        ("ZERO", -1 / stddev, zero_growth_z, None),
        ("LOSS", -3 / stddev, zero_growth_z, None),
        ("DEBT", None, None, None),
    ]
    standardized_df = standardize_features(spark, revenue_market)
    assert_same_rows(
        standardized_df.select("symbol", "revenue", "revenue_growth", "roa"), expected
    )


def test_news_statistics(spark, small_market):
    expected = [
        ("B", 0.0, 2.0, 3, datetime(2024, 1, 31, 8), datetime(2024, 3, 1, 9, 30, 15)),
        ("N", 0.0, 3.0, 3, None, None),
        ("ONE", 1.5, None, 1, None, None),
        ("NONE", None, None, 0, None, None),
    ]
    assert_same_rows(filings.news_statistics(spark, small_market), expected)


def test_fraud_watchlist_excludes_company_exactly_at_all_three_thresholds(
    spark, small_market
):
    expected = [
        ("A", "Alpha", 3, 2, 2, 0, False, date(2024, 3, 31), 70.2, "Low"),
        ("C", "C", 2, 2, 0, 2, False, date(2024, 9, 30), None, None),
        ("N", "N", 1, 1, 0, 0, True, date(2024, 3, 31), None, None),
    ]
    assert_same_rows(filings.fraud_watchlist(spark, small_market), expected)


def test_company_indicators(spark, small_market):
    expected = [
        (
            "A",
            "Alpha",
            2023,
            0.15,
            0.3,
            0.5,
            2,
            0.4,
            0.2,
            0.5,
            50,
            1,
            2,
            150,
            60,
            30,
            200,
            100,
            100,
        ),
        (
            "B",
            "",
            2023,
            0.05,
            0.1,
            0.5,
            2,
            0.4,
            1 / 15,
            0,
            50,
            1,
            0,
            150,
            60,
            10,
            200,
            100,
            100,
        ),
        ("C", "C", 2023, 0, 0, 0, *[None] * 6, 1.5, None, None, 10, 0, 60, 0),
        ("D", "D", 2023, *[None] * 6, 0, None, None, None, 8, *[None] * 5),
    ]
    assert_same_rows(dashboard.company_indicators(spark, small_market), expected)


def test_report_on_requested_companies(spark, small_market, output_dir):
    report_df = report_companies(
        spark, small_market, output_dir, symbols=["C", "A", "A", "a", "N"], charts=True
    )
    healthy_row = (
        "A",
        "Alpha",
        2023,
        0.15,
        0.3,
        0.5,
        2,
        0.4,
        0.2,
        0.5,
        50,
        1,
        2,
        3.01,
        70.2,
        "Low",
        "Safe",
        *["Low"] * 4,
    )
    fund_row = (
        "C",
        "C",
        2023,
        0,
        0,
        0,
        *[None] * 6,
        1.5,
        *[None] * 4,
        "Low",
        None,
        "Moderate",
        "Low",
    )
    trends = ("decreasing", "decreasing", "improving")
    assert_same_rows(
        report_df, [(*healthy_row, *trends, "Low"), (*fund_row, *trends, "High")]
    )
    output = Output(spark, output_dir)
    assert_same_rows(output.read("symbols_without_panel"), [("a",), ("N",)])
    assert [
        output.read(name).count()
        for name in ("growth_series", "trend_series", "radar_profile")
    ] == [4, 52, 20]


def test_industry_comparison(spark, small_market):
    comparison_df = market.industry_comparison(spark, small_market).where(
        "metric IN ('roa', 'current_ratio')"
    )
    expected = [
        *(
            (symbol, "roa", "Steel", roa, 3, 0.2 / 3, 0.05)
            for symbol, roa in (("A", 0.15), ("B", 0.05), ("C", 0.0))
        ),
        *(
            (
                symbol,
                "current_ratio",
                "Steel",
                None if symbol == "C" else 2.0,
                2,
                2.0,
                2.0,
            )
            for symbol in "ABC"
        ),
        *(
            ("D", metric, "Unknown", None, 0, None, None)
            for metric in ("roa", "current_ratio")
        ),
    ]
    assert_same_rows(comparison_df, expected)


def test_industry_leaderboards_break_ties_by_symbol(spark, small_market):
    expected = [("Steel", 1, "A", 70.2, "Low", 2), ("Steel", 2, "B", 70.2, "Low", 2)]
    assert_same_rows(market.industry_leaderboards(spark, small_market), expected)


def test_risk_migration_skips_non_consecutive_years(spark, small_market):
    expected = [(2023, "Moderate", "Low", 1, 1.0), (2023, "Unknown", "Unknown", 1, 1.0)]
    assert_same_rows(risk.risk_migration(spark, small_market), expected)


def test_risk_method_comparison(spark, small_market):
    expected = [
        ("A", 70.2, 58.05, "Low", "Moderate", "Low", "Low", 0, False),
        ("B", 70.2, 54.49, "Low", "Moderate", "Low", "High", 1, False),
        ("C", None, 0, None, "High", "Low", "High", 2, False),
        ("D", None, 0, None, "High", "Low", None, 1, False),
    ]
    assert_same_rows(risk.risk_method_comparison(spark, small_market), expected)


def test_risk_confusion_matrix(spark, small_market):
    counts = {("Low", "Low"): 1, ("Low", "High"): 1}
    expected = [
        (actual, pred, counts.get((actual, pred), 0))
        for actual in RISK_LEVELS
        for pred in RISK_LEVELS
    ]
    assert_same_rows(risk.risk_confusion_matrix(spark, small_market), expected)


def test_growth_series(spark, small_market):
    expected = [
        ("A", 2022, 0, 0),
        ("A", 2023, 0.5, 2),
        ("B", 2023, 0, 0),
        ("C", 2021, None, 0),
    ]
    expected += [("C", 2023, None, -1.5), ("D", 2022, 0, None), ("D", 2023, 0, None)]
    assert_same_rows(statements.growth_series(spark, small_market), expected)


def test_trend_and_metric_series_preserve_null_values(spark, small_market):
    trend_df, metric_df = (
        report(spark, small_market)
        .where("symbol = 'C' AND year = 2021")
        .drop("symbol", "year")
        for report in (dashboard.trend_series, dashboard.metric_series)
    )
    values_in_millions = {
        "Total Assets": 1e-4,
        "Total Liabilities": 9e-5,
        "Total Equity": 1e-5,
        "Net Income": -2e-5,
    }
    expected_trends = {
        "financial": values_in_millions | {"Revenue": None, "Gross Profit": None},
        "ratios": {"Current Ratio": None, "Debt Ratio": 90, "Roa": -20, "Roe": -200},
        "growth": dict.fromkeys(
            ["Revenue Growth", "Gross Margin", "Net Profit Margin"]
        ),
    }
    null_ratios = dict.fromkeys(["current_ratio", "gross_margin", "net_profit_margin"])
    expected_metrics = {
        "financial": {
            "revenue": None,
            "gross_profit": None,
            "net_income": -20,
            "profit_before_tax": None,
        },
        "ratios": {"roa": -0.2, "roe": -2, "debt_ratio": 0.9} | null_ratios,
        "growth": {"revenue_growth": None},
    }
    for df, expected in ((trend_df, expected_trends), (metric_df, expected_metrics)):
        assert_same_rows(
            df,
            [
                (group, *point)
                for group, points in expected.items()
                for point in points.items()
            ],
        )


def test_radar_profile_with_zero_denominator(spark, small_market):
    axes = {
        "Profitability": {
            "roa": 0,
            "roe": 0,
            "gross_margin": None,
            "net_profit_margin": None,
        },
        "Liquidity": {"current_ratio": None, "quick_ratio": 0},
        "Leverage": {"debt_ratio": 0, "debt_to_equity": None},
        "Growth": {"revenue_growth": None, "profit_growth": 1.5},
    }
    expected = [
        ("C", category, *axis)
        for category, values in axes.items()
        for axis in values.items()
    ]
    assert_same_rows(
        dashboard.radar_profile(spark, small_market).where("symbol = 'C'"), expected
    )


def test_benchmark_comparison_uses_strict_inequality(spark, small_market):
    comparison_df = (
        dashboard.benchmark_comparison(spark, small_market)
        .where("symbol = 'B' OR metric = 'roa'")
        .drop("year")
    )
    expected = [
        ("A", "roa", 0.15, 0.05, True),
        ("C", "roa", 0.0, 0.05, False),
        ("D", "roa", None, 0.05, None),
    ]
    expected += [("B", "roa", 0.05, 0.05, False), ("B", "roe", 0.1, 0.15, False)]
    expected += [
        ("B", "debt_ratio", 0.5, 0.6, False),
        ("B", "current_ratio", 2.0, 1.5, True),
    ]
    assert_same_rows(comparison_df, expected)


def test_exact_label_lines(spark, scraped):
    expected = [("A", "revenue", 2023, 1002, 2), ("C", "net_income", 2022, 0, 8)]
    assert_same_rows(statements.exact_label_lines(spark, scraped), expected)


def test_label_mapping_audit(spark, scraped):
    expected = [
        ("Doanh thu", 4, 2, "revenue", "revenue", "agree"),
        ("Tổng nợ", 1, 1, "total_debt", None, "keyword_only"),
        (normalize_nfd("Tổng nợ NĂM 2020"), 1, 1, "total_debt", None, "keyword_only"),
        ("Lợi nhuận sau thuế mẹ", 1, 1, "net_income", "parent", "conflict"),
        ("LNST", 1, 1, None, "net_income", "exact_only"),
        ("", 1, 1, None, None, "unmapped"),
    ]
    assert_same_rows(statements.label_mapping_audit(spark, scraped), expected)


def test_statement_years(spark, scraped):
    expected = [("A", [2023, 2021], [2020]), ("B", [], []), ("C", [2022], [])]
    assert_same_rows(statements.statement_years(spark, scraped), expected)


def test_restatements_with_negative_and_zero_initial_values(spark, scraped):
    expected = [
        ("A", "revenue", 2023, DAY, LATER_DAY, 2, -4, 1002, 251.5),
        ("A", "total_debt", 2021, DAY, LATER_DAY, 2, 0, 5, None),
    ]
    assert_same_rows(statements.restatements(spark, scraped), expected)


def test_crawl_backlog(spark, scraped):
    expected = [
        (
            "A",
            "overview",
            "https://finance.example/du-lieu/hnx/a-da-moi.chn",
            2,
            LATER_NOON,
        ),
        (
            "A",
            "news",
            "https://finance.example/doanh-nghiep/A/tin-doanh-nghiep",
            0,
            None,
        ),
    ]
    assert_same_rows(crawl.crawl_backlog(spark, scraped), expected)
