"""Build the fact sheet and chart tables for all companies."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, try_divide

from ledgerloom.figures import RATIO_TERMS, RATIOS
from ledgerloom.functions.numbers import relative_change
from ledgerloom.functions.reshape import stack
from ledgerloom.operators.companies import with_name
from ledgerloom.operators.panel import latest_rows
from ledgerloom.operators.risk import assess_risk, cluster_risk
from ledgerloom.operators.scores import with_altman_score

BENCHMARKS = {"roa": 0.05, "roe": 0.15, "debt_ratio": 0.6, "current_ratio": 1.5}

FACT_SHEET_LEVELS = (
    "revenue",
    "gross_profit",
    "net_income",
    "total_assets",
    "total_debt",
    "equity",
)

METRIC_GROUPS = {
    "financial": ("revenue", "gross_profit", "net_income", "profit_before_tax"),
    "ratios": tuple(RATIO_TERMS),
    "growth": ("revenue_growth",),
}

TREND_CHARTS = {
    "financial": (
        "total_assets",
        "total_debt",
        "equity",
        "revenue",
        "gross_profit",
        "net_income",
    ),
    "ratios": ("current_ratio", "debt_ratio", "roa", "roe"),
    "growth": ("revenue_growth", "gross_margin", "net_profit_margin"),
}
# Display name overrides. Other series use the title-cased column name.
_SERIES_NAMES = {"total_debt": "Total Liabilities", "equity": "Total Equity"}

RADAR_AXES = {
    "Profitability": ("roa", "roe", "gross_margin", "net_profit_margin"),
    "Liquidity": ("current_ratio", "quick_ratio"),
    "Leverage": ("debt_ratio", "debt_to_equity"),
    "Growth": ("revenue_growth", "profit_growth"),
}

BALANCE_SHEET = {
    "Assets": {
        "Current Assets": "current_assets",
        "Fixed Assets": "fixed_assets",
        "Other Assets": "total_assets - current_assets - fixed_assets",
    },
    "Liabilities & Equity": {
        "Current Liabilities": "current_liabilities",
        "Long-term Debt": "total_debt - current_liabilities",
        "Equity": "equity",
    },
}


def fact_sheets(panel: DataFrame, companies: DataFrame) -> DataFrame:
    """Return each company's latest ratios and key level metrics, with its profit growth over the whole period."""
    return with_name(_indicators(panel), companies).select(
        "symbol",
        "name",
        col("year").alias("latest_year"),
        *RATIOS,
        "working_capital",
        "debt_to_equity",
        "profit_growth",
        *FACT_SHEET_LEVELS,
    )


def company_reports(
    panel: DataFrame, companies: DataFrame, cluster_assignments: DataFrame
) -> DataFrame:
    """Return one row per company with its indicators, Altman score, rule-based risks, trends and cluster risk."""
    scores = with_altman_score(latest_rows(panel)).select(
        "symbol", "z_score", "health_score", "risk_level", "zone"
    )
    risks = assess_risk(panel)
    ratings = risks.select(
        "symbol",
        *(name for name in risks.columns if name.endswith(("_risk", "_trend"))),
    )
    return (
        fact_sheets(panel, companies)
        .drop(*FACT_SHEET_LEVELS)
        .join(scores, "symbol")
        .join(ratings, "symbol")
        .join(cluster_risk(panel, cluster_assignments).drop("cluster"), "symbol")
    )


def trend_series(panel: DataFrame) -> DataFrame:
    """Return chart points per company and year, with level metrics in millions and ratios as percentages."""
    points = [
        (
            category,
            _SERIES_NAMES.get(metric, metric.replace("_", " ").title()),
            expr(f"{metric} * 100" if metric in RATIOS else f"{metric} / 1000000"),
        )
        for category, metrics in TREND_CHARTS.items()
        for metric in metrics
    ]
    return panel.select("symbol", "year", stack(points, "category", "series", "value"))


def metric_series(
    panel: DataFrame, groups: Mapping[str, tuple[str, ...]] = METRIC_GROUPS
) -> DataFrame:
    """Return the unscaled value of each metric in ``groups`` per company and year."""
    return panel.select(
        "symbol", "year", _unpivot_metric_groups(groups, "metric_group")
    )


def radar_profile(panel: DataFrame) -> DataFrame:
    """Return each company's latest values for the ten radar axes. A missing ``quick_ratio`` column defaults to 0."""
    latest = _indicators(_with_default_column(panel, "quick_ratio"))
    return latest.select("symbol", _unpivot_metric_groups(RADAR_AXES, "category"))


def financial_structure(panel: DataFrame) -> DataFrame:
    """Split the latest balance sheet into three components per side. A missing ``fixed_assets`` column defaults to 0."""
    rows = [
        (side, component, expr(amount_expr))
        for side, components in BALANCE_SHEET.items()
        for component, amount_expr in components.items()
    ]
    latest = latest_rows(_with_default_column(panel, "fixed_assets"))
    return latest.select("symbol", "year", stack(rows, "side", "component", "amount"))


def compare_with_benchmarks(
    panel: DataFrame, benchmarks: Mapping[str, float] = BENCHMARKS
) -> DataFrame:
    """Compare each company's latest ratios with fixed benchmarks."""
    rows = [
        (ratio, col(ratio), float(benchmark)) for ratio, benchmark in benchmarks.items()
    ]
    return (
        latest_rows(panel)
        .select("symbol", "year", stack(rows, "metric", "company_value", "benchmark"))
        .withColumn("above", expr("company_value > benchmark"))
    )


def chart_tables(panel: DataFrame) -> dict[str, DataFrame]:
    """Return all chart tables that depend only on the panel, keyed by table name."""
    return {
        "trend_series": trend_series(panel),
        "metric_series": metric_series(panel),
        "radar_profile": radar_profile(panel),
        "financial_structure": financial_structure(panel),
        "benchmark_comparison": compare_with_benchmarks(panel),
    }


def _indicators(panel: DataFrame) -> DataFrame:
    return latest_rows(panel, with_first=["net_income"]).withColumns(
        {
            "working_capital": expr("current_assets - current_liabilities"),
            "debt_to_equity": try_divide("total_debt", "equity"),
            "profit_growth": relative_change(
                col("first_net_income"), col("net_income")
            ),
        }
    )


def _unpivot_metric_groups(
    groups: Mapping[str, tuple[str, ...]], group_col: str
) -> Column:
    rows = [
        (group, metric, col(metric))
        for group, metrics in groups.items()
        for metric in metrics
    ]
    return stack(rows, group_col, "metric", "value")


def _with_default_column(panel: DataFrame, col_name: str) -> DataFrame:
    return panel if col_name in panel.columns else panel.withColumn(col_name, lit(0.0))
