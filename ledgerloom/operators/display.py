"""Build the display panel for dashboards and the per-company documents derived from it.

It intentionally differs from the base panel: headline metrics are never null, equity is derived from assets
and debt, zero denominators are replaced with 1, and growth from zero is infinite rather than 0.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, sort_array, struct

from ledgerloom.figures import LEVEL_METRICS, RATIO_TERMS, TREND_METRICS
from ledgerloom.operators.panel import BY_YEAR

# Level metrics that default to 0 when a company never reports them.
HEADLINE_LEVELS = (
    "revenue",
    "gross_profit",
    "net_income",
    "total_assets",
    "total_debt",
    "current_assets",
    "current_liabilities",
    "equity",
)
_DISPLAY_RATIO_TERMS = {**RATIO_TERMS, "roe": ("net_income", "total_equity")}


def display_panel(panel: DataFrame, *keep_cols: str) -> DataFrame:
    """Recompute ratios and growth from the level metrics using the display rules, passing ``keep_cols`` through."""
    levels = (
        f"coalesce({level}, 0) AS {level}" if level in HEADLINE_LEVELS else level
        for level in LEVEL_METRICS
    )
    ratios = (
        f"{numerator} / if({denominator} = 0, 1, {denominator}) AS {ratio}"
        for ratio, (numerator, denominator) in _DISPLAY_RATIO_TERMS.items()
    )
    return (
        panel.selectExpr("symbol", "year", *levels, *keep_cols)
        .selectExpr("*", "total_assets - total_debt AS total_equity")
        .selectExpr(
            "symbol",
            "year",
            "make_date(year, 1, 1) AS period",
            *LEVEL_METRICS,
            *ratios,
            f"{_growth('revenue')} AS revenue_growth",
            f"{_growth('net_income')} AS net_income_growth",
            "total_equity",
            *keep_cols,
        )
    )


def trend_arrays(display_df: DataFrame) -> DataFrame:
    """Collect each company's years and trend metrics into parallel arrays, sorted by ascending year."""
    history = sort_array(collect_list(struct("year", *TREND_METRICS)))
    return trend_arrays_from_history(
        display_df.groupBy("symbol").agg(history.alias("history")), "history"
    )


def trend_arrays_from_history(companies: DataFrame, history_col: str) -> DataFrame:
    """Like :func:`trend_arrays`, but reads ``history_col``, an array of display rows already sorted by year."""
    arrays = (f"{history_col}.{metric} AS {metric}" for metric in TREND_METRICS)
    return companies.selectExpr(
        "symbol", f"cast({history_col}.year AS array<string>) AS years", *arrays
    )


def _growth(metric: str) -> str:
    previous = f"lag({metric}) OVER ({BY_YEAR})"
    return f"""
        CASE WHEN {previous} != 0 THEN {metric} / {previous} - 1
             WHEN {previous} = 0 AND {metric} != 0 THEN {metric} * double('Infinity')
             ELSE 0 END"""
