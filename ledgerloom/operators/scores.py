"""Health scores based on the Altman Z-score (Journal of Finance, 1968).

The two variants produce different values and are named separately:

* The *Altman score* uses reported equity, and is null when an input is missing or a denominator is zero.
* The *batch score* uses net income and derived equity, and treats missing values as 0, so that every
  published company has a score.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, lit, struct, when

from ledgerloom.figures import RATIOS, RISK_LEVELS
from ledgerloom.functions.numbers import finite_or_null, zero_if_null

# Weights of the five terms, and the Z-score thresholds of the grey zone.
TERM_WEIGHTS = (1.2, 1.4, 3.3, 0.6, 1.0)
DISTRESS_Z = 1.81
SAFE_Z = 2.99
ZONES = ("Safe", "Grey", "Distress")

# Numerator and denominator of each term, in the same order as TERM_WEIGHTS.
ALTMAN_TERMS = {
    "working_capital_ratio": ("current_assets - current_liabilities", "total_assets"),
    "retained_earnings_ratio": ("equity", "total_assets"),
    "ebit_ratio": ("profit_before_tax", "total_assets"),
    "equity_to_debt_ratio": ("equity", "total_debt"),
    "sales_ratio": ("revenue", "total_assets"),
}
ALTMAN_LEVELS = (
    "revenue",
    "profit_before_tax",
    "current_assets",
    "total_assets",
    "current_liabilities",
    "total_debt",
    "equity",
)
_BATCH_TERMS = (
    ("coalesce(current_assets, 0) - coalesce(current_liabilities, 0)", "total_assets"),
    ("net_income", "total_assets"),
    ("profit_before_tax", "total_assets"),
    ("coalesce(total_assets, 0) - total_debt", "total_debt"),
    ("revenue", "total_assets"),
)


def with_altman_score(panel: DataFrame) -> DataFrame:
    """Add the five Altman terms, ``z_score``, ``health_score`` (1 to 100), ``risk_level`` and ``zone``."""
    terms = {
        name: f"try_divide({numerator}, {denominator})"
        for name, (numerator, denominator) in ALTMAN_TERMS.items()
    }
    z = col("z_score")
    score = _by_zone(
        z,
        least(lit(100.0), 70 + 10 * (z - SAFE_Z)),
        40 + 25 * (z - DISTRESS_Z),
        greatest(lit(1.0), 22 * z),
    )
    return panel.selectExpr(
        "*",
        *(f"round({term}, 4) AS {name}" for name, term in terms.items()),
        f"{_weighted_sum(*terms.values())} AS z_score",
    ).withColumns(
        {
            "z_score": F.round(z, 2),
            "health_score": F.round(score, 2),
            "risk_level": _by_zone(z, *RISK_LEVELS),
            "zone": _by_zone(z, *ZONES),
        }
    )


def with_batch_score(panel: DataFrame) -> DataFrame:
    """Add ``batch_score`` (0 to 100) and ``batch_risk``. Both are always non-null."""
    terms = (
        f"coalesce(try_divide({numerator}, {denominator}), 0)"
        for numerator, denominator in _BATCH_TERMS
    )
    z = col("batch_z")
    rounded_score = col("batch_score")
    # Piecewise linear interpolation: Z = 0, 1.81, 2.99 and 5 map to scores 0, 40, 70 and 100.
    score = _by_zone(
        z,
        70 + 30 * (z - SAFE_Z) / 2.01,
        40 + 30 * (z - DISTRESS_Z) / 1.18,
        40 * z / DISTRESS_Z,
    )
    risk = (
        when(rounded_score >= 70, "Low")
        .when(rounded_score >= 40, "Moderate")
        .otherwise("High")
    )
    return (
        panel.withColumn("batch_z", expr(_weighted_sum(*terms)))
        .withColumn(
            "batch_score", F.round(greatest(lit(0.0), least(lit(100.0), score)), 2)
        )
        .select(*panel.columns, "batch_score", risk.alias("batch_risk"))
    )


def published_scores(snapshots: DataFrame, *extra_columns: str) -> DataFrame:
    """Return batch scores and finite ratios for the latest display rows, with ``extra_columns`` after ``symbol``."""
    return with_batch_score(snapshots).select(
        "symbol",
        *extra_columns,
        "year",
        col("batch_score").alias("health_score"),
        col("batch_risk").alias("risk_level"),
        *(zero_if_null(finite_or_null(col(ratio))).alias(ratio) for ratio in RATIOS),
    )


def with_nested_metrics(scores: DataFrame) -> DataFrame:
    """Nest the ratio columns in a ``metrics`` struct to match the JSON schema of the published scores."""
    return scores.withColumn("metrics", struct(*RATIOS)).drop(*RATIOS)


def _weighted_sum(*terms: str) -> str:
    return " + ".join(
        f"{weight}D * {term}" for weight, term in zip(TERM_WEIGHTS, terms, strict=True)
    )


def _by_zone(
    z: Column, safe: Column | str, grey: Column | str, distress: Column | str
) -> Column:
    """Return the value for the Altman zone that ``z`` falls in, or null if ``z`` is null."""
    return (
        when(z > SAFE_Z, safe).when(z > DISTRESS_Z, grey).when(z.isNotNull(), distress)
    )
