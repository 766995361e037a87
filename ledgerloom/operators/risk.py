"""Rule-based risk ratings and comparisons across rating methods and periods."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, greatest, least, lit, when

from ledgerloom.figures import RISK_LEVELS, UNKNOWN
from ledgerloom.operators.clusters import cluster_name
from ledgerloom.operators.panel import BY_YEAR, latest_rows
from ledgerloom.operators.scores import with_altman_score, with_batch_score

# Component -> (High condition, Moderate condition), evaluated in that order.
RISK_RULES = {
    "debt": ("debt_ratio > 0.8", "debt_ratio > 0.6"),
    "liquidity": ("current_ratio < 1", "current_ratio < 1.5"),
    "profitability": ("roa < 0", "roa < 0.05"),
}
# Component -> explanations for Low, Moderate and High risk.
EXPLANATIONS = {
    "debt": (
        "Debt is at most 60% of assets.",
        "Debt is between 60% and 80% of assets, which leaves little room to borrow.",
        "Debt exceeds 80% of assets, so a small loss can wipe out the equity.",
    ),
    "liquidity": (
        "Current assets cover short-term debt at least one and a half times.",
        "Current assets cover short-term debt with a thin margin.",
        "Current assets do not cover short-term debt.",
    ),
    "profitability": (
        "Assets earn at least 5% a year.",
        "Assets earn less than 5% a year.",
        "The return on assets is negative.",
    ),
}
# Ratio -> (label if it increased since the first year, label otherwise).
TREND_LABELS = {
    "debt_ratio": ("increasing", "decreasing"),
    "current_ratio": ("increasing", "decreasing"),
    "roa": ("improving", "declining"),
}


def with_rule_risk(panel: DataFrame) -> DataFrame:
    """Add ``<component>_risk`` for each rule (null if its ratio is null) and ``overall_risk``.

    Overall risk depends on the number of High components: Low for none, Moderate for one, High for two or more.
    """
    components = {f"{name}_risk": _by_rule(name, *RISK_LEVELS) for name in RISK_RULES}
    high_count = _count_high(*components)
    overall = (
        when(high_count == 0, "Low").when(high_count == 1, "Moderate").otherwise("High")
    )
    return panel.withColumns(components).withColumn("overall_risk", overall)


def assess_risk(panel: DataFrame) -> DataFrame:
    """Return each company's latest rule-based risks, with explanations and ratio trends since its first year."""
    trends = (
        expr(
            f"if({ratio} > first_{ratio}, '{increase_label}', '{default_label}') AS {ratio}_trend"
        )
        for ratio, (increase_label, default_label) in TREND_LABELS.items()
    )
    return with_rule_risk(latest_rows(panel, with_first=list(TREND_LABELS))).select(
        "symbol",
        "year",
        "debt_ratio",
        "current_ratio",
        "roa",
        "roe",
        *(f"{name}_risk" for name in RISK_RULES),
        "overall_risk",
        *trends,
        *(
            _by_rule(name, *messages).alias(f"{name}_explanation")
            for name, messages in EXPLANATIONS.items()
        ),
    )


def risk_migration(panel: DataFrame) -> DataFrame:
    """Count company transitions between Altman risk levels in consecutive years."""
    transitions = (
        with_altman_score(panel)
        .selectExpr("symbol", "year", f"coalesce(risk_level, '{UNKNOWN}') AS to_level")
        .selectExpr(
            "year",
            "to_level",
            f"lag(to_level) OVER ({BY_YEAR}) AS from_level",
            f"lag(year) OVER ({BY_YEAR}) AS from_year",
        )
        .where("from_year = year - 1")
    )
    return (
        transitions.groupBy("year", "from_level", "to_level")
        .agg(count("*").alias("companies"))
        .withColumn(
            "share",
            col("companies")
            / F.sum("companies").over(Window.partitionBy("year", "from_level")),
        )
    )


def risk_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare each company's year, score and risk level across two publications and classify the ``change``."""
    columns = ("year", "health_score", "risk_level")
    old, new = (
        scores.selectExpr(
            "symbol", *(f"{column} AS {prefix}_{column}" for column in columns)
        )
        for prefix, scores in (("old", old), ("new", new))
    )
    return with_change(old.join(new, "symbol", "full"))


def with_change(df: DataFrame) -> DataFrame:
    """Add the ``change`` from ``old_risk_level`` to ``new_risk_level``. A null year means that side has no rating."""
    delta = f"array_position(array{RISK_LEVELS}, new_risk_level) - array_position(array{RISK_LEVELS}, old_risk_level)"
    change_sql = f"""
        CASE WHEN old_year IS NULL THEN 'added'
             WHEN new_year IS NULL THEN 'removed'
             WHEN {delta} > 0 THEN 'riskier'
             WHEN {delta} < 0 THEN 'safer'
             ELSE 'same' END"""
    return df.withColumn("change", expr(change_sql))


def cluster_risk(panel: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return the cluster-predicted risk level for every company in ``panel`` or ``assignments``."""
    prediction = coalesce(cluster_name(RISK_LEVELS), lit(UNKNOWN))
    symbols = panel.select("symbol").distinct()
    return symbols.join(assignments, "symbol", "full").select(
        "symbol", "cluster", prediction.alias("prediction")
    )


def compare_ratings(panel: DataFrame, assignments: DataFrame) -> DataFrame:
    """Compare each company's Altman, batch, rule-based and cluster ratings and flag whether they agree.

    The first three are derived from the same latest row, so the panel is computed only once.
    """
    rating_columns = ("serving_risk", "batch_risk", "rule_risk", "segment_risk")
    latest_ratings = with_rule_risk(
        with_batch_score(with_altman_score(latest_rows(panel)))
    )
    return (
        latest_ratings.join(assignments, "symbol", "left")
        .withColumn("segment_risk", cluster_name(RISK_LEVELS))
        .withColumnsRenamed(
            {
                "health_score": "serving_score",
                "risk_level": "serving_risk",
                "overall_risk": "rule_risk",
            }
        )
        .select(
            "symbol",
            "serving_score",
            "batch_score",
            *rating_columns,
            _count_high(*rating_columns).alias("high_votes"),
            (least(*rating_columns) == greatest(*rating_columns)).alias("unanimous"),
        )
    )


def _by_rule(component: str, low: str, moderate: str, high: str) -> Column:
    is_high, is_moderate = map(expr, RISK_RULES[component])
    return when(is_high, high).when(is_moderate, moderate).when(~is_moderate, low)


def _count_high(*rating_columns: str) -> Column:
    return expr(" + ".join(f"int({column} <=> 'High')" for column in rating_columns))
