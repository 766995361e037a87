"""Reports that score, rank and rate companies."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.figures import RISK_LEVELS
from ledgerloom.models.evaluation import classification_report, confusion_matrix
from ledgerloom.operators import rankings, risk
from ledgerloom.operators.companies import with_name
from ledgerloom.operators.panel import latest_rows
from ledgerloom.operators.scores import (
    ALTMAN_TERMS,
    published_scores,
    with_altman_score,
)
from ledgerloom.plans.dashboard import latest_snapshot
from ledgerloom.plans.segments import stored_assignments
from ledgerloom.plans.statements import statement_panel
from ledgerloom.sources.storage import materialize
from ledgerloom.sources.tables import read_table


def altman_health_score(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each company's latest Altman Z-score, its five terms, health score (1 to 100) and risk zone."""
    scores = with_altman_score(latest_rows(statement_panel(spark, input_dir)))
    return scores.select(
        "symbol", "year", *ALTMAN_TERMS, "z_score", "health_score", "risk_level", "zone"
    )


def leaderboard(
    spark: SparkSession, input_dir: str, *, size: int = rankings.LEADERBOARD_SIZE
) -> DataFrame:
    """Return the top companies by health score."""
    return rankings.leaderboard(
        statement_panel(spark, input_dir),
        read_table(spark, input_dir, "companies"),
        size,
    )


def risk_buckets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group companies into Low, Moderate and High Risk buckets by batch score."""
    snapshots = with_name(
        latest_snapshot(spark, input_dir), read_table(spark, input_dir, "companies")
    )
    scores = published_scores(snapshots, "name").select(
        "symbol", "name", "health_score", "risk_level"
    )
    return rankings.risk_buckets(materialize(scores, "scores"))


def risk_assessment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each company's debt, liquidity, profitability and overall risk, with the trend of each ratio."""
    return risk.assess_risk(statement_panel(spark, input_dir))


def risk_migration(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count year-over-year transitions between Altman risk levels."""
    return risk.risk_migration(statement_panel(spark, input_dir))


def cluster_risk(
    spark: SparkSession, input_dir: str, *, assignments_csv: str | None = None
) -> DataFrame:
    """Predict each company's risk level from its stored cluster assignment, optionally read from a CSV file."""
    assignments = stored_assignments(spark, input_dir, assignments_csv=assignments_csv)
    return risk.cluster_risk(statement_panel(spark, input_dir), assignments)


def risk_method_comparison(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each company's four risk ratings to show where they disagree."""
    return risk.compare_ratings(
        statement_panel(spark, input_dir), stored_assignments(spark, input_dir)
    )


def risk_confusion_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count companies by Altman risk level and cluster-predicted risk level."""
    return _altman_cluster_confusion_matrix(spark, input_dir).withColumnRenamed(
        "count", "companies"
    )


def risk_classification_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and accuracy of the cluster-predicted risk against the Altman risk level."""
    return classification_report(_altman_cluster_confusion_matrix(spark, input_dir))


def _altman_cluster_confusion_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    return confusion_matrix(
        risk_method_comparison(spark, input_dir),
        "serving_risk",
        "segment_risk",
        RISK_LEVELS,
    )
