"""Jobs that cluster companies into financial segments and summarize the clusters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from ledgerloom.figures import COMPANY_FEATURES, COMPANY_TYPES
from ledgerloom.models.kmeans import assign_clusters, fit_segmentations
from ledgerloom.models.projection import Projection
from ledgerloom.models.silhouette import silhouettes
from ledgerloom.operators import clusters, features
from ledgerloom.operators.scaling import Standardizer, column_statistics
from ledgerloom.plans.segments import stored_cluster_members
from ledgerloom.plans.statements import statement_panel
from ledgerloom.session import run_concurrently, create_small_dataframe
from ledgerloom.sources.sinks import Output
from ledgerloom.sources.storage import materialize

SEGMENTS = len(COMPANY_TYPES)
MAX_SEGMENTS = 10
ASSIGNMENT_COLUMNS = ["symbol", "cluster", "distance"]


def segment_companies(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    k: int = SEGMENTS
) -> DataFrame:
    """Cluster all companies into ``k`` segments using k-means.

    Writes and returns ``assignments``, which is empty if there are fewer than ``k`` distinct feature
    vectors. Also writes ``missing_features``, an audit of imputed values; ``cluster_statistics``; the text
    ``cluster_report``; and the ``projection`` of companies and centroids onto two components.
    """
    output = Output(spark, output_dir)
    raw_features = features.raw_features(statement_panel(spark, input_dir))
    features_df = features.fill_with_means(raw_features)
    models, projection, _ = run_concurrently(
        spark,
        lambda: fit_segmentations(features_df, [k]),
        lambda: Projection.fit(features_df),
        lambda: output.csv("missing_features", features.audit_missing(raw_features)),
    )
    members = materialize(assign_clusters(features_df, models), "members")
    assignments, statistics = run_concurrently(
        spark,
        lambda: output.parquet("assignments", members.select(ASSIGNMENT_COLUMNS)),
        lambda: output.csv("cluster_statistics", clusters.cluster_statistics(members)),
    )
    run_concurrently(
        spark,
        lambda: _write_report(statistics, output),
        lambda: output.parquet(
            "projection", projection.market_map(features_df, statistics)
        ),
    )
    return assignments


def choose_cluster_count(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    max_k: int = MAX_SEGMENTS
) -> DataFrame:
    """Compute inertia and silhouette for 2 to ``max_k`` clusters, and select the ``k`` with the highest silhouette.

    Returns one row per ``k`` and writes ``assignments`` for the best ``k``.
    """
    features_df = features.company_features(statement_panel(spark, input_dir))
    models = fit_segmentations(
        features_df, range(2, min(max_k, features_df.count() - 1) + 1)
    )
    members = materialize(assign_clusters(features_df, models), "members")
    scores = {row.k: row.overall_silhouette for row in silhouettes(members).collect()}
    best_k = max(models, key=lambda k: (scores[k], -k), default=None)
    Output(spark, output_dir).parquet(
        "assignments", members.where(col("k") == best_k).select(ASSIGNMENT_COLUMNS)
    )
    sweep_results = [
        (k, model.inertia, scores[k], k == best_k) for k, model in models.items()
    ]
    return create_small_dataframe(
        spark, "k int, inertia double, silhouette double, chosen boolean", sweep_results
    )


def describe_clusters(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return ``cluster_statistics``: the size and feature means of each stored cluster."""
    statistics = clusters.cluster_statistics(stored_cluster_members(spark, input_dir))
    return Output(spark, output_dir).csv("cluster_statistics", statistics)


def report_clusters(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the text ``cluster_report`` for the stored clusters and return each cluster's section."""
    output = Output(spark, output_dir)
    return _write_report(describe_clusters(spark, input_dir, output.location), output)


def standardize_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Average each company's unscaled features, then standardize them across companies.

    Writes ``feature_statistics`` and scales with the saved values, which can be reused on new data.
    """
    means = materialize(
        features.mean_features(statement_panel(spark, input_dir)), "features"
    )
    statistics = Output(spark, output_dir).parquet(
        "feature_statistics", column_statistics(means, COMPANY_FEATURES)
    )
    return Standardizer.from_statistics(statistics).apply(means)


def _write_report(statistics: DataFrame, output: Output) -> DataFrame:
    reports = materialize(clusters.cluster_reports(statistics), "reports")
    output.text(
        "cluster_report",
        reports.withColumn("block", concat(lit("\n"), "report")),
        "block",
        "cluster",
    )
    return reports
