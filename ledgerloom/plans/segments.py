"""Reports on company features and stored cluster assignments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgerloom.models.projection import Projection
from ledgerloom.models.silhouette import silhouettes
from ledgerloom.operators import clusters, features
from ledgerloom.plans.statements import statement_panel
from ledgerloom.sources.archive import read_assignments
from ledgerloom.sources.storage import materialize
from ledgerloom.sources.tables import read_table


def scaled_panel(spark: SparkSession, input_dir: str) -> DataFrame:
    """Standardize each company-year row-wise, scaling level metrics and ratios separately."""
    return features.scaled_table(
        features.scaled_vectors(statement_panel(spark, input_dir))
    )


def company_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return ten features per company, imputing missing values with means."""
    return features.company_features(statement_panel(spark, input_dir))


def median_filled_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the same features as :func:`company_features`, imputing missing values with exact medians."""
    return features.fill_with_medians(
        features.raw_features(statement_panel(spark, input_dir))
    )


def missing_feature_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the companies missing each model feature and flag which features are usable."""
    return features.audit_missing(
        features.mean_features(statement_panel(spark, input_dir))
    )


def stored_assignments(
    spark: SparkSession, input_dir: str, *, assignments_csv: str | None = None
) -> DataFrame:
    """Load each symbol's cluster assignment from the ``cluster_labels`` table or a CSV file."""
    if assignments_csv:
        return clusters.first_assignments(read_assignments(spark, assignments_csv))
    return clusters.first_assignments(read_table(spark, input_dir, "cluster_labels"))


def companies_with_type(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each company's classifier features, with its stored type as ``label`` where available."""
    early_features = features.early_features(
        features.scaled_vectors(statement_panel(spark, input_dir))
    )
    return clusters.with_company_type(
        early_features, stored_assignments(spark, input_dir)
    )


def classifier_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return classifier features for companies labelled Healthy, Normal or Risky."""
    return companies_with_type(spark, input_dir).where("label IS NOT NULL")


def stored_cluster_members(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return features for companies with a stored cluster assignment."""
    return clusters.cluster_members(
        company_features(spark, input_dir), stored_assignments(spark, input_dir)
    )


def distinguishing_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the five features that best distinguish each stored cluster from all other clusters."""
    statistics = clusters.cluster_statistics(stored_cluster_members(spark, input_dir))
    return clusters.distinguishing_features(materialize(statistics, "clusters")).drop(
        "companies"
    )


def cluster_silhouette(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure the separation of the stored clusters by mean silhouette score, using Euclidean distance."""
    members = materialize(
        stored_cluster_members(spark, input_dir).withColumn("k", lit(0)), "members"
    )
    return silhouettes(members).drop("k")


def market_map(spark: SparkSession, input_dir: str) -> DataFrame:
    """Project all companies and the centroids of the stored clusters onto two principal components."""
    features_df = company_features(spark, input_dir)
    members = clusters.cluster_members(
        features_df, stored_assignments(spark, input_dir)
    )
    return Projection.fit(features_df).market_map(
        features_df, clusters.cluster_statistics(members)
    )
