"""Labels, statistics and reports for stored or newly computed cluster assignments."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    format_string,
    get,
    lit,
    min_by,
    row_number,
    sort_array,
    struct,
)

from ledgerloom.figures import COMPANY_FEATURES, COMPANY_TYPES
from ledgerloom.functions.reshape import melt

DISTINGUISHING_FEATURES = 5


def first_assignments(cluster_labels: DataFrame) -> DataFrame:
    """Return the ``cluster`` from each symbol's first stored label, even if it is null."""
    return cluster_labels.groupBy("symbol").agg(
        min_by("cluster", "line_no").alias("cluster")
    )


def cluster_name(names: Sequence[str]) -> Column:
    """Return the name at index ``cluster``, or null if the index is out of range."""
    return get(lit(list(names)), col("cluster"))


def with_company_type(features: DataFrame, assignments: DataFrame) -> DataFrame:
    """Add a ``label`` to the features: Healthy, Normal, Risky, or null if the cluster is missing or unmapped."""
    return features.join(assignments, "symbol", "left").select(
        "symbol", cluster_name(COMPANY_TYPES).alias("label"), *COMPANY_FEATURES
    )


def cluster_members(features: DataFrame, assignments: DataFrame) -> DataFrame:
    """Join features to cluster assignments, dropping unassigned companies."""
    return features.join(
        assignments.select("symbol", "cluster").where("cluster IS NOT NULL"), "symbol"
    )


def cluster_statistics(members: DataFrame) -> DataFrame:
    """Compute the size and feature means of each cluster."""
    means = (expr(f"avg({name}) AS {name}") for name in COMPANY_FEATURES)
    return members.groupBy("cluster").agg(count("*").alias("companies"), *means)


def distinguishing_features(
    cluster_stats: DataFrame, top_n: int = DISTINGUISHING_FEATURES
) -> DataFrame:
    """Return each cluster's ``top_n`` features whose mean differs most from that of all other clusters' members.

    The mean of the other clusters is derived from totals to avoid rescanning the companies.
    ``cluster_stats`` is read twice, so it should be materialized.
    """
    means = cluster_stats.select(
        "cluster", "companies", melt(COMPANY_FEATURES, "feature", "cluster_mean")
    )
    feature_totals = means.groupBy("feature").agg(
        expr("sum(companies * cluster_mean) AS total"),
        expr("sum(companies) AS everyone"),
    )
    rank_window = Window.partitionBy("cluster").orderBy(
        expr("abs(cluster_mean - others_mean)").desc(), "feature"
    )
    return (
        means.join(broadcast(feature_totals), "feature")
        .withColumn(
            "others_mean",
            expr("try_divide(total - companies * cluster_mean, everyone - companies)"),
        )
        .withColumn("rank", row_number().over(rank_window))
        .where(col("rank") <= top_n)
        .select(
            "cluster", "companies", "rank", "feature", "cluster_mean", "others_mean"
        )
    )


def cluster_reports(cluster_stats: DataFrame) -> DataFrame:
    """Build a text ``report`` for each cluster, listing its size and most distinguishing features."""
    line = format_string("  - %s: %.4f", "feature", "cluster_mean").alias("line")
    report = concat_ws(
        "\n",
        format_string("Cluster %d (%d companies)", "cluster", "companies"),
        lit("Most distinguishing features:"),
        sort_array(collect_list(struct("rank", line)))["line"],
    )
    return (
        distinguishing_features(cluster_stats)
        .groupBy("cluster", "companies")
        .agg(report.alias("report"))
        .drop("companies")
    )
