"""Company features for segmentation and classification.

Metrics are standardized row-wise, *within* each company-year, rather than across companies. The
features therefore capture the structure of a company's financial statement regardless of its size.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from ledgerloom.figures import COMPANY_FEATURES, LEVEL_METRICS, PANEL_METRICS, RATIOS
from ledgerloom.functions.reshape import melt
from ledgerloom.operators.quantiles import exact_quantiles
from ledgerloom.sources.storage import materialize

# Each company-year produces one vector per block, with the metrics outside that block set to 0.
BLOCKS = {"level": LEVEL_METRICS, "ratio": RATIOS}
EARLY_VECTORS = 4


def scaled_vectors(panel: DataFrame) -> DataFrame:
    """Return two rows per panel row, one per ``block``, each z-scored across its non-null metrics.

    Constant vectors scale to zeros. The computation is row-wise and requires no shuffle.
    """

    def block_vector_sql(block: str) -> str:
        """Build the SQL for a block's name and vector. ``x - x`` zeroes the other metrics while preserving nulls."""
        entries = (
            metric if metric in BLOCKS[block] else f"{metric} - {metric}"
            for metric in PANEL_METRICS
        )
        return f"'{block}', array({', '.join(entries)})"

    z_score = "if(constant, entries[{0}] - entries[{0}], try_divide(entries[{0}] - mean, deviation)) AS {1}"
    return (
        panel.selectExpr(
            "symbol",
            "year",
            f"stack(2, {', '.join(map(block_vector_sql, BLOCKS))}) AS (block, entries)",
        )
        .selectExpr("*", "array_compact(entries) AS present")
        .selectExpr(
            "*", "reduce(present, 0D, (total, x) -> total + x) / size(present) AS mean"
        )
        .selectExpr(
            "*",
            "sqrt(reduce(present, 0D, (total, x) -> total + (x - mean) * (x - mean)) / size(present)) AS deviation",
            "array_min(present) = array_max(present) AS constant",
        )
        .selectExpr(
            "symbol",
            "year",
            "block",
            *(z_score.format(*entry) for entry in enumerate(PANEL_METRICS)),
        )
    )


def scaled_table(vectors: DataFrame) -> DataFrame:
    """Unpivot scaled vectors to long format, with one ``z`` per company, year, block and non-null feature."""
    return vectors.select(
        "symbol", "year", "block", melt(PANEL_METRICS, "feature", "z")
    ).where("z IS NOT NULL")


def vectors_from_scaled_table(scaled: DataFrame) -> DataFrame:
    """Pivot stored or archived scaled metrics back to wide format. Inverse of :func:`scaled_table`."""
    columns = (
        expr(f"max(if(feature = '{metric}', z, NULL)) AS {metric}")
        for metric in PANEL_METRICS
    )
    return scaled.groupBy("symbol", "year", "block").agg(*columns)


def mean_features(vectors: DataFrame) -> DataFrame:
    """Average each model feature per company. Features with no values remain null."""
    return vectors.groupBy("symbol").agg(
        *(expr(f"avg({name}) AS {name}") for name in COMPANY_FEATURES)
    )


def early_features(vectors: DataFrame) -> DataFrame:
    """Compute classifier features by averaging each company's first four vectors, level blocks first."""
    row_number = F.row_number().over(
        Window.partitionBy("symbol").orderBy("block", "year")
    )
    return mean_features(
        vectors.withColumn("_position", row_number).where(
            col("_position") <= EARLY_VECTORS
        )
    )


def raw_features(panel: DataFrame) -> DataFrame:
    """Return each company's mean scaled features, including nulls. Materialized because imputation rereads them."""
    return materialize(mean_features(scaled_vectors(panel)), "features")


def fill_with_means(features: DataFrame) -> DataFrame:
    """Impute missing features with the mean across companies (0 if there is none) and count them in ``filled``."""
    means = features.selectExpr(
        *(f"avg({name}) AS {name}" for name in COMPANY_FEATURES)
    ).first()
    return _fill_missing(features, means.asDict())


def fill_with_medians(features: DataFrame) -> DataFrame:
    """Like :func:`fill_with_means`, but uses exact medians, which are more robust to outliers."""
    values = features.select("symbol", melt(COMPANY_FEATURES, "feature", "value"))
    medians = exact_quantiles(values, ["feature"], {"median": 0.5})
    return _fill_missing(
        features, {row.feature: row.median for row in medians.collect()}
    )


def company_features(panel: DataFrame) -> DataFrame:
    """Build the segmentation input: ten features per company, with missing values imputed."""
    return fill_with_means(raw_features(panel))


def audit_missing(features: DataFrame) -> DataFrame:
    """Report each model feature's null count, null rate and whether any company has a value."""
    null_counts = (f"count_if({name} IS NULL) AS {name}" for name in COMPANY_FEATURES)
    return (
        features.selectExpr("count(*) AS companies", *null_counts)
        .select("companies", melt(COMPANY_FEATURES, "feature", "missing"))
        .selectExpr(
            "feature",
            "companies",
            "missing",
            "try_divide(missing, companies) AS missing_share",
            "missing < companies AS available",
        )
    )


def _fill_missing(
    features: DataFrame, defaults: Mapping[str, float | None]
) -> DataFrame:
    n_nulls = expr(" + ".join(f"int({name} IS NULL)" for name in COMPANY_FEATURES))
    return features.withColumn("filled", n_nulls).fillna(
        {name: defaults.get(name) or 0.0 for name in COMPANY_FEATURES}
    )
