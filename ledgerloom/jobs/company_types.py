"""Training and inference jobs for classifying companies as Healthy, Normal or Risky."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.figures import COMPANY_TYPES
from ledgerloom.jobs.model_reports import store_model
from ledgerloom.jobs.segmentation import ASSIGNMENT_COLUMNS, SEGMENTS
from ledgerloom.jobs.stages import StageRunner
from ledgerloom.models.classifiers import (
    classify_companies,
    fit_company_model,
    split_companies,
)
from ledgerloom.models.evaluation import class_distribution
from ledgerloom.models.forest import Forest
from ledgerloom.models.kmeans import assign_clusters, fit_segmentations
from ledgerloom.operators.clusters import with_company_type
from ledgerloom.operators.features import (
    company_features,
    early_features,
    scaled_table,
    scaled_vectors,
)
from ledgerloom.operators.panel import build_panel
from ledgerloom.plans.segments import companies_with_type
from ledgerloom.session import run_concurrently, create_small_dataframe
from ledgerloom.sources.sinks import Output
from ledgerloom.sources.storage import materialize
from ledgerloom.sources.tables import read_for_parsing

MODEL_FOLDER = "company_type"


def train_company_classifier(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the company classifier on the stored cluster labels.

    Saves the model under ``company_type``, along with its predictions, reports and ``class_distribution``.
    Returns the prediction for every labelled company.
    """
    return _train_and_save_classifier(
        companies_with_type(spark, input_dir), Output(spark, output_dir)
    )


def segment_then_classify(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster companies into three segments from their statement lines, then train a classifier on the segments.

    Writes ``panel``, ``scaled``, ``assignments`` and ``company_type``, and returns each company's segment
    and prediction. The result is empty if there are too few companies for three segments. An interrupted run resumes
    from the first incomplete stage.
    """
    output = Output(spark, output_dir)
    runner = StageRunner(output, input_dir, ["statement_lines"])
    lines = read_for_parsing(spark, input_dir, "statement_lines")
    panel = runner.table(
        "panel", lambda: output.by_company_year("panel", build_panel(lines))
    )
    vectors = scaled_vectors(panel)
    runner.run("scaled", lambda: output.parquet("scaled", scaled_table(vectors)))

    def write_assignments() -> None:
        features = company_features(panel)
        clustered_df = assign_clusters(
            features, fit_segmentations(features, [SEGMENTS])
        )
        output.parquet("assignments", clustered_df.select(ASSIGNMENT_COLUMNS))

    assignments = runner.table("assignments", write_assignments)
    if assignments.isEmpty():
        return create_small_dataframe(
            spark,
            "symbol string, cluster int, label string, split string, prediction string",
            [],
        )
    runner.run(
        MODEL_FOLDER,
        lambda: _train_and_save_classifier(
            with_company_type(early_features(vectors), assignments), output
        ),
    )
    predictions = output.folder(MODEL_FOLDER).read("predictions")
    return assignments.join(predictions, "symbol").select(
        "symbol", "cluster", "label", "split", "prediction"
    )


def predict_company_types(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    model: str | None = None,
) -> DataFrame:
    """Classify all companies, including unlabelled ones, with the classifier saved at ``model``.

    If ``model`` is omitted, a classifier is first trained on the stored labels and saved. Writes and returns
    ``company_types``, which includes the probability of each type.
    """
    output = Output(spark, output_dir)
    companies = companies_with_type(spark, input_dir)
    if model is None:
        companies = materialize(companies, "features")
        model = output.path(MODEL_FOLDER, "model")
        fit_company_model(companies).save(model)
    predictions = classify_companies(Forest.load(spark, model), companies).selectExpr(
        "symbol",
        "label AS stored_label",
        "prediction",
        *(f"p_{name.lower()}" for name in COMPANY_TYPES),
    )
    return output.parquet("company_types", predictions)


def _train_and_save_classifier(companies: DataFrame, output: Output) -> DataFrame:
    model_output = output.folder(MODEL_FOLDER)
    companies = materialize(companies, "features")
    labelled_df = split_companies(companies)
    forest, _ = run_concurrently(
        output.spark,
        lambda: fit_company_model(companies),
        lambda: model_output.csv("class_distribution", class_distribution(labelled_df)),
    )
    predictions = classify_companies(forest, labelled_df).select(
        "symbol", "split", "label", "prediction"
    )
    return store_model(forest, predictions, COMPANY_TYPES, model_output)
