"""Model artifacts and evaluation reports written by every training job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerloom.models.evaluation import classification_report, confusion_matrix
from ledgerloom.models.forest import Forest
from ledgerloom.session import run_concurrently
from ledgerloom.sources.sinks import Output


def store_model(
    forest: Forest,
    predictions: DataFrame,
    classes: Sequence[int] | Sequence[str],
    output: Output,
) -> DataFrame:
    """Save ``model``, ``predictions`` and ``feature_importance``, and evaluate on the test split.

    Writes the evaluation to ``confusion_matrix`` and ``classification_report``, and returns the saved
    predictions. ``predictions`` must contain the columns ``split``, ``label`` and ``prediction``.
    """

    def save_and_evaluate_predictions() -> DataFrame:
        saved_predictions = output.parquet("predictions", predictions)
        matrix = confusion_matrix(
            saved_predictions.where("split = 'test'"), "label", "prediction", classes
        )
        output.csv(
            "classification_report",
            classification_report(output.csv("confusion_matrix", matrix)),
        )
        return saved_predictions

    saved_predictions, *_ = run_concurrently(
        output.spark,
        save_and_evaluate_predictions,
        lambda: forest.save(output.path("model")),
        lambda: output.csv("feature_importance", forest.importances(output.spark)),
    )
    return saved_predictions
