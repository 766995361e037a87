"""Evaluation metrics for classifiers."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from ledgerloom.functions.reshape import stack

_METRICS = ("precision", "recall", "f1")


def confusion_matrix(
    df: DataFrame,
    label_col: str,
    prediction_col: str,
    classes: Sequence[int] | Sequence[str],
) -> DataFrame:
    """Count each (actual, predicted) pair of ``classes``, including zeros. Rows with other classes are ignored."""
    cells = [
        (
            actual,
            predicted,
            count_if((col(label_col) == actual) & (col(prediction_col) == predicted)),
        )
        for actual, predicted in product(classes, classes)
    ]
    return df.agg(stack(cells, "actual", "predicted", "count"))


def classification_report(matrix: DataFrame) -> DataFrame:
    """Compute precision, recall, F1 and support per observed class, macro and weighted averages, and accuracy.

    Undefined metrics are reported as 0. The confusion matrix is scanned once, so it does not need to be cached.
    """
    unpivot_expr = """
        stack(2, string(actual), count, 0L, if(actual = predicted, count, 0), string(predicted), 0L, count, 0L)
        AS (label, support, chosen, correct)"""
    class_metrics = (
        matrix.selectExpr(unpivot_expr)
        .groupBy("label")
        .agg(*(F.sum(name).alias(name) for name in ("support", "chosen", "correct")))
        .where("support + chosen > 0")
        .selectExpr(
            "*",
            "coalesce(try_divide(correct, chosen), 0) AS precision",
            "coalesce(try_divide(correct, support), 0) AS recall",
            "2 * correct / (support + chosen) AS f1",
        )
    )

    def build_average_expr(label: str, formula: str) -> str:
        metric_exprs = ", ".join(
            f"{formula.format(metric)} AS {metric}" for metric in _METRICS
        )
        return f"struct('{label}' AS label, {metric_exprs}, sum(support) AS support)"

    macro = build_average_expr("macro avg", "avg({})")
    weighted = build_average_expr("weighted avg", "sum({} * support) / sum(support)")
    return (
        class_metrics.selectExpr(
            f"collect_list(struct(label, {', '.join(_METRICS)}, support)) || array({macro}, {weighted}) AS lines",
            "sum(correct) / sum(support) AS accuracy",
        )
        .where("accuracy IS NOT NULL")
        .selectExpr("inline(lines)", "accuracy")
    )


def class_distribution(df: DataFrame, *group_cols: str) -> DataFrame:
    """Count rows per ``label``, optionally grouped by ``group_cols``."""
    return df.groupBy(*group_cols, "label").agg(count("*").alias("rows"))
