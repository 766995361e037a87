"""Jobs that publish dashboard data: display tables, documents, scores and risk buckets."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.companies import join_names, latest_names
from ledgerloom.operators.display import display_panel, trend_arrays
from ledgerloom.operators.panel import (
    build_panel,
    latest_rows,
    pivot_cells_to_panel,
    with_year_count,
)
from ledgerloom.operators.rankings import risk_buckets
from ledgerloom.operators.scores import published_scores, with_nested_metrics
from ledgerloom.session import run_concurrently
from ledgerloom.sources import archive
from ledgerloom.sources.score_json import read_score_json
from ledgerloom.sources.sinks import Output
from ledgerloom.sources.storage import join_path, exists
from ledgerloom.sources.tables import read_for_parsing, read_table


def publish_display(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish display data for all companies and return their batch health scores.

    Writes ``display_panel``, ``snapshots`` and ``trends``; the scores as ``scores``, ``scores_csv`` and
    ``scores_json``; and ``risk_buckets`` with one partition for each of the three buckets.
    """
    names = latest_names(read_table(spark, input_dir, "companies"))

    def compute_scores(display_df: DataFrame) -> DataFrame:
        return published_scores(join_names(latest_rows(display_df), names), "name")

    panel = build_panel(read_for_parsing(spark, input_dir, "statement_lines"))
    return _publish(panel, compute_scores, Output(spark, output_dir))


def load_published_scores(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load published scores from JSON without recomputing them.

    ``input_dir`` is either a publishing job's output directory or the JSON file or directory itself. A missing or
    malformed file produces no rows and is reported in ``unreadable_score_files``.
    """
    scores_path = join_path(input_dir, "scores_json")
    scores, unreadable_files = read_score_json(
        spark, scores_path if exists(spark, scores_path) else input_dir
    )
    Output(spark, output_dir).csv("unreadable_score_files", unreadable_files)
    return scores


def rescore_archive(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish display data and scores for the companies in an archive of metric-by-year matrices.

    Unreadable matrices are skipped and reported in ``unreadable_files``.
    """
    output = Output(spark, output_dir)
    files = archive.read_archive(spark, input_dir, archive.FileKind.MATRIX)

    def compute_scores(display_df: DataFrame) -> DataFrame:
        return published_scores(latest_rows(with_year_count(display_df)), "years")

    scores, _ = run_concurrently(
        spark,
        lambda: _publish(
            pivot_cells_to_panel(archive.matrix_cells(files)).fillna(0.0),
            compute_scores,
            output,
        ),
        lambda: output.csv("unreadable_files", archive.unreadable_matrix_files(files)),
    )
    return scores


def _publish(
    panel: DataFrame, compute_scores: Callable[[DataFrame], DataFrame], output: Output
) -> DataFrame:
    display_df = output.by_company_year("display_panel", display_panel(panel))
    scores, *_ = run_concurrently(
        output.spark,
        lambda: output.parquet("scores", compute_scores(display_df)),
        lambda: output.json("snapshots", latest_rows(display_df)),
        lambda: output.json("trends", trend_arrays(display_df)),
    )
    run_concurrently(
        output.spark,
        lambda: output.csv("scores_csv", scores),
        lambda: output.json("scores_json", with_nested_metrics(scores)),
        lambda: output.json("risk_buckets", risk_buckets(scores), "bucket"),
    )
    return scores
