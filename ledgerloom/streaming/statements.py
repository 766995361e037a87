"""Streaming jobs for statement lines. Neither arrival order nor batch boundaries affect the results."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.companies import join_names, latest_names
from ledgerloom.operators.lines import (
    FIGURE_KEY,
    rejected_lines,
    valid_lines,
    winning_lines,
)
from ledgerloom.operators.panel import latest_levels
from ledgerloom.operators.scores import ALTMAN_LEVELS, with_altman_score
from ledgerloom.sources.sinks import Output
from ledgerloom.sources.storage import materialize
from ledgerloom.sources.tables import read_table
from ledgerloom.streaming.runtime import (
    BATCH_BYTES,
    build_append_writer,
    read_table_stream,
    run_until_caught_up,
    build_update_writer,
)


def track_canonical_lines(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Upsert the canonical figure for each company, level and year into ``canonical_lines``.

    Invalid lines are quarantined in ``rejected_lines``.
    """
    output = Output(spark, output_dir)
    table = output.keyed_table("canonical_lines", *FIGURE_KEY)
    lines = read_table_stream(input_dir, "statement_lines", output, batch_bytes)
    run_until_caught_up(
        spark,
        build_update_writer(
            winning_lines(valid_lines(lines)), output, "canonical_lines", table.upsert
        ),
        build_append_writer(rejected_lines(lines), output, "rejected_lines"),
    )
    return table.read()


def track_health_scores(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Upsert each company's latest Altman score into ``health_scores``.

    Each micro-batch rescores only the companies it contains, using streaming state instead of rereading history.
    """
    output = Output(spark, output_dir)
    table = output.keyed_table("health_scores", "symbol")
    names = materialize(
        latest_names(read_table(spark, input_dir, "companies")), "names"
    )

    def upsert_scores(levels: DataFrame) -> None:
        scores = join_names(with_altman_score(levels), names)
        table.upsert(
            scores.select(
                "symbol", "name", "year", "z_score", "health_score", "risk_level"
            )
        )

    lines = valid_lines(
        read_table_stream(input_dir, "statement_lines", output, batch_bytes)
    )
    run_until_caught_up(
        spark,
        build_update_writer(
            latest_levels(lines, ALTMAN_LEVELS), output, "health_scores", upsert_scores
        ),
    )
    return table.read()
