"""Jobs that build and incrementally refresh the panel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ledgerloom.operators.features import scaled_table, scaled_vectors
from ledgerloom.operators.lines import canonical_lines, rejected_lines, valid_lines
from ledgerloom.operators.merges import (
    CRAWL_KEY,
    crawl_digests,
    panel_changes,
    revised_figures,
)
from ledgerloom.operators.panel import (
    build_panel,
    complete_panel,
    count_companies,
    reported_levels,
)
from ledgerloom.operators.skew import join_lookup
from ledgerloom.plans.statements import PANEL_SOURCES
from ledgerloom.session import run_concurrently
from ledgerloom.sources.sinks import Output
from ledgerloom.sources.storage import materialize, write_metadata_file
from ledgerloom.sources.tables import files_digest, read_for_parsing

NEW_BATCH_FROM = "2025-07-01"


def build_statement_panel(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the company-by-year panel used by all reports from scraped statement lines.

    Writes and returns ``panel``. Also writes the ``scaled`` table, ``rejected_lines`` with rejection reasons,
    and a ``summary`` of how many companies were found and processed. When ``output_dir`` equals
    ``input_dir``, reports reuse this panel until the statement lines change.
    """
    output = Output(spark, output_dir)
    source_digest = files_digest(spark, input_dir, "statement_lines")
    lines = read_for_parsing(spark, input_dir, "statement_lines")
    panel, rejected = run_concurrently(
        spark,
        lambda: output.by_company_year("panel", build_panel(lines)),
        lambda: output.parquet("rejected_lines", rejected_lines(lines)),
    )
    run_concurrently(
        spark,
        lambda: output.parquet("scaled", scaled_table(scaled_vectors(panel))),
        lambda: output.json("summary", count_companies(panel, rejected)),
    )
    write_metadata_file(spark, output.path(PANEL_SOURCES), source_digest)
    return panel


def refresh_panel(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: str = NEW_BATCH_FROM
) -> DataFrame:
    """Incrementally merge unprocessed lines into the stored panel and return the changed rows.

    The first run builds ``panel`` from lines crawled before ``cutoff``. Two state tables are stored with it:
    ``winning_lines`` avoids reparsing history, and ``merged_crawls`` identifies new lines, including late-arriving
    ones. All years of a company with new lines are recomputed, because growth rates and newly reported levels affect
    other years; other companies are unchanged. Crawls are marked as merged last and every commit is idempotent,
    so retrying an interrupted run produces the same tables.
    """
    output = Output(spark, output_dir)
    lines = read_for_parsing(spark, input_dir, "statement_lines")
    before_cutoff = col("crawled_date") < lit(cutoff).cast("date")
    crawls = materialize(crawl_digests(lines), "crawls")
    merged = output.keyed_table("merged_crawls", *CRAWL_KEY).create_if_absent(
        lambda: crawls.where(before_cutoff)
    )
    canonical_table = output.keyed_table("winning_lines", "symbol")
    panel = output.keyed_table("panel", "symbol", "year")

    def load_increment() -> tuple[DataFrame, DataFrame]:
        new_crawls = materialize(
            crawls.join(merged.read(), crawls.columns, "anti"), "new-crawls"
        )
        new_lines = join_lookup(lines, new_crawls.select(*CRAWL_KEY), CRAWL_KEY, "semi")
        return new_crawls, materialize(valid_lines(new_lines), "new-lines")

    _, (new_crawls, new_lines) = run_concurrently(
        spark,
        lambda: canonical_table.create_if_absent(
            lambda: canonical_lines(lines.where(before_cutoff))
        ),
        load_increment,
    )
    _, revised = run_concurrently(
        spark,
        lambda: panel.create_if_absent(
            lambda: complete_panel(reported_levels(canonical_table.read()))
        ),
        lambda: materialize(
            revised_figures(canonical_table.read(), new_lines), "revised-lines"
        ),
    )
    _, changes = run_concurrently(
        spark,
        lambda: canonical_table.upsert(revised),
        lambda: output.parquet(
            "changes",
            panel_changes(panel.read(), complete_panel(reported_levels(revised))),
        ),
    )
    panel.upsert(changes.drop("action"))
    merged.upsert(new_crawls)
    return changes
