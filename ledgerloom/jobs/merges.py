"""Jobs that merge a new crawl into stored tables.

Each job copies its input table under ``output_dir`` and merges into that copy. A merge is a single atomic commit and
is idempotent. Data from earlier crawls is retained even after their pages are removed from the input. New rows in
the input table are also merged.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.models.sentiment import (
    Lexicon,
    fit_sentiment,
    held_out_error,
    with_sentiment,
)
from ledgerloom.operators import listing, merges, pages
from ledgerloom.session import run_concurrently
from ledgerloom.sources.sinks import Output
from ledgerloom.sources.storage import materialize
from ledgerloom.sources.tables import read_for_parsing, read_table
from ledgerloom.stores.merged_tables import (
    MergedTable,
    stored_companies,
    stored_lines,
    stored_news,
    stored_profiles,
)


def merge_company_master(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the latest listing entries into ``companies``. Returns every symbol with its merge action."""
    table = stored_companies(Output(spark, output_dir)).start_from(input_dir)
    return _merge_by_symbol(
        table,
        listing.parse_responses(
            read_for_parsing(spark, input_dir, "listing_responses")
        ),
    )


def merge_profiles(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the latest extracted profiles into ``company_profiles``. Returns every symbol with its merge action."""
    table = stored_profiles(Output(spark, output_dir)).start_from(input_dir)
    return _merge_by_symbol(table, _read_and_parse_news(spark, input_dir))


def refresh_statement_lines(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace all of a company's ``stored_lines`` when a newer page contains lines. Returns the full table.

    A failed or stale page never deletes lines. ``origin`` distinguishes page-extracted lines from pre-existing ones.
    """
    table = stored_lines(Output(spark, output_dir)).start_from(input_dir)
    table.merge(
        pages.parse_statement_pages(read_for_parsing(spark, input_dir, "raw_pages"))
    )
    return table.read()


def merge_news(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert extracted articles missing from ``news_articles``, without scoring them. Returns the inserted rows."""
    table = stored_news(Output(spark, output_dir)).start_from(input_dir)
    previous_version = table.commits.version()
    inserted = table.merge(_read_and_parse_news(spark, input_dir)).where(
        "action = 'inserted'"
    )
    new_articles = table.commits.changes_since(previous_version).join(
        inserted, ["symbol", "address"], "semi"
    )
    return new_articles.select("symbol", "url", *merges.ARTICLE_FIELDS)


def score_new_articles(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the sentiment of extracted articles not yet stored, using a lexicon trained on the stored articles.

    Writes and returns ``scored_articles``. Also writes the term ``lexicon`` that explains the scores, and
    ``lexicon_error``, which compares the lexicon model with a mean baseline on held-out articles.
    """
    output = Output(spark, output_dir)
    existing = read_table(spark, input_dir, "news_articles")

    def train_lexicon() -> Lexicon:
        model = fit_sentiment(existing)
        return Lexicon(model.mean, output.parquet("lexicon", model.effects))

    lexicon, new_articles, _ = run_concurrently(
        spark,
        train_lexicon,
        lambda: materialize(
            merges.new_articles(existing, _read_and_parse_news(spark, input_dir)),
            "new-articles",
        ),
        lambda: output.json("lexicon_error", held_out_error(existing)),
    )
    return output.parquet("scored_articles", with_sentiment(new_articles, lexicon))


def _read_and_parse_news(spark: SparkSession, input_dir: str) -> DataFrame:
    return pages.parse_news_pages(read_for_parsing(spark, input_dir, "raw_pages"))


def _merge_by_symbol(table: MergedTable, parsed: DataFrame) -> DataFrame:
    changes = table.merge(parsed)
    return table.read().join(changes, "symbol", "left").fillna({"action": "kept"})
