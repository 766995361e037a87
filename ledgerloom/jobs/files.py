"""Jobs that load and export per-company files. Export jobs read back and return the data they wrote."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    expr,
    monotonically_increasing_id,
)
from pyspark.sql.types import StructType

from ledgerloom.operators import documents
from ledgerloom.operators.display import display_panel
from ledgerloom.operators.features import scaled_vectors
from ledgerloom.operators.panel import build_panel
from ledgerloom.session import run_concurrently
from ledgerloom.sources import archive, company_lists
from ledgerloom.sources.archive import FileKind
from ledgerloom.sources.sinks import Output
from ledgerloom.sources.storage import materialize
from ledgerloom.sources.tables import (
    SCHEMAS,
    read_for_parsing,
    read_table,
    table_location,
)


def load_statement_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load archived statement files in line order and write the ``files_without_year`` report."""
    files = archive.read_archive(spark, input_dir, FileKind.STATEMENTS)
    Output(spark, output_dir).csv(
        "files_without_year", archive.statement_files_without_year(files)
    )
    return archive.statement_records(files)


def load_scaled_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load archived scaled matrices and report skipped files in ``invalid_files``."""
    files = archive.read_archive(spark, input_dir, FileKind.SCALED_MATRIX)
    Output(spark, output_dir).csv("invalid_files", archive.invalid_scaled_files(files))
    return archive.scaled_cells(files)


def load_company_lists(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the company lists in a folder of CSV files by column name, and list the ``lists_without_symbol``."""
    return load_lists(
        company_lists.read_list_files(spark, input_dir), Output(spark, output_dir)
    )


def load_lists(lists: DataFrame, output: Output) -> DataFrame:
    """Load company lists from a DataFrame with one list per row. See :func:`load_company_lists`."""
    output.csv("lists_without_symbol", company_lists.lists_without_symbol(lists))
    return company_lists.parse_company_lists(lists).drop("line_no")


def import_archive(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    companies_csv: str | None = None,
    assignments_csv: str | None = None,
) -> DataFrame:
    """Convert an archive of raw per-company files into input tables for the other jobs.

    Writes ``statement_lines``, ``simple_statements`` and ``news_articles`` (with null sentiment
    scores), plus ``companies`` and ``cluster_labels`` if their CSV files are provided. Returns the
    row count of each table. Input tables cannot be rebuilt, so existing ones are never overwritten.
    """
    files = archive.read_archive(
        spark, input_dir, FileKind.STATEMENTS, FileKind.FILINGS, FileKind.NEWS
    )
    lines = archive.with_crawl_dates(archive.statement_records(files))
    news = archive.with_crawl_dates(archive.news_records(files))
    tables = {
        "statement_lines": archive.with_line_numbers(
            lines.withColumn("year", expr("string(year)"))
        ),
        "simple_statements": archive.with_line_numbers(archive.filing_records(files)),
        "news_articles": news.withColumn("sentiment_score", expr("double(NULL)")),
    }
    if companies_csv:
        tables["companies"] = _build_company_master(
            company_lists.read_list_files(spark, companies_csv)
        )
    if assignments_csv:
        tables["cluster_labels"] = archive.read_assignments(spark, assignments_csv)
    target_dir = Output(spark, output_dir).location

    def write_table(name: str) -> DataFrame:
        columns = StructType.fromDDL(SCHEMAS[name]).names
        tables[name].select(columns).write.mode("errorifexists").parquet(
            table_location(target_dir, name)
        )
        return read_table(spark, target_dir, name).selectExpr(
            f"'{name}' AS table_name", "count(*) AS rows"
        )

    return reduce(
        DataFrame.union,
        run_concurrently(spark, *(partial(write_table, name) for name in tables)),
    )


def export_company_master(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the full company master to ``companies`` as lossless CSV."""
    return Output(spark, output_dir).csv(
        "companies", read_table(spark, input_dir, "companies")
    )


def export_statements(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each company's latest crawl to ``statement_documents``, one CSV document per company."""
    docs = documents.statement_documents(
        read_table(spark, input_dir, "statement_lines")
    )
    return documents.read_statement_documents(
        _upsert_documents(docs, Output(spark, output_dir), "statement_documents")
    )


def export_news(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export articles without sentiment scores to ``news_documents``, one CSV document per company."""
    docs = documents.news_documents(read_table(spark, input_dir, "news_articles"))
    return documents.read_news_documents(
        _upsert_documents(docs, Output(spark, output_dir), "news_documents")
    )


def export_profiles(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export profiles to ``profile_documents``, one CSV document per company."""
    docs = documents.profile_documents(read_table(spark, input_dir, "company_profiles"))
    return documents.read_profile_documents(
        _upsert_documents(docs, Output(spark, output_dir), "profile_documents")
    )


def export_display_panels(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export display panels to ``display_documents``, one CSV document per company."""
    panel = materialize(
        build_panel(read_for_parsing(spark, input_dir, "statement_lines")), "panel"
    )
    stored_docs = _upsert_documents(
        documents.display_documents(panel),
        Output(spark, output_dir),
        "display_documents",
    )
    return archive.display_file_records(stored_docs).withColumn(
        "header", array_join("header", ",", "")
    )


def export_matrices(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each company's panel to ``matrix_documents`` and its scaled metrics to ``scaled_documents``."""
    output = Output(spark, output_dir)
    panel = materialize(
        build_panel(read_for_parsing(spark, input_dir, "statement_lines")), "panel"
    )
    unscaled_docs, _ = run_concurrently(
        spark,
        lambda: _upsert_documents(
            documents.matrix_documents(panel), output, "matrix_documents"
        ),
        lambda: _upsert_documents(
            documents.scaled_matrix_documents(scaled_vectors(panel)),
            output,
            "scaled_documents",
        ),
    )
    return documents.read_matrix_documents(unscaled_docs)


def export_json(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each company's latest metrics and its trends to ``json_documents``."""
    display_df = display_panel(
        build_panel(read_for_parsing(spark, input_dir, "statement_lines"))
    )
    docs = documents.json_documents(materialize(display_df, "display"))
    return documents.read_json_documents(
        _upsert_documents(docs, Output(spark, output_dir), "json_documents")
    )


def fetch_documents(
    spark: SparkSession, output_dir: str, name: str, symbol: str
) -> DataFrame:
    """Return one company's rows from the export ``name``. The symbol filter is pushed down to the Parquet scan."""
    return (
        Output(spark, output_dir)
        .keyed_table(name, "symbol")
        .read()
        .where(col("symbol") == symbol)
    )


def _build_company_master(lists: DataFrame) -> DataFrame:
    """Build the company master from company lists, generating missing ``line_no`` values in file order."""
    if invalid_list := company_lists.lists_without_symbol(lists).first():
        raise ValueError(
            f"The company list {invalid_list.list_name} has no symbol column."
        )
    records = materialize(
        company_lists.parse_company_lists(lists), "company-list"
    ).orderBy("list_name", "record_no")
    return records.withColumn(
        "line_no", coalesce("line_no", monotonically_increasing_id())
    )


def _upsert_documents(docs: DataFrame, output: Output, name: str) -> DataFrame:
    """Upsert documents by symbol and return the updated table."""
    table = output.keyed_table(name, "symbol")
    table.upsert(docs.sortWithinPartitions("symbol"))
    return table.read()
