"""Reports that load an archive of per-company files. ``input_dir`` may be the archive directory itself."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.figures import PANEL_METRICS
from ledgerloom.operators.features import (
    fill_with_means,
    mean_features,
    vectors_from_scaled_table,
)
from ledgerloom.operators.filings import cast_filings
from ledgerloom.operators.panel import build_panel, pivot_cells_to_panel, union_panels
from ledgerloom.plans.statements import statement_panel
from ledgerloom.sources import archive
from ledgerloom.sources.archive import FileKind
from ledgerloom.sources.storage import materialize


def archived_news(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the articles from all per-company news files into one DataFrame."""
    return archive.news_records(archive.read_archive(spark, input_dir, FileKind.NEWS))


def archived_filings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load all per-company filing files and cast the date and amount columns."""
    return cast_filings(
        archive.filing_records(archive.read_archive(spark, input_dir, FileKind.FILINGS))
    )


def archived_profiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load all per-company profile files."""
    return archive.profile_records(
        archive.read_archive(spark, input_dir, FileKind.PROFILE)
    )


def archived_matrices(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the cells of all metric-by-year matrices. The years covered vary by file."""
    return archive.matrix_cells(archive.read_archive(spark, input_dir, FileKind.MATRIX))


def archived_display_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the rows of all display files. The schema varies by file."""
    return archive.display_records(
        archive.read_archive(spark, input_dir, FileKind.DISPLAY)
    )


def archived_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load one record per company from its snapshot and trend JSON files."""
    return archive.company_documents(
        archive.read_archive(spark, input_dir, FileKind.METRICS, FileKind.TRENDS)
    )


def archived_panel(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the panel for companies whose statement lines exist only in archived per-company files."""
    lines = archive.statement_records(
        archive.read_archive(spark, input_dir, FileKind.STATEMENTS)
    )
    return build_panel(
        archive.with_crawl_dates(lines).withColumnRenamed("record_no", "line_no")
    )


def archived_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build mean-imputed segmentation features for the companies in the archived scaled matrices."""
    cells = archive.scaled_cells(
        archive.read_archive(spark, input_dir, FileKind.SCALED_MATRIX)
    )
    vectors = vectors_from_scaled_table(cells)
    return fill_with_means(materialize(mean_features(vectors), "features"))


def combined_panel(spark: SparkSession, input_dir: str) -> DataFrame:
    """Union listed and delisted companies into one panel to avoid survivorship bias.

    ``source`` records whether a row came from statement lines, archived matrices or display files.
    """
    display = archived_display_rows(spark, input_dir).where("period IS NOT NULL")
    return union_panels(
        statement_lines=statement_panel(spark, input_dir),
        matrix_files=pivot_cells_to_panel(
            archived_matrices(spark, input_dir), PANEL_METRICS
        ),
        display_files=display.selectExpr("*", "year(period) AS year").drop(
            "record_no", "period"
        ),
    )
