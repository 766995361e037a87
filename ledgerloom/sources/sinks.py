"""Writers and readers for a job's output folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerloom.sources.keyed_table import KeyedTable
from ledgerloom.sources.storage import join_path, create_scratch_folder

# RFC 4180 quoting with no whitespace trimming. Spark's defaults drop backslashes and surrounding spaces.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable, so cap the number of records per file.
_CSV_RECORDS_PER_FILE = 1_000_000
_SYMBOL_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#symbol": True,
    "parquet.bloom.filter.adaptive.enabled": True,
}


class Output:
    """A folder of named output datasets.

    Writing to an existing name overwrites only that dataset. Writers return the data read back from
    storage, so downstream steps do not recompute it. If no location is given, the datasets are written
    to a scratch folder that is deleted when the application exits.
    """

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = (
            str(location) if location else create_scratch_folder(spark, "output")
        )
        self._schemas: dict[str, StructType] = {}

    def path(self, *names: str) -> str:
        """Return the path of a dataset."""
        return join_path(self.location, *names)

    def folder(self, *names: str) -> "Output":
        """Return an ``Output`` for a subfolder."""
        return Output(self.spark, self.path(*names))

    def keyed_table(self, name: str, *key_columns: str) -> KeyedTable:
        """Return a table that is merged into rather than overwritten."""
        return KeyedTable(self.spark, self.path(name), key_columns)

    def read(self, name: str) -> DataFrame:
        """Read a Parquet dataset written by this run or an earlier one."""
        reader = (
            self.spark.read.schema(self._schemas[name])
            if name in self._schemas
            else self.spark.read
        )
        return reader.parquet(self.path(name))

    def parquet(self, name: str, rows: DataFrame, **options: object) -> DataFrame:
        """Write a Parquet table."""
        rows.write.mode("overwrite").options(**options).parquet(self.path(name))
        self._schemas[name] = rows.schema
        return self.read(name)

    def by_company_year(self, name: str, rows: DataFrame) -> DataFrame:
        """Write Parquet repartitioned by symbol, with each company's few rows sorted by year.

        A freshly built panel already has this layout, so it is written without another shuffle. A Bloom filter
        on the symbol lets a lookup skip the row groups of other companies.
        """
        return self.parquet(
            name,
            rows.repartition("symbol").sortWithinPartitions("symbol", "year"),
            **_SYMBOL_BLOOM_FILTER_OPTIONS,
        )

    def csv(self, name: str, rows: DataFrame) -> DataFrame:
        """Write UTF-8 CSV with a header. All strings round-trip, except that empty strings are read back as null."""
        writer = rows.write.mode("overwrite").options(
            **CSV_OPTIONS, maxRecordsPerFile=_CSV_RECORDS_PER_FILE
        )
        writer.csv(self.path(name), lineSep="\n")
        return read_csv(self.spark, self.path(name), rows.schema)

    def json(self, name: str, rows: DataFrame, *partition_by: str) -> DataFrame:
        """Write JSON Lines, including null fields."""
        writer = rows.write.mode("overwrite").option("ignoreNullFields", False)
        writer.partitionBy(*partition_by).json(self.path(name))
        return (
            self.spark.read.schema(rows.schema)
            .json(self.path(name))
            .select(rows.columns)
        )

    def text(self, name: str, rows: DataFrame, column: str, order_by: str) -> None:
        """Write a short human-readable report as a single file, with a newline after each row."""
        lines = rows.repartition(1).sortWithinPartitions(order_by).select(column)
        lines.write.mode("overwrite").text(self.path(name))


def sort_by_symbol(rows: DataFrame, *order_by: str) -> DataFrame:
    """Range-partition and sort rows by symbol and ``order_by``, so that a lookup skips most output files.

    A folder per company would produce millions of small files and put the largest company in a single task.
    Range partitioning gives evenly sized files and lets a large company span several of them.
    """
    return rows.repartitionByRange("symbol", *order_by).sortWithinPartitions(
        "symbol", *order_by
    )


def read_csv(
    spark: SparkSession,
    location: str,
    schema: StructType | str,
    line_sep: str | None = "\n",
) -> DataFrame:
    """Read CSV files that share one header, such as those written by :meth:`Output.csv`.

    If ``line_sep`` is None, the line separator is detected from each file's first line.
    """
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS, multiLine=True)
        .csv(location, lineSep=line_sep)
    )
