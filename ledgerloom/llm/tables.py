"""Corpus table schemas and reader. Each table is a ``<table>.parquet`` file or directory in the input directory."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.sources.tables import table_location

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<double>, label bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus_table(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read the schema columns present in a table and cast them to their declared types. Stored numeric widths may vary."""
    df = spark.read.parquet(table_location(input_dir, table))
    column_types = dict(column.split() for column in SCHEMAS[table].split(", "))
    return df.select(
        *(
            df[name].cast(dtype)
            for name, dtype in column_types.items()
            if name in df.columns
        )
    )
