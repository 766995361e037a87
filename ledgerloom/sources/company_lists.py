"""Readers for company lists: CSV documents that are each parsed using their own header, with any columns in any order.

Lists are represented as rows of ``list_name``, ``content`` and ``first_record``. A long list may be split on record
boundaries into parts that are read in parallel; its header is record 0.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    expr,
    get,
    posexplode,
    regexp_extract,
    when,
)

from ledgerloom.functions.csv_text import csv_cells, split_csv_records, get_cell_by_name
from ledgerloom.functions.dates import parse_iso_date
from ledgerloom.functions.numbers import stored_number
from ledgerloom.functions.reshape import with_optimizer_barrier
from ledgerloom.sources.text_files import SplitConfig, TextFiles, to_csv_parts


def read_list_files(
    spark: SparkSession, location: str, splitting: SplitConfig = SplitConfig()
) -> DataFrame:
    """Read a file, or each file in a folder, as a company list named after the file."""
    list_name = regexp_extract("file_path", r"/([^/]*?)(\.csv)?\z", 1).alias(
        "list_name"
    )
    return (
        TextFiles(spark, location, splitting)
        .csv_parts()
        .select(list_name, "content", "first_record", "header")
    )


def parse_company_lists(company_lists: DataFrame) -> DataFrame:
    """Parse the entries of lists that have a symbol column. Unknown columns are ignored and missing ones are null."""
    records_with_symbol_column = when(
        array_contains("header", "symbol"), col("records")
    )
    records = (
        to_csv_parts(company_lists, "list_name")
        .withColumn("records", split_csv_records(col("content")))
        .withColumn("header", csv_cells(coalesce("header", get("records", 0))))
        .select(
            "list_name",
            "first_record",
            "header",
            posexplode(records_with_symbol_column).alias("index", "record"),
        )
    )
    return (
        records.withColumns(
            {
                "record_no": expr("first_record + index"),
                "cells": csv_cells(col("record")),
            }
        )
        .where("record_no > 0")
        .select(
            "list_name",
            "record_no",
            get_cell_by_name("line_no").try_cast("bigint").alias("line_no"),
            *(
                get_cell_by_name(name).alias(name)
                for name in ("symbol", "name", "exchange", "category")
            ),
            stored_number(get_cell_by_name("price")).alias("price"),
            parse_iso_date(get_cell_by_name("crawled_date")).alias("crawled_date"),
        )
    )


def lists_without_symbol(company_lists: DataFrame) -> DataFrame:
    """Return the lists that yield no entries because they have no symbol column, with their actual ``header``."""
    header_record = get(split_csv_records(col("content")), 0)
    headers = company_lists.where("first_record = 0").select(
        "list_name", with_optimizer_barrier(header_record).alias("header")
    )
    return headers.where(
        ~array_contains(csv_cells(col("header")), "symbol").eqNullSafe(True)
    )
