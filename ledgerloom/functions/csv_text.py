"""Parse and format CSV documents stored in a string column.

Spark's CSV reader applies one header to all files and does not expose record numbers. Each per-company file
has its own header and record order matters, so these files are parsed with column expressions instead.
All regex quantifiers are possessive, so matching takes linear time and constant stack space for any cell length.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    call_function,
    coalesce,
    concat,
    concat_ws,
    expr,
    isnan,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

_QUOTED_PATTERN = '"(?:[^"]++|"")*+"'
_CELL_PATTERN = rf"(?:{_QUOTED_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
# Enough decimal places to represent the smallest double.
_MAX_DECIMAL_PLACES = 325


def split_csv_records(document: Column) -> Column:
    """Split a CSV document into ordered records, skipping empty lines and preserving quoted line breaks."""
    record_pattern = rf"(?:\A{_BYTE_ORDER_MARK})?+({_CELL_PATTERN}(?:,{_CELL_PATTERN})*+)(?:\r?\n|\z)"
    return array_remove(regexp_extract_all(document, lit(record_pattern), 1), "")


def csv_cells(record: Column) -> Column:
    """Split a CSV record into unquoted cells. Empty cells become null."""
    quote_aware_cells = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_CELL_PATTERN}),"), 1
    )
    cells = when(record.contains('"'), quote_aware_cells).otherwise(split(record, ","))
    return transform(cells, _unquote_cell)


def get_cell_by_name(name: str) -> Column:
    """Look up ``name`` in the ``header`` column and return the matching element of ``cells``, or null if missing."""
    return expr(f"get(cells, int(array_position(header, '{name}')) - 1)")


def format_number_cell(number: Column) -> Column:
    """Format a number at full precision, using ``inf`` and ``-inf`` for infinities and null for NaN."""
    return when(
        ~isnan(number), replace(number.cast("string"), lit("Infinity"), lit("inf"))
    )


def format_amount_cell(amount: Column) -> Column:
    """Format a finite number at full precision, avoiding scientific notation, which ``lenient_amount`` misparses."""
    return call_function("format_number", amount, lit("0." + "#" * _MAX_DECIMAL_PLACES))


def format_csv_record(*cells: Column) -> Column:
    """Format cells as a CSV record with minimal quoting. Nulls are written as empty cells."""
    return concat_ws(
        ",", *(_quote_cell(coalesce(cell.cast("string"), lit(""))) for cell in cells)
    )


def _unquote_cell(cell: Column) -> Column:
    unquoted = replace(substring(cell, 2, length(cell) - 2), lit('""'), lit('"'))
    return (
        when(cell.isin("", '""'), None)
        .when(cell.startswith('"'), unquoted)
        .otherwise(cell)
    )


def _quote_cell(cell: Column) -> Column:
    quoted = concat(lit('"'), replace(cell, lit('"'), lit('""')), lit('"'))
    needs_quoting = reduce(or_, map(cell.contains, f'",\r\n{_BYTE_ORDER_MARK}'))
    return when(needs_quoting, quoted).otherwise(cell)
