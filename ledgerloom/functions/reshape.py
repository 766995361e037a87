"""Reshape rows from wide to long format.

These are generator expressions, so unlike ``DataFrame.unpivot`` they preserve the input partitioning, and
downstream operations on the same key avoid a shuffle.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, expr, inline, lit


def stack(rows: Sequence[tuple], *column_names: str) -> Column:
    """Generate one row per tuple of columns and literals, with the output aliased to ``column_names``."""
    values = (
        value if isinstance(value, Column) else lit(value)
        for row in rows
        for value in row
    )
    return F.stack(lit(len(rows)), *values).alias(*column_names)


def melt(columns: Iterable[str], name_col: str, value_col: str) -> Column:
    """Unpivot ``columns`` into one ``(name_col, value_col)`` row each, including null values."""
    structs = ", ".join(
        f"struct('{column}' AS {name_col}, {column} AS {value_col})"
        for column in columns
    )
    return inline(expr(f"array({structs})"))


def with_optimizer_barrier(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator to prevent inlining. Use the result as a top-level column.

    The optimizer inlines a regular column's expression into every filter on it, once per reference. It
    does not inline generator output, and still pushes filters on the other columns down to the scan.
    """
    return explode(array(value))
