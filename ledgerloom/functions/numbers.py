"""Amount parsing and arithmetic that handles missing values in financial statements."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    try_divide,
    when,
)

from ledgerloom.functions.text import WHITE_SPACE

STORED_NUMBER_PATTERN = r"\A *+([0-9.eE+-]++) *+\z"


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < math.inf, number)


def zero_if_null(number: Column) -> Column:
    """Replace null with 0."""
    return coalesce(number, lit(0.0))


def relative_change(first: Column, last: Column) -> Column:
    """Compute the change relative to ``abs(first)``, so a shrinking loss is positive. Return null if ``first`` is 0."""
    return try_divide(last - first, F.abs(first))


def strict_amount(text: Column) -> Column:
    """Parse a decimal amount after removing surrounding whitespace and thousands separators. Return null if invalid."""
    numeric_text = regexp_extract(
        text, rf"\A{WHITE_SPACE}*+([0-9,.eE+-]++){WHITE_SPACE}*+\z", 1
    )
    return _parse_decimal(replace(numeric_text, lit(",")))


def lenient_amount(text: Column) -> Column:
    """Parse an amount after removing everything except digits, decimal points and minus signs. Return 0 if invalid."""
    return zero_if_null(_parse_decimal(regexp_replace(text, "[^0-9.-]+", "")))


def currency_amount(text: Column) -> Column:
    """Parse an amount with :func:`strict_amount`, ignoring any đồng sign."""
    return strict_amount(replace(text, lit("₫")))


def stored_number(text: Column) -> Column:
    """Parse a finite, machine-formatted number with no thousands separators. Return null if invalid."""
    return _parse_decimal(regexp_extract(text, STORED_NUMBER_PATTERN, 1))


def stored_number_or_infinity(text: Column) -> Column:
    """Parse a number like :func:`stored_number`, but also accept ``inf`` and ``-inf``."""
    numeric_text = regexp_extract(text, r"\A *+(-?inf|[0-9.eE+-]++) *+\z", 1)
    return nullif(numeric_text, lit("")).try_cast("double")


def _parse_decimal(numeric_text: Column) -> Column:
    """Parse a string containing only digits, signs, decimal points and exponent markers.

    Callers must restrict the character set first, because a plain cast also accepts ``1d``, ``NaN`` and hexadecimal.
    Empty strings are common and failed casts are slow, so they are converted to null before casting.
    """
    number = nullif(numeric_text, lit("")).try_cast("double")
    return nullif(nullif(number, lit(math.inf)), lit(-math.inf))
