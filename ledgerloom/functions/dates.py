"""Parse years, dates and timestamps from scraped text.

Each parser validates the exact format and then casts an ISO string, so results are independent of the
session time zone and parser policy. Invalid dates such as 31 February return null.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, concat_ws, when

_YEAR_PATTERN = "[1-9][0-9]{3}"
_ISO_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DAY_FIRST_DATE_PATTERN = "[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}"
_HOUR_MINUTE_PATTERN = "[0-9]{2}:[0-9]{2}"


def parse_four_digits(text: Column) -> Column:
    """Parse exactly four digits as an integer, allowing leading zeros."""
    return when(_is_full_match(text, "[0-9]{4}"), text.try_cast("int"))


def parse_strict_year(text: Column) -> Column:
    """Parse a four-digit year from 1000 to 9999 with no surrounding characters."""
    return when(_is_full_match(text, _YEAR_PATTERN), text.try_cast("int"))


def fiscal_year(text: Column) -> Column:
    """Parse the year of a statement line, allowing leading and trailing spaces."""
    return when(_is_full_match(text, f" *{_YEAR_PATTERN} *"), text.try_cast("int"))


def parse_iso_date(text: Column) -> Column:
    """Parse a date in ``yyyy-MM-dd`` format."""
    return when(_is_full_match(text, _ISO_DATE_PATTERN), text.try_cast("date"))


def filing_date(text: Column) -> Column:
    """Parse a date in ``yyyy-MM-dd`` or ``dd/MM/yyyy`` format."""
    return parse_iso_date(text).when(
        _is_full_match(text, _DAY_FIRST_DATE_PATTERN),
        _day_first_to_iso(text).try_cast("date"),
    )


def publication_time(text: Column) -> Column:
    """Parse ``dd/MM/yyyy HH:mm`` or ``yyyy-MM-dd HH:mm:ss`` as a timestamp without time zone."""
    iso_text = when(
        _is_full_match(text, f"{_DAY_FIRST_DATE_PATTERN} {_HOUR_MINUTE_PATTERN}"),
        _day_first_to_iso(text),
    )
    return iso_text.when(
        _is_full_match(text, f"{_ISO_DATE_PATTERN} {_HOUR_MINUTE_PATTERN}:[0-9]{{2}}"),
        text,
    ).try_cast("timestamp_ntz")


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def _day_first_to_iso(text: Column) -> Column:
    """Convert a leading ``dd/MM/yyyy`` to ``yyyy-MM-dd``, preserving any ``HH:mm`` suffix."""
    day = text.substr(1, 2)
    month = text.substr(4, 2)
    year = text.substr(7, 4)
    time = text.substr(11, 6)
    return concat(concat_ws("-", year, month, day), time)
