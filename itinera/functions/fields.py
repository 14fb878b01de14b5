"""Strict parsers for raw string fields.

Spark's casts are lenient: they accept whitespace, ``NaN``, ``1d`` and partial dates. These parsers
validate the exact format first and return null for anything else.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_LIMIT = 1e9

_NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\z"
# Up to nine integer digits with no exponent is always below the limit, so most fields avoid a second cast.
_SHORT_NUMBER_PATTERN = r"^-?[0-9]{1,9}+(?:\.[0-9]++)?+\z"
_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIME_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}\z"


def is_missing(field: Column) -> Column:
    """Check whether a field is null or empty. The result is never null."""
    return field.isNull() | (field == "")


def text_or_null(field: Column) -> Column:
    """Convert empty strings to null, leaving other values unchanged."""
    return F.when(field != "", field)


def is_number(field: Column) -> Column:
    """Check whether a field is a decimal number, with optional exponent, whose absolute value is below 1e9."""
    in_range = F.abs(field.try_cast("double")) < NUMBER_LIMIT
    return field.rlike(_SHORT_NUMBER_PATTERN) | (
        field.rlike(_NUMBER_PATTERN) & in_range
    )


def parse_number(field: Column) -> Column:
    """Parse a number as the nearest 32-bit float, or return null if invalid."""
    return F.when(is_number(field), field.try_cast("float"))


def parse_time(field: Column) -> Column:
    """Parse ``YYYY-MM-DD HH:MM`` as a ``timestamp_ntz``, or return null if invalid."""
    return F.when(field.rlike(_TIME_PATTERN), field.try_cast("timestamp_ntz"))


def parse_date(field: Column) -> Column:
    """Parse ``YYYY-MM-DD`` as a ``timestamp_ntz`` at midnight, or return null if invalid."""
    return F.when(field.rlike(_DATE_PATTERN), field.try_cast("timestamp_ntz"))
