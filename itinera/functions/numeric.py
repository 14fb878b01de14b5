"""Rounding and division rules for the province tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded(value: Column | str) -> Column:
    """Round to the nearest integer using half-even rounding. A plain cast would truncate."""
    return F.rint(value).cast("bigint")


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or null if the denominator is null or 0."""
    return F.try_divide(numerator, denominator)


def positive_or_null(value: Column | str) -> Column:
    """Replace non-positive values with null."""
    value = F.col(value) if isinstance(value, str) else value
    return F.when(value > 0, value)


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum a value over the rows that match a condition, returning 0 if no row in the group matches."""
    value = F.col(value) if isinstance(value, str) else value
    return F.sum(F.when(condition, value).otherwise(0))


def fraction_digits(numerator: Column, denominator: Column) -> Column:
    """Build a struct key for exact sorting and equality comparison of fractions of 64-bit integers.

    Two close fractions can round to the same double. Long division to 36 decimal places distinguishes
    any two fractions whose denominators are positive and below 10**18.
    """
    divisor = denominator.cast("decimal(18,0)")
    base = F.lit(10**18).cast("decimal(19,0)")
    dividend = numerator.cast("decimal(19,0)")
    digits = []
    for name in ("whole", "high", "low"):
        digits.append(F.call_function("div", dividend, divisor).alias(name))
        dividend = (dividend % divisor).cast("decimal(18,0)") * base
    return F.struct(*digits)
