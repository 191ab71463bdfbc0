"""Decimal arithmetic that returns null instead of raising, regardless of the session's ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide, when

from ferrocast.columns import AMOUNT_TYPE, TOTAL_TYPE


def as_column(value: Column | str) -> Column:
    """Return a Column given either a Column or a column name."""
    return col(value) if isinstance(value, str) else value


def amount(value: Column) -> Column:
    """Cast to ``AMOUNT_TYPE``, rounding half away from zero to six decimal places. Return null on overflow."""
    return value.try_cast(AMOUNT_TYPE)


def or_zero(value: Column | str) -> Column:
    """Replace null with zero."""
    return coalesce(value, lit(0))


def sum_amount(value: Column | str) -> Column:
    """Return the exact sum of an amount column, or zero if there are no non-null values."""
    return or_zero(F.sum(value)).cast(TOTAL_TYPE)


def divide_if_positive(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is not positive."""
    numerator = as_column(numerator)
    denominator = as_column(denominator)
    return when(denominator > 0, numerator.cast("double") / denominator.cast("double"))


def deterministic_sum(value: Column) -> Column:
    """Sum doubles as decimals with a scale of 12, so the result is independent of row order."""
    return F.sum(value.cast("decimal(38,12)")).cast("double")


def repeatable_mean(value: Column) -> Column:
    """Return the mean using ``deterministic_sum``, or null if there are no non-null values."""
    return try_divide(deterministic_sum(value), count(value))
