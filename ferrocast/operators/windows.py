"""Period-over-period comparisons for small window partitions (a few rows per year).

For partitions of arbitrary size, see ``ferrocast.operators.ordering``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, lag

from ferrocast.functions.arithmetic import amount, divide_if_positive


def previous_value(
    value_col: str, partition_by: Sequence[str], order_by: Sequence[str]
) -> Column:
    """Return ``value_col`` from the previous row in the window partition."""
    return lag(value_col).over(
        Window.partitionBy(*partition_by).orderBy(*map(asc_nulls_last, order_by))
    )


def absolute_change(value_col: str, previous: Column) -> Column:
    """Return the current value minus the previous value, or null on overflow."""
    return amount(col(value_col) - previous)


def relative_change(value_col: str, previous: Column) -> Column:
    """Return the change as a fraction of the previous value, or null if that value is not positive."""
    return divide_if_positive(absolute_change(value_col, previous), previous)


def with_period_change(
    df: DataFrame,
    value_col: str,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    output_col: str = "change",
) -> DataFrame:
    """Add the absolute change from the previous row; null for the first row of each partition."""
    return df.withColumn(
        output_col,
        absolute_change(value_col, previous_value(value_col, partition_by, order_by)),
    )


def with_period_growth(
    df: DataFrame,
    value_col: str,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    output_col: str = "growth",
) -> DataFrame:
    """Add the growth rate from the previous row; null for the first row of each partition."""
    return df.withColumn(
        output_col,
        relative_change(value_col, previous_value(value_col, partition_by, order_by)),
    )
