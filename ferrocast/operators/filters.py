"""Row filters. Comparisons with null are never true, so each filter also drops null labels."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ferrocast.functions.labels import contains_any_keyword


def drop_sentinel_rows(
    df: DataFrame, column: str, sentinels: Sequence[str]
) -> DataFrame:
    """Drop rows whose label is empty or exactly matches a sentinel, such as a sheet's total row."""
    return df.where(~col(column).isin("", *sentinels))


def drop_pattern_rows(df: DataFrame, column: str, patterns: Sequence[str]) -> DataFrame:
    """Drop rows whose label matches any of the SQL ``LIKE`` patterns, such as separator rows."""
    label = col(column)
    return df.where(
        reduce(
            operator.and_,
            (~label.like(pattern) for pattern in patterns),
            label.isNotNull(),
        )
    )


def select_series(df: DataFrame, column: str, keywords: Sequence[str]) -> DataFrame:
    """Keep rows whose label contains one of the keywords, ignoring case."""
    return df.where(contains_any_keyword(col(column), keywords))


def select_route(df: DataFrame, column: str, label: str) -> DataFrame:
    """Keep rows whose routing label equals ``label``."""
    return df.where(col(column) == label)


def restrict_horizon(df: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Keep rows whose year is between ``first_year`` and ``last_year``, inclusive."""
    return df.where(col("year").between(first_year, last_year))


def require_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of the columns. Unlike ``dropna``, this is pushed down to the file scan."""
    return df.where(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def keep_any_positive(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows in which at least one of the columns is positive."""
    return df.where(reduce(operator.or_, (col(name) > 0 for name in columns)))
