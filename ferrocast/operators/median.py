"""Exact medians of groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    isnotnull,
    least,
    median,
    percentile_approx,
    when,
)

from ferrocast.operators.skew import skew_aware_join
from ferrocast.storage.scratch import stage


def aggregate_with_median(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    alias: str,
    extra_aggs: Sequence[Column] = (),
    accuracy: int = 10_000,
) -> DataFrame:
    """Group by ``keys`` and compute ``extra_aggs`` and the exact median of ``column``, in two passes.

    ``column`` must hold finite doubles. Spark's built-in median collects every distinct value of a
    group in one task. To avoid that, a quantile sketch with relative rank error of at most
    1 / ``accuracy`` first bounds the median of each group with more than ``accuracy`` values.
    Clamping values to those bounds preserves the median and leaves few distinct values.
    """
    margin = min(3 / accuracy, 0.5)
    bounds = when(
        count(column) > accuracy,
        percentile_approx(column, [0.5 - margin, 0.5 + margin], accuracy),
    )
    group_bounds = stage(
        df.groupBy(*keys).agg(bounds.alias("_ends")).where(isnotnull("_ends"))
    )
    clamped = when(
        isnotnull(column), least(greatest(column, col("_ends")[0]), col("_ends")[1])
    )
    joined = skew_aware_join(df, group_bounds, keys, "left", nulls_match=True)
    return joined.groupBy(*keys).agg(*extra_aggs, median(clamped).alias(alias))
