"""Joins between the forecast tables. String keys match exactly, and null keys do not match by default."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from ferrocast.columns import MODEL_KEY, OTHER_REGION
from ferrocast.operators.prefilters import keep_bloom_matches
from ferrocast.operators.skew import skew_aware_join, salted_join
from ferrocast.storage.scratch import stage


def prefilter_for_join(
    df: DataFrame, other: DataFrame, column: str, or_else: Column | None = None
) -> DataFrame:
    """Prefilter a join input to the rows whose ``column`` occurs in ``other`` or that satisfy ``or_else``.

    When ``other`` is too large to broadcast, the join shuffles every row. The distinct values of one
    key column are much smaller, and staging them gives Spark accurate size statistics.
    """
    distinct_keys = stage(other.select(column).distinct())
    if or_else is None:
        return skew_aware_join(df, distinct_keys, [column], "left_semi")
    flagged = skew_aware_join(
        df, distinct_keys.withColumn("_listed", lit(True)), [column], "left"
    )
    return flagged.where(col("_listed") | or_else).drop("_listed")


def join_model_params(values: DataFrame, params: DataFrame) -> DataFrame:
    """Join indicator values to all matching parameter rows on country and indicator."""
    models = params.withColumnRenamed("indicator_used", "indicator")
    candidates = keep_bloom_matches(values, MODEL_KEY, models.select(*MODEL_KEY))
    return salted_join(
        prefilter_for_join(candidates, models, "indicator"), models, MODEL_KEY
    )


def join_with_default(
    facts: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    defaults: Mapping[str, object],
) -> DataFrame:
    """Left-join ``other`` to ``facts`` and fill unmatched or null values from ``defaults``."""
    joined = salted_join(facts, other, keys, "left")
    return joined.withColumns(
        {name: coalesce(name, lit(value)) for name, value in defaults.items()}
    )


def attach_region(
    df: DataFrame, regions: DataFrame, default: str = OTHER_REGION
) -> DataFrame:
    """Add each country's ``region``. The region table grows with the data, so it has no broadcast hint."""
    return skew_aware_join(df, regions, ["country"], "left").withColumn(
        "region", coalesce("region", lit(default))
    )


def keep_keys(
    df: DataFrame, other: DataFrame, keys: Sequence[str], nulls_match: bool = False
) -> DataFrame:
    """Keep the rows whose key occurs in ``other`` (left semi join)."""
    return skew_aware_join(
        df, other.select(*keys).distinct(), keys, "left_semi", nulls_match
    )


def exclude_keys(
    df: DataFrame, others: Sequence[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Drop the rows whose key occurs in any of ``others`` (left anti join)."""
    excluded_keys = reduce(
        DataFrame.unionByName, (other.select(*keys) for other in others)
    )
    return skew_aware_join(df, excluded_keys.distinct(), keys, "left_anti")
