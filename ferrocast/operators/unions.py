"""Union DataFrames and resolve conflicts between rows that share a key."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, max_by, struct

from ferrocast.operators.joins import exclude_keys


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. With ``fill_missing``, missing columns are null."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)


def merge_by_precedence(
    sources: Mapping[str, DataFrame], keys: Sequence[str]
) -> DataFrame:
    """For each key, keep all rows from the first source that contains it and record that source in ``method``."""
    selected_dfs, higher_priority_dfs = [], []
    for method, source_df in sources.items():
        remaining_df = (
            exclude_keys(source_df, higher_priority_dfs, keys)
            if higher_priority_dfs
            else source_df
        )
        selected_dfs.append(remaining_df.withColumn("method", lit(method)))
        higher_priority_dfs.append(source_df)
    return union_all(selected_dfs)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by`` values. Null keys compare equal.

    Uses an aggregation rather than a ranking window, so a hot key is reduced to one row per task
    before the shuffle, and the same code works on streaming DataFrames.
    """
    value_cols_sql = ", ".join(f"`{name}`" for name in df.columns if name not in keys)
    latest = max_by(expr(f"struct({value_cols_sql})"), struct(*order_by))
    return df.groupBy(*keys).agg(latest.alias("_latest")).select(*keys, "_latest.*")
