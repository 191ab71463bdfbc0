"""Merge and rank the candidates from a multi-probe search."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, dense_rank


def top_k_per_query(candidates: DataFrame, order_by: Column, k: int) -> DataFrame:
    """Return the top k distinct rows per ``query_id`` with their ``rank``, breaking ties by smallest ``vec_id``.

    Spark applies the limit in each task before the shuffle, so a query with many candidates does not cause skew.
    """
    rank = dense_rank().over(Window.partitionBy("query_id").orderBy(order_by, "vec_id"))
    ranked = candidates.select(
        "query_id", rank.alias("rank"), *candidates.drop("query_id").columns
    )
    return ranked.where(col("rank") <= k).distinct()
