"""Approximate nearest neighbours at a fixed cost per point.

The points are sorted along several space-filling curves, and each ordering is split into equal-sized
blocks. A point is compared only within its block on each curve, regardless of dataset size or
skew. No model is fitted, so no points are collected to the driver.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, pandas_udf, sort_array, struct

from ferrocast.modelling.geometry import find_nearest_in_block, z_order_keys
from ferrocast.operators.ordering import with_position
from ferrocast.storage.scratch import stage


def assign_blocks(points: DataFrame, curves: int, block_size: int) -> DataFrame:
    """Return one row per point and curve, assigned to a ``block`` of at most ``block_size`` points."""
    points = stage(points)
    norm_sql = "sqrt(aggregate(vector, 0D, (total, x) -> total + x * x))"
    num_points, max_norm = points.selectExpr(
        "greatest(count(*), 1)", f"max({norm_sql})"
    ).first()

    @pandas_udf("array<binary>")
    def compute_keys(vectors: pd.Series) -> pd.Series:
        matrix = np.stack(vectors)
        return pd.Series(
            map(
                list,
                zip(
                    *(
                        z_order_keys(matrix, max_norm or 1.0, curve)
                        for curve in range(curves)
                    )
                ),
            )
        )

    keyed = stage(points.withColumn("keys", compute_keys("vector")))
    exploded = keyed.selectExpr("id", "vector", "posexplode(keys) AS (curve, key)")
    blocks_per_curve = math.ceil(num_points / block_size)
    ordered = with_position(exploded, ["curve", "key", "id"])
    return ordered.selectExpr(
        "id", "vector", f"position * {blocks_per_curve}BD div {num_points} AS block"
    )


def find_nearest_neighbours(
    points: DataFrame, k: int, curves: int = 8, block_size: int = 2048
) -> DataFrame:
    """Find each ``id``'s ``k`` approximate neighbours by ``vector``: ``peer``, ``place`` (rank) and exact ``distance``.

    A point has at most ``curves * block_size`` candidates. The result is exact if all points fit in one block.
    """
    candidates = (
        assign_blocks(points, curves, max(block_size, 2 * k + 2))
        .groupBy("block")
        .applyInPandas(
            lambda block: find_nearest_in_block(block, k),
            "id string, peer string, distance double",
        )
    )
    return (
        candidates.groupBy("id")
        .agg(sort_array(collect_set(struct("distance", "peer"))).alias("nearest"))
        .selectExpr("id", f"posexplode(slice(nearest, 1, {k})) AS (position, n)")
        .selectExpr("id", "n.peer", "position + 1 AS place", "n.distance")
    )
