"""K-means initialized from existing cluster assignments.

MLlib's k-means initializes randomly per partition. Starting from known assignments instead
guarantees clusters at least as compact as the initial ones, and exact sums make the result deterministic.
Each iteration is one aggregation, from which only the centroids are collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array, avg, col, count, count_if, expr, lit

from ferrocast.functions.arithmetic import repeatable_mean
from ferrocast.operators.projections import with_pushdown_barrier

Vector = Sequence[float]


def _with_centroid_distances(
    points: DataFrame, centroids: Sequence[Vector]
) -> DataFrame:
    """Add ``gaps``, the squared distance to each centroid, and ``nearest``, the index of the closest centroid."""
    width = len(centroids[0])
    coordinates_sql = ", ".join(f"{x!r}D" for centroid in centroids for x in centroid)
    distances_sql = ", ".join(
        " + ".join(
            f"pow(vector[{i}] - centres[{cluster_id * width + i}], 2)"
            for i in range(width)
        )
        for cluster_id in range(len(centroids))
    )
    # Pass centroids as data rather than inline literals so Spark does not recompile generated code on every iteration.
    return (
        with_pushdown_barrier(points, "centres", expr(f"array({coordinates_sql})"))
        .selectExpr("* EXCEPT (centres)", f"array({distances_sql}) AS gaps")
        .selectExpr("*", "int(array_position(gaps, array_min(gaps)) - 1) AS nearest")
    )


def refine_clusters(
    points: DataFrame,
    k: int,
    width: int,
    tolerance: float = 0.03,
    most_steps: int = 200,
) -> tuple[DataFrame, list[Vector]]:
    """Refine each ``vector``'s zero-based ``cluster`` until at most a ``tolerance`` fraction would be reassigned.

    Returns the points with their ``cluster`` and ``distance`` to its mean, and the cluster means. There are
    ``k`` clusters unless there are fewer distinct vectors. Raises ``ArithmeticError`` if the clusters have
    not converged after ``most_steps`` iterations.
    """
    components = [col("vector")[i] for i in range(width)]
    agg_exprs = (
        count("*").alias("size"),
        count_if(col("cluster") != col("nearest")).alias("arrivals"),
        array(*map(repeatable_mean, components)).alias("centre"),
        array(*map(avg, components)).alias("mean"),
    )

    def collect_cluster_stats(assigned: DataFrame) -> list[Row]:
        return sorted(assigned.groupBy("nearest").agg(*agg_exprs).collect())

    assignments, clusters = points, collect_cluster_stats(
        points.withColumn("nearest", col("cluster"))
    )
    if not clusters:
        return points.withColumn("distance", lit(0.0)), []
    max_reassignments = tolerance * sum(cluster.size for cluster in clusters)
    for _ in range(most_steps):
        centroids = [cluster.centre for cluster in clusters]
        new_clusters = collect_cluster_stats(
            _with_centroid_distances(assignments, centroids)
        )
        if (
            len(new_clusters) == k
            and sum(cluster.arrivals for cluster in new_clusters) <= max_reassignments
        ):
            break
        # Reseed each empty cluster with the point farthest from its nearest centroid.
        while len(new_clusters) < k:
            centroids = [centroids[cluster.nearest] for cluster in new_clusters]
            sq_distance, farthest = (
                _with_centroid_distances(assignments, centroids)
                .selectExpr("max(struct(array_min(gaps), vector))")
                .first()[0]
            )
            if sq_distance == 0:
                break
            centroids.append(farthest)
            new_clusters = collect_cluster_stats(
                _with_centroid_distances(assignments, centroids)
            )
        assignments = _with_centroid_distances(points, centroids).selectExpr(
            "* EXCEPT (cluster, gaps, nearest)", "nearest AS cluster"
        )
        clusters = new_clusters
        if len(clusters) < k:
            break
    else:
        raise ArithmeticError(
            f"The clusters have not converged after {most_steps} steps"
        )
    means = [cluster.mean for cluster in clusters]
    return (
        _with_centroid_distances(assignments, means).selectExpr(
            "* EXCEPT (gaps, nearest)", "sqrt(gaps[cluster]) AS distance"
        ),
        means,
    )
