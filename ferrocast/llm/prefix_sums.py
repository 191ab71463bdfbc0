"""Distributed prefix sums over arbitrarily large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, lit, spark_partition_id

from ferrocast.storage.scratch import stage


def with_prefix_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    value: Column,
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``value`` within each group. Ties are ordered arbitrarily.

    Rows are range-partitioned into similarly sized partitions. Each partition gets one offset row per group
    holding the total of the preceding partitions, so a large group is never processed by a single task.
    """
    partitioned_df = df.repartitionByRange(*group_cols, *order_cols)
    staged_df = stage(
        partitioned_df.withColumns({"_slice": spark_partition_id(), "_value": value})
    )

    preceding_partitions = (
        Window.partitionBy(*group_cols)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        staged_df.groupBy(*group_cols, "_slice")
        .agg(F.sum("_value").alias("_value"))
        .withColumns(
            {
                "_value": coalesce(F.sum("_value").over(preceding_partitions), lit(0)),
                "_carried": lit(True),
            }
        )
    )
    preceding_rows = (
        Window.partitionBy(*group_cols, "_slice")
        .orderBy(asc_nulls_last("_carried"), *order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        staged_df.unionByName(offsets_df, allowMissingColumns=True)
        .withColumn("before", F.sum("_value").over(preceding_rows))
        .where(col("_carried").isNull())
        .drop("_slice", "_value", "_carried")
    )
