"""Joins and repartitioning that keep tasks balanced when keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from ferrocast.operators.filters import require_values
from ferrocast.storage.scratch import stage

# More buckets than a cluster has tasks add no parallelism, so beyond this cap the buckets grow instead.
_MAX_SALT_BUCKETS = 100_000
# Data written on a small machine should still parallelize well when read on a larger one.
_MIN_PARTITIONS = 8


def skew_aware_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Equi-join in a form whose skewed partitions adaptive query execution (AQE) can always split.

    Spark splits a skewed join partition only if both sides come directly from a shuffle and no
    downstream operator relies on the join's partitioning. Neither holds next to an aggregate on the
    join key, which is where most lookups occur. Joining on a single struct of the keys gives the
    join its own shuffles. A side that Spark measures as small is still broadcast.
    """
    if not nulls_match:
        right = require_values(right, keys)
    value_columns = [name for name in right.columns if name not in keys]
    keyed_right = right.select(struct(*keys).alias("_key"), *value_columns)
    return left.join(keyed_right, struct(*keys) == col("_key"), how).drop("_key")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    fan_out: int = 64,
) -> DataFrame:
    """Run a salted inner or left join for many-to-many keys.

    Such a key can have small inputs and a huge output, which AQE does not detect, so the right side's
    keys are counted first. A key with more than ``fan_out`` rows is split into salt buckets of about
    that size, and its left rows are replicated to every bucket. Each matching pair is still emitted once.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"Only inner and left joins can be salted, not {how!r}")
    skewed_keys = find_skewed_keys(right, keys, fan_out)
    num_buckets = coalesce("_parts", lit(1))
    # Round-robin salting also spreads duplicate rows across buckets. Rows are sorted first so that
    # the assignment is deterministic across task retries.
    round_robin_index = monotonically_increasing_id() + F.hash(spark_partition_id())
    salted_right = (
        skew_aware_join(right, skewed_keys, keys, "left")
        .sortWithinPartitions(*keys, *right.columns)
        .select(
            *right.columns,
            pmod(round_robin_index, num_buckets).alias("_part"),
            lit(True).alias("_met"),
        )
    )
    replicated_left = skew_aware_join(left, skewed_keys, keys, "left").withColumn(
        "_part", explode(sequence(lit(0), num_buckets - 1))
    )
    # Force a sort-merge join: a broadcast join would keep all of a key's buckets in the task that reads its left rows.
    joined = replicated_left.join(salted_right.hint("merge"), [*keys, "_part"], how)
    # A skewed key always has matches, so drop the unmatched rows produced by its empty buckets.
    return joined.where("_met OR _parts IS NULL").drop("_parts", "_part", "_met")


def repartition_by_key(df: DataFrame, key: str, rows_per_partition: int) -> DataFrame:
    """Co-locate each key's rows in partitions of about ``rows_per_partition`` rows or fewer.

    AQE sizes partitions by shuffle bytes, which is misleading for rows that fan out downstream.
    Keys larger than an average partition are salted across additional partitions. There are fewer
    such keys than partitions, and only their hashes and bucket counts are collected to the driver.
    """
    row_count = df.count()
    key_hash = F.hash(key).cast("long")
    num_partitions = max(
        ceil(row_count / rows_per_partition),
        df.sparkSession.sparkContext.defaultParallelism,
        _MIN_PARTITIONS,
    )
    bucket_counts = df.groupBy(key_hash).agg(
        salt_bucket_count(count("*"), row_count // num_partitions + 1).alias("_parts")
    )
    partition_id = pmod(key_hash, lit(num_partitions))
    if skewed_hashes := dict(bucket_counts.where("_parts > 1").collect()):
        num_buckets = try_element_at(
            map_from_arrays(lit([*skewed_hashes]), lit([*skewed_hashes.values()])),
            key_hash,
        )
        salt = pmod(xxhash64(*df.columns, spark_partition_id()), num_buckets)
        partition_id = when(num_buckets.isNull(), partition_id).otherwise(
            num_partitions + pmod(key_hash + salt, lit(num_partitions))
        )
        num_partitions *= 2
    return (
        df.withColumn("_task", partition_id.cast("int"))
        .repartitionById(num_partitions, "_task")
        .drop("_task")
    )


def salt_bucket_count(row_count: Column, fan_out: int) -> Column:
    """Return the number of salt buckets needed to split ``row_count`` rows into about ``fan_out`` rows each."""
    return least(greatest(F.ceil(row_count / fan_out), lit(1)), lit(_MAX_SALT_BUCKETS))


def find_skewed_keys(df: DataFrame, keys: Sequence[str], fan_out: int) -> DataFrame:
    """Return the keys with more than ``fan_out`` rows, with their salt bucket count in ``_parts``.

    The result is staged so that both sides of a join see the same keys and Spark can tell whether
    it is small enough to broadcast.
    """
    bucket_counts = (
        require_values(df, keys)
        .groupBy(*keys)
        .agg(salt_bucket_count(count("*"), fan_out).alias("_parts"))
    )
    return stage(bucket_counts.where("_parts > 1"))
