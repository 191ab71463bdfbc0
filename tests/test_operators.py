"""Tests that skew-resistant operators match their built-in Spark equivalents."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    expr,
    lag,
    lead,
    median,
    ntile,
    row_number,
    struct,
)

from ferrocast.functions.arithmetic import deterministic_sum
from ferrocast.operators.combinations import join_facts
from ferrocast.operators.median import aggregate_with_median
from ferrocast.operators.ordering import order_output, with_adjacent, with_band
from ferrocast.operators.reshape import unpivot_by_position, unpivot_years
from ferrocast.operators.skew import find_skewed_keys, skew_aware_join, salted_join
from tests.compare import assert_same_rows
from tests.plans import max_partition_fraction


def make_skewed_df(spark, num_rows, id_col, seed=0):
    """Build a DataFrame with a unique ``id_col`` and a nullable ``key`` that is "hot" in about a third of the rows."""
    rng = random.Random(seed)
    keys = [
        (
            "hot"
            if rng.random() < 1 / 3
            else rng.choice([None, *map(str, range(num_rows // 4))])
        )
        for _ in range(num_rows)
    ]
    return spark.createDataFrame(
        pa.table({"key": keys, id_col: rng.sample(range(num_rows), num_rows)})
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_join_matches_builtin_join(spark, how):
    left = make_skewed_df(spark, 90, "a")
    right = make_skewed_df(spark, 40, "b", seed=3).union(spark.sql("SELECT NULL, 0L"))
    assert_same_rows(
        skew_aware_join(left, right, ["key"], how), left.join(right, "key", how)
    )
    null_safe_df = left.join(
        right.toDF("other", "b"), col("key").eqNullSafe(col("other")), how
    ).drop("other")
    assert_same_rows(
        skew_aware_join(left, right, ["key"], how, nulls_match=True), null_safe_df
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_builtin_join_with_empty_salt_buckets(spark, how):
    left = make_skewed_df(spark, 90, "a")
    right = make_skewed_df(spark, 60, "b", seed=1).withColumn("b", col("b") % 3)
    assert_same_rows(
        salted_join(left, right, ["key"], how, fan_out=1), left.join(right, "key", how)
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    left = make_skewed_df(spark, 900, "a")
    right = make_skewed_df(spark, 900, "b", seed=1)
    assert max_partition_fraction(left.join(right.hint("merge"), "key")) > 0.9
    assert max_partition_fraction(salted_join(left, right, ["key"], fan_out=4)) < 0.3


def test_salted_join_distributes_duplicate_rows_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    duplicates_df = spark.range(400, numPartitions=1).selectExpr(
        "'hot' AS key", "0 AS b"
    )
    assert (
        max_partition_fraction(
            salted_join(
                make_skewed_df(spark, 90, "a"), duplicates_df, ["key"], fan_out=4
            )
        )
        < 0.3
    )


def test_find_skewed_keys_does_not_cap_key_count(spark):
    df = spark.range(3 * 10_001).selectExpr("id div 3 AS key")
    assert (
        find_skewed_keys(df, ["key"], fan_out=2).where("_parts = 2").count() == 10_001
    )


def test_deterministic_sum_handles_large_values(spark):
    for values in ([1e17, 0.25, -1e17, 0.5], [1e17, -1e17, 0.25, 0.5]):
        df = spark.createDataFrame(pa.table({"value": values})).coalesce(1)
        assert df.agg(deterministic_sum(col("value"))).first()[0] == 0.75


@pytest.mark.parametrize("fan_out", [2, 100])
def test_join_facts_flags_smallest_combination_per_base_row(spark, fan_out):
    base_df = make_skewed_df(spark, 30, "a")
    b_df = make_skewed_df(spark, 30, "b", seed=1).withColumn(
        "b", expr("nullif(b % 3, 0)")
    )
    c_df = make_skewed_df(spark, 30, "c", seed=2)
    is_first_match = (
        row_number().over(Window.partitionBy("a").orderBy(asc_nulls_last("b"), "c"))
        == 1
    )
    expected = (
        base_df.join(b_df, "key", "left")
        .join(c_df, "key", "left")
        .withColumn("first_match", is_first_match)
    )
    other_dfs = [b_df.repartition(3), c_df.repartition(2)]
    assert_same_rows(join_facts(base_df, other_dfs, ["key"], fan_out=fan_out), expected)


@pytest.mark.parametrize(("following", "plain"), [(False, lag), (True, lead)])
@pytest.mark.parametrize(("rows", "slices"), [(300, 12), (9, 20)])
def test_with_adjacent_matches_lag_and_lead_across_partitions(
    spark, following, plain, rows, slices
):
    df = make_skewed_df(spark, rows, "time").withColumn(
        "payload", expr("nullif(time % 5, 0)")
    )
    expected = df.withColumn(
        "adjacent",
        plain(struct("payload")).over(Window.partitionBy("key").orderBy("time")),
    )
    assert_same_rows(
        with_adjacent(df, ["key"], ["time"], ["payload"], following, slices), expected
    )


@pytest.mark.parametrize("rows", [3, 103])
def test_with_band_matches_ntile(spark, rows):
    df = make_skewed_df(spark, rows, "size")
    expected = df.withColumn("band", ntile(5).over(Window.orderBy("key", "size")) - 1)
    assert_same_rows(with_band(df, ["key", "size"], 5, slices=7), expected)


def test_aggregate_with_median_matches_exact_median(spark):
    rng = random.Random(0)
    groups = {
        "odd": [rng.gauss(0, 1) for _ in range(2001)],
        "even": [rng.gauss(0, 1) for _ in range(2000)],
        "outliers": [-1e18, 1e18, 1e12, *(rng.random() / 1e3 for _ in range(500))],
        "two clumps": [1.0] * 50 + [9.0] * 50,
        "mostly equal": [0.25] * 400 + [rng.random() for _ in range(99)],
        "small": [3.0, 1.0],
        "no values": [None] * 20,
        None: [None, *map(float, range(40))],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    df = spark.createDataFrame(rows, "key string, value double")
    extra_aggs = [count("*").alias("rows"), F.max("value").alias("highest")]
    actual = aggregate_with_median(
        df, ["key"], "value", "median", extra_aggs, accuracy=20
    )
    assert set(actual.collect()) == set(
        df.groupBy("key").agg(*extra_aggs, median("value")).collect()
    )


def test_output_is_ordered_with_nulls_last(spark):
    keys = [
        row.key
        for row in order_output(
            make_skewed_df(spark, 60, "a").repartition(4), ["key"]
        ).collect()
    ]
    assert keys[-1] is None
    assert keys == sorted(keys, key=lambda key: (key is None, key))


def test_unpivot_derives_years_from_either_header_style_or_position(spark):
    wide_df = spark.sql(
        "SELECT 'A' AS name, 'x' AS skipped, '1' AS Y2001, string(NULL) AS `2002`, '3' AS y2004"
    )
    assert unpivot_years(wide_df, ["name"], range(2002, 2010)).collect() == [
        ("A", 2002, None),
        ("A", 2004, "3"),
    ]
    assert unpivot_by_position(wide_df, ["id"], 3, 2, 1995).collect() == [
        ("A", 1995, "1"),
        ("A", 1996, None),
    ]
