"""Tests for the shuffle volume, join strategy and compression of catalog tables."""

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import col, lit
from ferrocast.operators.combinations import join_facts
from ferrocast.storage.tables import Warehouse
from tests.compare import assert_same_rows
from tests.plans import executed_plan, count_shuffled_rows


def test_read_wide_shuffles_only_rows_that_upserts_may_replace(
    spark, tmp_path, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    df = spark.range(20_000).selectExpr(
        "nullif(id div 2, 0) AS key", "'imported' AS state"
    )
    table = Warehouse(spark, str(tmp_path)).table("RAW", "wide", ["key"])
    table.replace(df)
    table.upsert(
        df.where("key IS NULL OR key < 5").withColumn("state", lit("released"))
    )
    table.upsert(df.where("key = 3"), clearing=df.where("key IN (4, 9)"))
    wide_df = table.read_wide()
    assert_same_rows(wide_df, table.read())
    assert count_shuffled_rows(wide_df) < 200


def test_join_avoids_collect_list_when_keys_fit_in_one_task(spark):
    base_df, other_df = (
        spark.range(100).selectExpr("id div 2 AS key", f"id AS {name}") for name in "ab"
    )
    joined_df = join_facts(base_df, [other_df], ["key"])
    assert_same_rows(
        joined_df,
        base_df.join(other_df, "key").withColumn("first_match", col("b") % 2 == 0),
    )
    assert "collect_list" not in executed_plan(joined_df)


def test_materialized_tables_use_zstd_compression(spark, tmp_path):
    Warehouse(spark, str(tmp_path)).materialize(
        spark.range(10, numPartitions=1), "RAW", "numbers"
    )
    (file,) = tmp_path.rglob("*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"
