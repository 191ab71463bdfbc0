"""Tests for versioned tables and scratch storage."""

import random
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import expr

from ferrocast.storage import tables
from ferrocast.storage.scratch import scratch_path, scratch_scope, stage
from ferrocast.storage.tables import Warehouse


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


def ids(df):
    return sorted(row.id for row in df.collect())


def test_failed_write_preserves_existing_rows(spark, warehouse):
    table = warehouse.table("layer", "numbers")
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            spark.range(8).withColumn(
                "id", expr("if(id < 7, id, raise_error('disk full'))")
            )
        )
    assert ids(table.read()) == [0, 1, 2]


def test_reads_support_snapshot_isolation_and_time_travel(spark, warehouse):
    table = warehouse.table("layer", "numbers")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(spark.range(1))
    snapshot_df = table.read()
    table.append(spark.range(5, 6), batch_id=4)
    assert (ids(snapshot_df), ids(table.read(1)), ids(table.read())) == (
        [0],
        [0],
        [0, 5],
    )
    assert ids(spark.read.parquet(table.compact())) == [0, 5]
    assert table.tag("batch_id") == 4
    assert table.history.needed_folders() == {table.compact()}
    assert len(table.history.needed_folders(versions=9)) == 3


def test_appends_are_compacted_to_limit_folder_count(spark, warehouse, monkeypatch):
    monkeypatch.setattr(tables, "_MERGED_AT_ONCE", 3)
    table = warehouse.table("layer", "numbers")
    folder_counts = []
    table.create(spark.range(0).schema)
    for row_id in range(10):
        table.append(spark.range(row_id, row_id + 1, numPartitions=1))
        folder_counts.append(len(table.history.get().folders))
    assert folder_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert ids(table.read()) == list(range(10))


def test_partitioned_table_preserves_column_order_and_supports_appends(
    spark, warehouse
):
    df = spark.range(6).selectExpr("int(2020 + id % 2) AS year", "id")
    stored_df = warehouse.materialize(df, "layer", "yearly", partition_by=["year"])
    assert stored_df.dtypes == df.dtypes
    assert {Path(file).parent.name for file in stored_df.inputFiles()} == {
        "year=2020",
        "year=2021",
    }
    warehouse.table("layer", "yearly").append(df)
    assert ids(warehouse.scan_model("layer", "yearly").where("year = 2021")) == [
        1,
        1,
        3,
        3,
        5,
        5,
    ]


def test_history_counts_versions_and_rejects_conflicting_commits(warehouse):
    history = warehouse.table("layer", "numbers").history
    for version_number in range(1, 20):
        assert history.count() == version_number - 1
        history.commit(tables.Version(version_number, {}, []))
    with pytest.raises(FileExistsError):
        history.commit(tables.Version(19, {}, ["other writer"]))
    assert history.get().folders == []


def test_upserts_match_dict_semantics_across_compactions(spark, warehouse, monkeypatch):
    monkeypatch.setattr(tables, "_MOST_PATCHES", 3)
    rng = random.Random(0)
    keys = [None, "a", "b", "c", "d", "e"]
    table, expected = warehouse.table("layer", "keyed", ["key"]), {}
    for step in range(7):
        upsert_keys, delete_keys = rng.sample(keys, 2), rng.sample(keys, 1)
        updates_df = spark.createDataFrame(
            [(key, step) for key in upsert_keys * 2], "key string, step int"
        )
        table.upsert(updates_df, spark.createDataFrame(zip(delete_keys), "key string"))
        expected = {
            k: v for k, v in expected.items() if k not in delete_keys
        } | dict.fromkeys(upsert_keys, step)
        assert sorted(map(tuple, table.read().collect()), key=str) == sorted(
            [*expected.items()] * 2, key=str
        )
    assert len(table.history.get().patches) <= 3


def test_keyed_table_rejects_appends_and_schema_or_key_mismatches(spark, warehouse):
    keyed_table = warehouse.table("layer", "keyed", ["id"])
    keyed_table.replace(spark.range(2))
    with pytest.raises(ValueError, match="use upsert"):
        keyed_table.append(spark.range(2))
    with pytest.raises(ValueError, match="the new rows have"):
        keyed_table.upsert(spark.range(2).selectExpr("string(id) AS id"))
    with pytest.raises(ValueError, match="stored with the key"):
        warehouse.table("layer", "keyed").upsert(spark.range(2))


def test_scratch_uses_checkpoint_dir_and_scope_deletes_only_its_own_files(spark):
    unscoped_df = stage(spark.range(2))
    with scratch_scope(spark):
        scoped_file = Path(
            stage(spark.range(2)).inputFiles()[0].removeprefix("file://")
        )
        assert scoped_file.exists()
    assert not scoped_file.exists()
    assert ids(unscoped_df) == [0, 1]
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_path(spark).startswith(checkpoint_dir)


@pytest.mark.parametrize("master", ["yarn", "k8s://https://cluster.example"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(session)
