"""Tests for sharding by vector bin packing: load balance, group co-location, contiguous slots and output files."""

import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from ferrocast.llm.sharding import (
    ShardLoad,
    place_by_dot_product,
    shard_documents,
    write_shards,
)
from ferrocast.storage.scratch import stage
from tests.llm.corpus import (
    SYLLABLES,
    generate_text,
    count_text_shuffles,
    table,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    texts = [
        generate_text(
            rng, int(rng.lognormvariate(3, 1)) + 3, rng.choice(list(SYLLABLES))
        )
        for _ in range(4000)
    ]
    return [
        *enumerate(
            [*texts, *[texts[0]] * 300, generate_text(rng, 15_000), None, None, ""]
        ),
        (5, texts[5]),
        (None, "no id"),
    ]


@pytest.fixture(scope="module")
def sharded(spark, rows):
    docs = with_conflicting_columns(
        table(spark, rows, SCHEMA), "shard", "group", "draw", "before", "rows"
    )
    return shard_documents(docs, shards=4, lane_groups=1500)


def test_assigns_group_to_shard_with_best_matching_residual_capacity():
    residual = np.array([[0.5, 0.1, 0.1], [0.1, 0.5, 0.1], [0.1, 0.1, 0.5]])
    demands = np.array(
        [[0.0, 0.0, 0.45], [0.2, 0.0, 0.0], [0.0, 0.2, 0.0], [0.0, 0.0, 0.1]]
    )
    assert place_by_dot_product(demands, residual, ShardLoad(1, 1, 1)).tolist() == [
        2,
        0,
        1,
        0,
    ]


def test_balances_bytes_tokens_and_rows_without_splitting_groups(sharded, rows):
    result = sharded.collect()
    assert Counter(row[:2] for row in result) == Counter(rows)
    assert {row.draw for row in result} == {"extra"}
    assert len({(row.text, row.shard) for row in result}) == len(
        {text for _, text in rows}
    )
    loads = np.zeros((4, 3))
    for row in result:
        loads[row.shard] += (
            len((row.text or "").encode()) + 1,
            len((row.text or "").split()),
            1,
        )
    assert (
        np.abs(loads / loads.mean(axis=0) - 1).max(axis=0) < [0.005, 0.02, 0.05]
    ).all()
    for shard, (_, _, count) in enumerate(loads):
        assert sorted(row.slot for row in result if row.shard == shard) == list(
            range(int(count))
        )


def test_result_is_independent_of_partitioning(spark, sharded, rows, configure):
    expected = Counter(sharded.select("doc_id", "shard", "slot").collect())
    configure(
        {
            "spark.sql.shuffle.partitions": 11,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    resharded_df = shard_documents(
        table(spark, rows[::-1], SCHEMA).repartition(3), shards=4, lane_groups=1500
    )
    assert Counter(resharded_df.select("doc_id", "shard", "slot").collect()) == expected


def test_texts_are_shuffled_once(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    assert (
        count_text_shuffles(shard_documents(stage(table(spark, [(1, "text")], SCHEMA))))
        == 1
    )


def test_writes_each_shard_in_slot_order(sharded, rows, tmp_path):
    write_shards(sharded, str(tmp_path / "shards"), rows_per_file=500)
    shards = [
        [
            slot
            for file in sorted(shard_dir.glob("part=*/*.parquet"))
            for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        for shard_dir in (tmp_path / "shards").glob("shard=*")
    ]
    assert sum(map(len, shards)) == len(rows)
    assert all(slots == list(range(len(slots))) for slots in shards)


def test_oversized_group_gets_dedicated_shard(spark):
    docs = table(
        spark, enumerate(["same"] * 300 + [f"{i:04d}" for i in range(600)]), SCHEMA
    )
    assert sorted(
        Counter(row.shard for row in shard_documents(docs, shards=7).collect()).values()
    ) == [100] * 6 + [300]


def test_empty_input_returns_no_rows(spark):
    assert shard_documents(table(spark, [], SCHEMA)).isEmpty()
