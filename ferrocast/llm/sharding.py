"""Shard a corpus using vector bin packing to balance bytes, tokens and rows.

Each document group has a demand vector holding its fractions of the three totals. It is assigned to the shard
whose residual capacity has the highest dot product with that vector (Panigrahy et al., 2011).

The heuristic is sequential, so it runs on tiers of similarly sized groups, largest first. Each tier is
hash-partitioned into lanes of bounded size, which are packed in parallel. Each lane gets an equal share of the
capacity remaining after the earlier tiers.
"""

from __future__ import annotations

import math
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    greatest,
    lit,
    log,
    octet_length,
    pmod,
    row_number,
    xxhash64,
)

from ferrocast.llm.prefix_sums import with_prefix_sum
from ferrocast.llm.texts import unnest_columns, word_count, nest_columns
from ferrocast.operators.skew import skew_aware_join
from ferrocast.operators.unions import union_all
from ferrocast.storage.scratch import stage

# Maximum size ratio between the largest and smallest groups in a tier.
_TIER_RATIO = 256.0
_RUN_GROUPS_PER_SHARD = 16


class ShardLoad(NamedTuple):
    """One value for each dimension balanced across shards."""

    bytes: float
    tokens: float
    rows: float


# Prioritise bytes when a large group makes it impossible to balance all three dimensions.
DEFAULT_LOAD_WEIGHTS = ShardLoad(bytes=1.0, tokens=0.3, rows=0.02)


def stored_size(text: Column | str = "text") -> Column:
    """Return a document's stored size in bytes: its UTF-8 text plus one separator."""
    return coalesce(octet_length(text), lit(0)).cast("long") + 1


def _sum_load_columns() -> list[Column]:
    return [coalesce(F.sum(name), lit(0)).alias(name) for name in ShardLoad._fields]


def place_by_dot_product(
    demands: np.ndarray, residual: np.ndarray, weights: ShardLoad
) -> np.ndarray:
    """Assign each row of ``demands`` to a bin, breaking ties by lowest bin index.

    The largest items are placed first, then the rest in short runs of descending size. In a single
    sorted pass, consecutive items would be too similar to balance rows against bytes.
    """
    residual = residual.copy()
    weighted_demands = demands * weights
    bins = np.empty(len(demands), np.int32)
    run_length = _RUN_GROUPS_PER_SHARD * len(residual)
    largest, remaining = np.split(
        np.argsort(-weighted_demands.sum(axis=1), kind="stable"), [run_length]
    )
    num_runs = max(len(remaining) // run_length, 1)
    for item in chain(
        largest, *(remaining[start::num_runs] for start in range(num_runs))
    ):
        bins[item] = best_bin = (residual @ weighted_demands[item]).argmax()
        residual[best_bin] -= demands[item]
    return bins


def _place_tier(
    groups: DataFrame,
    num_lanes: int,
    totals: np.ndarray,
    residual: np.ndarray,
    weights: ShardLoad,
) -> DataFrame:
    def pack_lane(lane: pa.Table) -> pa.Table:
        lane = lane.sort_by("group")
        demands = (
            np.column_stack([lane[name].to_numpy() for name in ShardLoad._fields])
            / totals
        )
        shard_ids = place_by_dot_product(demands, residual / num_lanes, weights)
        return lane.select(["group", *ShardLoad._fields]).append_column(
            "shard", pa.array(shard_ids)
        )

    grouped_by_lane = groups.withColumn("lane", pmod("group", lit(num_lanes))).groupBy(
        "lane"
    )
    return grouped_by_lane.applyInArrow(
        pack_lane, "group long, bytes long, tokens long, rows long, shard int"
    )


def _place_groups(
    groups: DataFrame, shards: int, weights: ShardLoad, lane_groups: int
) -> DataFrame:
    """Return (group, shard) assignments. Only per-tier and per-shard aggregates are collected to the driver."""
    totals = np.maximum(np.array(groups.agg(*_sum_load_columns()).first(), float), 1.0)
    max_fraction = greatest(
        *(col(name) / total for name, total in zip(ShardLoad._fields, totals.tolist()))
    )
    tiered = groups.withColumn("tier", floor(-log(_TIER_RATIO, max_fraction)))

    residual = np.full((shards, len(totals)), 1 / shards)
    assignments = [groups.limit(0).withColumn("shard", lit(0))]
    for tier, num_groups in sorted(tiered.groupBy("tier").count().collect()):
        tier_groups = tiered.where(col("tier") == tier)
        assignments.append(
            stage(
                _place_tier(
                    tier_groups,
                    math.ceil(num_groups / lane_groups),
                    totals,
                    residual,
                    weights,
                )
            )
        )
        for shard, *load in (
            assignments[-1].groupBy("shard").agg(*_sum_load_columns()).collect()
        ):
            residual[shard] -= load / totals
    return union_all(assignments).select("group", "shard")


def shard_documents(
    docs: DataFrame,
    shards: int = 8,
    group_key: Column | str = "text",
    token_count: Column | None = None,
    weights: ShardLoad = DEFAULT_LOAD_WEIGHTS,
    lane_groups: int = 32_768,
) -> DataFrame:
    """Add ``shard`` and ``slot`` (a contiguous index within the shard) to each row of ``docs`` (doc_id, text, ...).

    Rows with the same ``group_key`` always share a shard, so an oversized group enlarges its shard while
    the others stay balanced. ``token_count`` gives the tokens per row and defaults to the word count.
    Each task packs about ``lane_groups`` groups, which should amount to a few hundred per shard.
    Texts are shuffled once, by document rather than by group.

    Null texts form one group and count as one byte per row. Duplicate rows get separate slots, and null ids are kept.
    Existing shard and slot columns are replaced. The result does not depend on partitioning.
    """
    if shards < 1:
        raise ValueError("shards must be positive")
    doc_keys = {"draw": xxhash64("doc_id"), "group": xxhash64(group_key)}
    token_count = (
        word_count()
        if token_count is None
        else coalesce(token_count.cast("long"), lit(0))
    )
    row_loads = nest_columns(
        docs, **doc_keys, bytes=stored_size(), tokens=token_count, rows=lit(1)
    )
    doc_loads = stage(row_loads.groupBy(*doc_keys).agg(*_sum_load_columns()))
    group_shards = _place_groups(
        stage(doc_loads.groupBy("group").agg(*_sum_load_columns())),
        shards,
        weights,
        lane_groups,
    )

    doc_shards = skew_aware_join(doc_loads, group_shards, ["group"]).select(
        *doc_keys, "rows", "shard"
    )
    doc_offsets = with_prefix_sum(doc_shards, ["shard"], list(doc_keys), col("rows"))
    duplicate_index = (
        row_number().over(Window.partitionBy(*doc_keys).orderBy(*doc_keys)) - 1
    )
    with_slots = (
        nest_columns(docs, **doc_keys)
        .join(doc_offsets, list(doc_keys))
        .withColumn("slot", col("before") + duplicate_index)
    )
    return unnest_columns(with_slots, "shard", "slot")


def write_shards(
    sharded_docs: DataFrame, output_dir: str, rows_per_file: int = 100_000
) -> None:
    """Write documents as ``shard=S/part=P`` Parquet files sorted by slot. ``output_dir`` must not already exist."""
    partitioned = sharded_docs.withColumn(
        "part", floor(col("slot") / rows_per_file)
    ).repartition("shard", "part")
    partitioned.sortWithinPartitions("shard", "part", "slot").write.partitionBy(
        "shard", "part"
    ).parquet(output_dir)
