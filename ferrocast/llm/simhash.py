"""SimHash near-duplicate detection using a pivot-based index.

The index stores the Hamming distances from each distinct fingerprint to a fixed set of pivots. By the triangle
inequality, two fingerprints within r bits differ by at most r in each of these coordinates. There are two steps:

* Blocking: the *grid* pivots are a base pivot and its variants with one pair of bits flipped. A differing bit
  changes only one variant's distance relative to the base, so near duplicates match on all but at most r
  coordinate groups. Each combination of matching groups defines a cell, and pairs are compared only within a cell.
* Filtering: the *filter* pivots are independent. Each cell is scanned in order of distance to the first one,
  pairs are pruned by their maximum coordinate difference, and the rest are verified by exact Hamming distance.

Neither step produces false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, count, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    isnull,
    least,
    lit,
    struct,
    xxhash64,
)

from ferrocast.llm.components import find_connected_components, build_spanning_forest
from ferrocast.llm.texts import unnest_columns, nest_columns
from ferrocast.operators.ordering import top_n_per_group
from ferrocast.operators.skew import skew_aware_join
from ferrocast.storage.scratch import stage

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 65_535

_BASE_PIVOT, *_FILTER_PIVOTS = (
    np.random.default_rng(0).integers(-(2**63), 2**63, 17).tolist()
)
_GRID_PIVOTS = (_BASE_PIVOT ^ (np.int64(3) << np.arange(0, 64, 2))).tolist()
# Probability that two unrelated fingerprints match on one grid coordinate.
_COLLISION_PROBABILITY = 3 / 8
_TARGET_CELL_COLLISIONS = 16


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)),
        np.uint64,
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a full text. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than ``shingle_words``
    words is a single shingle. Null or blank text has fingerprint 0.
    """

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_fingerprint(value.as_py() or b"", shingle_words) for value in texts),
            pa.int64(),
        )

    return compute_fingerprints(text.cast("binary"))


def _distance_to(pivot: int) -> str:
    return f"bit_count(fingerprint ^ {pivot}L)"


def _choose_coordinate_group_count(num_fingerprints: int, max_distance: int) -> int:
    """Return the smallest number of coordinate groups that keeps expected random cell collisions within the target."""
    for groups in range(max_distance + 1, len(_GRID_PIVOTS)):
        num_matching_coords = len(_GRID_PIVOTS) * (groups - max_distance) / groups
        if (
            num_fingerprints * _COLLISION_PROBABILITY**num_matching_coords
            <= _TARGET_CELL_COLLISIONS
        ):
            return groups
    return len(_GRID_PIVOTS)


def _build_pivot_index(
    fingerprints: DataFrame, max_distance: int, groups: int
) -> DataFrame:
    """Return one row per fingerprint and grid ``cell`` containing it, with its ``distances`` to the filter pivots."""
    relative_distances = [
        f"{_distance_to(pivot)} - {_distance_to(_BASE_PIVOT)}" for pivot in _GRID_PIVOTS
    ]
    group_hashes = {
        f"group_{i}": f"xxhash64({', '.join(relative_distances[i::groups])})"
        for i in range(groups)
    }
    pivot_index = fingerprints.selectExpr(
        "fingerprint",
        f"CAST(array({', '.join(map(_distance_to, _FILTER_PIVOTS))}) AS array<tinyint>) AS distances",
        *(f"{hash_expr} AS {name}" for name, hash_expr in group_hashes.items()),
    )
    group_combinations = combinations(group_hashes, groups - max_distance)
    cells = [
        xxhash64(lit(i), *group_cols) for i, group_cols in enumerate(group_combinations)
    ]
    return pivot_index.select(
        "fingerprint", "distances", explode(array(cells)).alias("cell")
    )


def _assign_tiles(pivot_index: DataFrame, tile_rows: int) -> DataFrame:
    """Split oversized cells into parts and replicate rows so that each pair of parts has its own ``tile``."""
    part_counts = pivot_index.groupBy("cell").agg(
        ceil(F.count("*") / tile_rows).alias("parts")
    )
    replicated = skew_aware_join(
        pivot_index, stage(part_counts.where("parts > 1")), ["cell"], "left"
    ).selectExpr(
        "*",
        "pmod(xxhash64(fingerprint), coalesce(parts, 1)) AS own",
        "explode(sequence(0, coalesce(parts, 1) - 1)) AS other",
    )
    tile_id = xxhash64("cell", least("own", "other"), greatest("own", "other"))
    return replicated.select(tile_id.alias("tile"), "fingerprint", "distances")


def _sweep_tiles(table: pa.Table, max_distance: int) -> pa.RecordBatch:
    """Return spanning forest edges connecting the near-duplicate fingerprints in each tile.

    ``table`` must contain complete tiles, each sorted by distance to the first filter pivot.
    """
    tile_ids = table["tile"].to_numpy()
    fingerprints = table["fingerprint"].to_numpy()
    distances = (
        table["distances"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(_FILTER_PIVOTS))
        .T.copy()
    )
    edges = [np.empty((2, 0), np.int64)]
    left = np.arange(len(tile_ids))
    for offset in count(1):
        left = left[left + offset < len(tile_ids)]
        in_range = distances[0, left + offset] - distances[0, left] <= max_distance
        left = left[in_range & (tile_ids[left + offset] == tile_ids[left])]
        if not len(left):
            break
        max_coord_diff = np.abs(
            distances.take(left, axis=1) - distances.take(left + offset, axis=1)
        ).max(axis=0)
        candidates = left[max_coord_diff <= max_distance]
        pairs = fingerprints[np.stack([candidates, candidates + offset])]
        edges.append(
            pairs[
                :,
                np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64)) <= max_distance,
            ]
        )
    return pa.record_batch(
        list(build_spanning_forest(*np.concatenate(edges, axis=1))), ["high", "low"]
    )


def _link_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    pending_batches = []
    for batch in batches:
        table = pa.Table.from_batches([*pending_batches, batch])
        tile_ids = table["tile"].to_numpy()
        last_tile_start = np.searchsorted(tile_ids, tile_ids[-1])
        pending_batches = table[last_tile_start:].to_batches()
        yield _sweep_tiles(table[:last_tile_start], max_distance)
    if pending_batches:
        yield _sweep_tiles(pa.Table.from_batches(pending_batches), max_distance)


def with_component_roots(
    df: DataFrame,
    max_distance: int = 2,
    tile_rows: int = 2048,
    groups: int | None = None,
) -> DataFrame:
    """Add ``root``, the smallest fingerprint in the connected component of each row's ``fingerprint``.

    Fingerprints are deduplicated before the search and connected if they differ by at most ``max_distance`` bits.
    ``tile_rows`` and ``groups`` (by default derived from the fingerprint count) affect performance only.
    """
    if not 0 <= max_distance < (groups or math.inf) or max_distance >= len(
        _GRID_PIVOTS
    ):
        raise ValueError(
            f"max_distance must be below {groups or len(_GRID_PIVOTS)} and not negative"
        )
    fingerprints = stage(df.select("fingerprint").distinct())
    pivot_index = _build_pivot_index(
        fingerprints,
        max_distance,
        groups or _choose_coordinate_group_count(fingerprints.count(), max_distance),
    )
    edges = (
        _assign_tiles(pivot_index, tile_rows)
        .repartition("tile")
        .sortWithinPartitions("tile", col("distances")[0])
        .mapInArrow(
            partial(_link_tiles, max_distance=max_distance), "high long, low long"
        )
    )
    roots = find_connected_components(edges).withColumnRenamed("node", "fingerprint")
    return skew_aware_join(df, roots, ["fingerprint"], "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )


def find_near_duplicate_groups(
    docs: DataFrame, max_distance: int = 2, shingle_words: int = 3
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for each row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest id in the connected component, where edges join fingerprints that differ by
    at most ``max_distance`` bits. Null and blank texts form one group. Duplicate rows are preserved. Rows with null
    ids are grouped as usual, and ``component_id`` is null only if all ids in the group are. Other columns are ignored.
    """
    fingerprints = stage(
        docs.select("doc_id", simhash(col("text"), shingle_words).alias("fingerprint"))
    )
    with_roots = stage(with_component_roots(fingerprints, max_distance))
    component_ids = with_roots.groupBy("root").agg(
        F.min("doc_id").alias("component_id")
    )
    return skew_aware_join(with_roots, component_ids, ["root"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, max_distance: int = 2, shingle_words: int = 3
) -> DataFrame:
    """Deduplicate ``docs`` to one row per group from ``find_near_duplicate_groups``, preserving all columns.

    The row with the smallest id (nulls last) is kept. If that row has exact duplicates, only one copy is kept.
    """
    dedup_keys = {"id_key": xxhash64("doc_id"), "text_key": xxhash64("text")}
    keyed_docs = nest_columns(docs, **dedup_keys)
    fingerprint = simhash(col("row.text"), shingle_words).alias("fingerprint")
    fingerprints = stage(keyed_docs.select("row.doc_id", *dedup_keys, fingerprint))
    canonical_doc = F.min(struct(isnull("doc_id"), "doc_id", *dedup_keys)).alias(
        "first"
    )
    canonical_keys = (
        with_component_roots(fingerprints, max_distance)
        .groupBy("root")
        .agg(canonical_doc)
        .select("first.id_key", "first.text_key")
    )
    distinct_docs = top_n_per_group(keyed_docs, list(dedup_keys), list(dedup_keys), 1)
    return unnest_columns(
        distinct_docs.join(canonical_keys, list(dedup_keys), "left_semi")
    )
