"""Approximate maximum inner product search using multiprobe p-stable LSH, with exact reranking.

The buckets of all hash tables are partitioned into cells. Items are routed to the cells of their buckets and
queries to those of their probes, so each is shuffled a bounded number of times regardless of table size. Each
task merges a query's candidates within its cell, scores them exactly and emits the top k.
A skewed cell, such as one holding a large cluster, is split into a grid of tiles.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    floor,
    inline,
    isnotnull,
    size,
    struct,
    xxhash64,
)

from ferrocast.llm.rankings import top_k_per_query
from ferrocast.llm.stable_hashing import BucketTable, StableHashes
from ferrocast.operators.skew import skew_aware_join
from ferrocast.storage.scratch import stage

_ROUTES_TYPE = "array<struct<cell:long,buckets:array<long>>>"
_VECTOR_BATCH_SIZE = 256
_QUERY_BATCH_SIZE = 64


@dataclass(frozen=True)
class SearchSettings:
    """LSH index parameters. ``tile_rows`` is the approximate per-task limit on items and, separately, on queries.

    The bucket width is tuned so that a sample of at most ``sample_queries`` queries reaches ``recall``, measured
    against their exact neighbours among all items.
    """

    tables: int = 6
    hashes: int = 10
    probes: int = 512
    recall: float = 0.96
    sample_queries: int = 128
    tile_rows: int = 65_536
    seed: int = 0


def _stage_valid_vectors(df: DataFrame, id_col: str) -> DataFrame:
    """Stage (id, vector, length) for valid rows, deduplicated by id. Float vectors are not upcast until scoring."""
    vector_type = (
        "array<float>"
        if dict(df.dtypes)["embedding"] == "array<float>"
        else "array<double>"
    )
    vectors = df.selectExpr(
        f"CAST({id_col} AS long) AS id", f"CAST(embedding AS {vector_type}) AS vector"
    )
    norm = expr(
        "sqrt(aggregate(vector, 0D, (total, value) -> total + double(value) * value))"
    )
    valid_vectors = vectors.withColumn("length", norm).where(
        "id IS NOT NULL AND length > 0 AND length < double('inf')"
    )
    return stage(
        valid_vectors.groupBy("id")
        .agg(F.min(struct("vector", "length")).alias("one"))
        .select("id", "one.*")
    )


def _to_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dimensions))
    matrix[np.arange(dimensions) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _group_keys_by_cell(keys: np.ndarray, num_cells: int) -> pa.ListArray:
    """Group each row's bucket keys by cell."""
    cell_ids = (keys >> 16) % num_cells
    order = cell_ids.argsort(axis=1, kind="stable")
    cell_ids = np.take_along_axis(cell_ids, order, 1)
    keys = np.take_along_axis(keys, order, 1)
    is_group_start = np.diff(cell_ids, prepend=-1) != 0
    buckets = pa.ListArray.from_arrays(
        np.r_[np.flatnonzero(is_group_start), keys.size], keys.ravel()
    )
    routes = pa.StructArray.from_arrays(
        [pa.array(cell_ids[is_group_start]), buckets], ["cell", "buckets"]
    )
    return pa.ListArray.from_arrays(
        np.r_[0, is_group_start.sum(axis=1).cumsum()], routes
    )


def _route_by_hash(
    df: DataFrame,
    hash_fn: Callable[[np.ndarray], np.ndarray],
    dimensions: int,
    num_cells: int,
) -> DataFrame:
    @arrow_udf(_ROUTES_TYPE)
    def compute_routes(vectors: pa.Array) -> pa.Array:
        batches = (
            vectors[start : start + _VECTOR_BATCH_SIZE]
            for start in range(0, len(vectors), _VECTOR_BATCH_SIZE)
        )
        return pa.concat_arrays(
            [
                _group_keys_by_cell(hash_fn(_to_matrix(batch, dimensions)), num_cells)
                for batch in batches
            ]
        )

    return stage(df.select("id", "vector", compute_routes("vector").alias("routes")))


def _route_to_single_bucket(df: DataFrame) -> DataFrame:
    """Route all rows to one bucket, so every query is compared with every item."""
    return df.withColumn(
        "routes", expr("array(struct(0, array(0)))").cast(_ROUTES_TYPE)
    )


def _prune_candidates(
    queries: np.ndarray, candidates: list[np.ndarray], items: np.ndarray, k: int
) -> Iterator[np.ndarray]:
    """Yield each query's candidates that could rank in its top k, allowing for floating-point error.

    Fetching a vector costs far more than multiplying it, so a batch of queries shares one matrix product.
    """
    is_candidate = np.zeros(len(items), bool)
    is_candidate[np.concatenate(candidates)] = True
    vectors = items[is_candidate]
    item_to_column = np.cumsum(is_candidate) - 1
    tolerance = (
        4
        * items.shape[1]
        * np.finfo(float).eps
        * max(vectors.max(initial=0), -vectors.min(initial=0))
    )
    for query, query_candidates, products in zip(
        queries, candidates, queries @ vectors.T
    ):
        scores = products[item_to_column[query_candidates]]
        kth_score = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
        yield query_candidates[scores >= kth_score - tolerance * np.abs(query).sum()]


def _search_tile(
    queries: pa.Table, items: pa.Table, dimensions: int, k: int
) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(queries) and len(items):
        items = items.sort_by("id")
        item_ids = items["id"].to_numpy()
        item_buckets = items["buckets"].combine_chunks()
        table = BucketTable(
            item_buckets.flatten().to_numpy(),
            item_buckets.value_parent_indices().to_numpy(),
        )
        item_vectors = _to_matrix(items["vector"].combine_chunks(), dimensions)
        for batch in queries.combine_chunks().to_batches(_QUERY_BATCH_SIZE):
            query_vectors = _to_matrix(batch["vector"], dimensions)
            candidates = [
                table.members(probes.values.to_numpy()) for probes in batch["buckets"]
            ]
            shortlists = _prune_candidates(
                query_vectors, candidates, item_vectors, k + 1
            )
            for query_id, query, shortlist in zip(
                batch["id"].to_numpy(), query_vectors, shortlists
            ):
                shortlist = shortlist[item_ids[shortlist] != query_id]
                # Unlike matmul, einsum rounds the same way at every row position, so identical vectors tie.
                scores = np.einsum("ij,j->i", item_vectors[shortlist], query)
                order = np.argsort(-scores, kind="stable")[:k]
                results.append(
                    (
                        np.full(len(order), query_id),
                        item_ids[shortlist[order]],
                        scores[order],
                    )
                )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        ["query_id", "vec_id", "score"],
    )


class _VectorSearch:
    """Exact and approximate search over validated queries and items."""

    def __init__(
        self, queries: DataFrame, items: DataFrame, k: int, settings: SearchSettings
    ) -> None:
        if k < 1:
            raise ValueError("k must be positive")
        self.queries = _stage_valid_vectors(queries, "query_id")
        self.items = _stage_valid_vectors(items, "vec_id")
        self.k, self.settings = k, settings
        agg_exprs = count("*"), F.max(size("vector")), F.max("length")
        self.query_count, query_dimensions, _ = self.queries.agg(*agg_exprs).first()
        self.item_count, item_dimensions, self.longest = self.items.agg(
            *agg_exprs
        ).first()
        self.dimensions = max(query_dimensions or 1, item_dimensions or 1)

    def exact(self, queries: DataFrame) -> DataFrame:
        return self._run(
            _route_to_single_bucket(queries), _route_to_single_bucket(self.items)
        )

    def probed(self) -> DataFrame:
        hashes = self._fit()
        num_cells = math.ceil(
            max(self.item_count, 1)
            * self.settings.tables
            / (self.settings.tile_rows / 2)
        )
        return self._run(
            _route_by_hash(self.queries, hashes.probe_keys, self.dimensions, num_cells),
            _route_by_hash(self.items, hashes.item_keys, self.dimensions, num_cells),
        )

    def _fit(self) -> StableHashes:
        """Tune the hashes. Only the sampled queries and their k nearest items are broadcast and collected."""
        settings = self.settings
        sample = stage(
            self.queries.orderBy(xxhash64("id")).limit(settings.sample_queries)
        )
        nearest = self.items.join(
            broadcast(stage(self.exact(sample))), col("id") == col("vec_id")
        )
        nearest_by_query = nearest.groupBy(col("query_id").alias("id")).agg(
            collect_list("vector").alias("nearest")
        )
        ground_truth = sample.join(nearest_by_query, "id").toArrow()
        queries = _to_matrix(ground_truth["vector"].combine_chunks(), self.dimensions)
        neighbours = [
            _to_matrix(vectors.values, self.dimensions)
            for vectors in ground_truth["nearest"]
        ]
        index_params = settings.tables, settings.hashes, settings.probes
        hashes = StableHashes.draw(
            self.dimensions, self.longest or 1.0, *index_params, settings.seed
        )
        return hashes.tuned(queries, neighbours, settings.recall)

    def _run(self, queries: DataFrame, items: DataFrame) -> DataFrame:
        dimensions, k = self.dimensions, self.k
        query_routes, item_routes = (
            df.select("id", "vector", inline("routes")) for df in (queries, items)
        )
        all_routes = query_routes.selectExpr("cell", "true AS asks").union(
            item_routes.selectExpr("cell", "false")
        )
        sides = {"blocks": col("asks"), "shards": ~col("asks")}
        split_counts = (
            (1 + floor(count_if(side) / self.settings.tile_rows)).alias(name)
            for name, side in sides.items()
        )
        skewed_cells = stage(
            all_routes.groupBy("cell").agg(*split_counts).where("blocks * shards > 1")
        )

        def assign_tiles(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
            with_split_counts = skew_aware_join(
                df, skewed_cells, ["cell"], "left"
            ).fillna(1, list(sides))
            salted = with_split_counts.withColumn(
                salt_col, expr(f"pmod(xxhash64(id), {salt_col}s)")
            )
            return salted.withColumn(
                replica_col, expr(f"explode(sequence(0, {replica_col}s - 1))")
            ).drop(*sides)

        def search(query_block: pa.Table, item_shard: pa.Table) -> pa.Table:
            return _search_tile(query_block, item_shard, dimensions, k)

        tile_key = ("cell", "block", "shard")
        candidates = (
            assign_tiles(query_routes, "block", "shard")
            .groupBy(*tile_key)
            .cogroup(assign_tiles(item_routes, "shard", "block").groupBy(*tile_key))
            .applyInArrow(search, "query_id long, vec_id long, score double")
        )
        return top_k_per_query(candidates, desc("score"), k)


def find_nearest_vectors(
    queries: DataFrame,
    items: DataFrame,
    k: int = 20,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Find the approximate top k ``items`` (vec_id, embedding) by inner product for ``queries`` (query_id, embedding).

    Returns query_id, rank, vec_id and the exact score in double precision; ties go to the smaller id. Every
    item is indexed, and a query never matches its own id. A query whose probes retrieve fewer than k items
    falls back to brute-force search, so it gets k rows, or all items if there are fewer.

    Null ids are dropped, as are vectors that are null, zero or contain a null or non-finite component.
    Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the smallest
    vector. Other columns are ignored, and the result is empty if either input is empty.
    """
    search = _VectorSearch(queries, items, k, settings)
    approx_results = stage(search.probed())
    complete_ids = approx_results.where(col("rank") == k).select("query_id")
    if complete_ids.count() == search.query_count:
        return approx_results
    incomplete_queries = stage(
        search.queries.join(complete_ids, col("id") == col("query_id"), "left_anti")
    )
    return approx_results.join(complete_ids, "query_id", "left_semi").unionByName(
        search.exact(incomplete_queries)
    )


def measure_recall(
    results: DataFrame, queries: DataFrame, items: DataFrame, k: int = 20
) -> float:
    """Compute recall@k of ``results`` against brute-force search; return 1 if there are no true neighbours."""
    search = _VectorSearch(queries, items, k, SearchSettings())
    ground_truth = search.exact(search.queries).select("query_id", "vec_id")
    recall = (
        ground_truth.join(results, ["query_id", "vec_id"], "left")
        .agg(avg(isnotnull("score").cast("double")))
        .first()[0]
    )
    return 1.0 if recall is None else recall
