"""Tests for multi-probe LSH search against brute force."""

from dataclasses import replace

import numpy as np
import pytest

from ferrocast.llm.queries import inner_product_neighbours, read_table
from ferrocast.llm.stable_hashing import BucketTable, StableHashes
from ferrocast.llm.vector_search import (
    SearchSettings,
    measure_recall,
    find_nearest_vectors,
)
from tests.llm.corpus import table, with_conflicting_columns


def tables(spark, queries, items):
    return (
        with_conflicting_columns(
            table(spark, queries, "query_id long, embedding array<double>"),
            "vec_id",
            "id",
            "vector",
        ),
        with_conflicting_columns(
            table(spark, items, "vec_id long, embedding array<double>"),
            "query_id",
            "score",
            "length",
        ),
    )


def test_recall_scores_and_tie_breaking_with_varied_norms_and_duplicates(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(3000, 24)) * rng.lognormal(0, 0.3, (3000, 1))
    matrix[::3] = matrix[0]
    items = list(enumerate(matrix.tolist()))
    inputs = tables(spark, items[::20], items)
    neighbours_df = find_nearest_vectors(
        *inputs, 10, SearchSettings(sample_queries=60, tile_rows=900)
    )
    rows, hits = sorted(neighbours_df.collect()), 0
    for query_id in range(0, 3000, 20):
        query_rows = [row for row in rows if row.query_id == query_id]
        scores = (matrix * matrix[query_id]).sum(axis=1)
        scores[query_id] = -np.inf
        assert [row.rank for row in query_rows] == list(range(1, 11))
        assert query_rows == sorted(
            query_rows, key=lambda row: (-row.score, row.vec_id)
        )
        assert [row.score for row in query_rows] == pytest.approx(
            [scores[row.vec_id] for row in query_rows], rel=1e-12
        )
        hits += len(
            {row.vec_id for row in query_rows}
            & set(np.argsort(-scores, kind="stable")[:10])
        )
    assert hits / len(rows) >= 0.9
    assert measure_recall(neighbours_df, *inputs, k=10) == pytest.approx(
        hits / len(rows)
    )


def test_result_is_independent_of_tile_size(spark):
    matrix = np.random.default_rng(0).normal(size=(90, 7))
    matrix[::3] = matrix[0]
    inputs = tables(spark, *[list(enumerate(matrix.tolist()))] * 2)
    untiled_df, tiled_df = (
        find_nearest_vectors(*inputs, 3, SearchSettings(probes=24, tile_rows=size))
        for size in (10_000, 25)
    )
    assert sorted(tiled_df.collect()) == sorted(untiled_df.collect())


def test_clustered_vectors_need_few_candidates_and_more_probes_improve_recall():
    rng = np.random.default_rng(0)
    matrix = np.repeat(rng.normal(size=(300, 32)), 10, axis=0) + rng.normal(
        0, 0.3, (3000, 32)
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    hashes = StableHashes.draw(32, 1.0, tables=8, hashes=12, probes=128, seed=0)
    hashes = hashes.tuned(matrix[::10], matrix[1::10, None], 0.95)
    index = BucketTable(hashes.item_keys(matrix).ravel(), np.arange(3000).repeat(8))

    def evaluate_search(num_probes):
        candidates = list(
            map(
                index.members,
                replace(hashes, probes=num_probes).probe_keys(matrix[2::10]),
            )
        )
        return np.mean(
            [10 * n + 3 in positions for n, positions in enumerate(candidates)]
        ), np.mean(list(map(len, candidates)))

    recall, mean_candidates = evaluate_search(128)
    assert recall >= 0.9 and mean_candidates < 60
    assert evaluate_search(8)[0] < recall - 0.2


def test_skips_invalid_vectors_and_returns_all_other_items(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    items = [
        (1, [1.0, 0.0]),
        (2, [-900.0, 0.0]),
        (3, [2.0]),
        (3, [2.0]),
        (4, [2.0, 5.0, 1.0]),
        (None, [9.0, 9.0]),
    ]
    items += enumerate(invalid_vectors, start=10)
    neighbours_df = find_nearest_vectors(
        *tables(spark, [items[0], items[0], *items[5:]], items)
    )
    assert sorted(neighbours_df.collect()) == [
        (1, 1, 3, 2),
        (1, 2, 4, 2),
        (1, 3, 2, -900),
    ]


@pytest.mark.parametrize(("queries", "items"), [([], [(1, [1.0])]), ([(1, [1.0])], [])])
def test_empty_queries_or_items_return_no_rows(spark, queries, items):
    assert find_nearest_vectors(*tables(spark, queries, items)).isEmpty()


def test_query_meets_recall_target(spark, sample_dir):
    items = read_table(spark, sample_dir, "embeddings")
    queries = items.where("vec_id % 20 = 0").withColumnRenamed("vec_id", "query_id")
    assert (
        measure_recall(inner_product_neighbours(spark, sample_dir), queries, items)
        >= 0.9
    )
