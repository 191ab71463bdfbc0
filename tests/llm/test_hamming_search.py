"""Tests for multi-index hashing against a brute-force reference search."""

import random

import pytest
from pyspark.sql.functions import col

from ferrocast.llm.hamming_search import find_nearest_codes, binarize_vector
from ferrocast.llm.queries import HAMMING_NEIGHBOURS_SQL, hamming_neighbours
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import table, with_conflicting_columns


def search(spark, queries, items, **options):
    queries = with_conflicting_columns(
        table(spark, queries, "query_id long, code binary"), "vec_id", "key", "bound"
    )
    items = with_conflicting_columns(
        table(spark, items, "vec_id long, code binary"),
        "query_id",
        "segment",
        "distance",
    )
    return sorted(find_nearest_codes(queries, items, **options).collect())


def brute_force_search(queries, items, k):
    for query_id, query_code in queries:
        distances = (
            (
                (int.from_bytes(query_code) ^ int.from_bytes(item_code)).bit_count(),
                vec_id,
            )
            for vec_id, item_code in items
        )
        nearest = sorted(pair for pair in distances if pair[1] != query_id)[:k]
        yield from (
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(nearest, start=1)
        )


@pytest.mark.parametrize(
    ("length", "bucket_rows"), [(9, 1), (2, 32)], ids=["uneven segments", "many ties"]
)
def test_search_matches_brute_force_with_many_duplicate_codes(
    spark, length, bucket_rows
):
    rng = random.Random(0)
    duplicate_code = rng.randbytes(length)
    items = [
        (vec_id, duplicate_code if vec_id % 3 == 0 else rng.randbytes(length))
        for vec_id in range(1500)
    ]
    assert search(spark, items[::50], items, k=5, bucket_rows=bucket_rows) == list(
        brute_force_search(items[::50], items, 5)
    )


def test_handles_edge_case_rows_and_fewer_than_k_items(spark):
    items = [
        (1, b"\xff\xff"),
        (2, b"\x80"),
        (2, b"\x80"),
        (3, b"\x03\x00"),
        (3, b"\x0f\x00"),
        (4, None),
        (None, b""),
    ]
    queries = [(9, b""), (9, b""), (8, None)]
    assert search(spark, queries, items) == [(9, 1, 2, 1), (9, 2, 3, 2), (9, 3, 1, 16)]


def test_supports_self_matches_and_empty_input(spark):
    assert search(
        spark, [(1, b"a")], [(1, b"a"), (2, b"b")], k=1, skip_own_id=False
    ) == [(1, 1, 1, 0)]
    assert search(spark, [], []) == []


def test_binarizes_vectors_by_sign(spark):
    vectors = [
        [1.0, -1.0, 0.0, None, float("nan"), float("inf"), 2.0, -3.0, 4.0],
        [],
        None,
    ]
    codes_df = table(spark, zip(vectors), "v array<float>").select(
        binarize_vector(col("v"))
    )
    assert [row[0] for row in codes_df.collect()] == [
        bytes([0b10000110, 0b10000000]),
        None,
        None,
    ]


def test_query_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        hamming_neighbours(spark, sample_dir),
        run_sql(sample_dir, HAMMING_NEIGHBOURS_SQL),
    )
