"""Tests for SimHash fingerprints, near-duplicate edges and connected components against brute force."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from ferrocast.llm.components import find_connected_components
from ferrocast.llm.queries import read_table, simhash_groups
from ferrocast.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    with_component_roots,
)
from tests.llm.corpus import (
    generate_text,
    count_text_shuffles,
    table,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string"


def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * ((hashes >> bit) & 1).sum() > len(hashes)
    )


def reference_component_labels(fingerprints, labels, max_distance):
    values = np.array([value % 2**64 for value in fingerprints], np.uint64)
    labels = np.array(labels)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    while (
        (propagated := np.where(adjacency, labels, labels[:, None]).min(axis=1))
        != labels
    ).any():
        labels = propagated
    return labels.tolist()


@pytest.fixture(scope="module")
def odd_rows():
    rng = random.Random(0)
    long_text = generate_text(rng, 70_000)
    texts = [
        None,
        "",
        " \t\r\n",
        "One",
        "oNE",
        "É x",
        "é x",
        "a\x0bb\x0cc d",
        "a b c d",
        "a\xa0b\x1cc",
    ]
    texts += [long_text, long_text + " z"]
    return [
        *enumerate(texts),
        (3, "One"),
        (None, "one"),
        (None, "all alone here"),
        (3, "same id, other text"),
    ]


def test_fingerprints_and_groups_edge_case_texts(spark, odd_rows):
    docs = with_conflicting_columns(
        table(spark, odd_rows, SCHEMA), "fingerprint", "root", "component_id"
    )
    actual = [
        (doc_id, value % 2**64, group)
        for doc_id, value, group in find_near_duplicate_groups(docs).collect()
    ]
    groups = [0, 0, 0, 3, 3, 5, 6, 7, 7, 9, 10, 10, 3, 3, None, 3]
    expected = [
        (doc_id, plain_fingerprint(text), group)
        for (doc_id, text), group in zip(odd_rows, groups)
    ]
    assert Counter(actual) == Counter(expected)


def test_deduplication_keeps_one_row_per_group(spark, odd_rows, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    docs = with_conflicting_columns(table(spark, odd_rows, SCHEMA), "id_key", "place")
    deduped_df = drop_near_duplicates(docs)
    assert count_text_shuffles(deduped_df) == 1
    assert deduped_df.columns == docs.columns
    assert Counter(row[:2] for row in deduped_df.collect()) == Counter(
        odd_rows[n] for n in (0, 3, 5, 6, 7, 9, 10, 14, 15)
    )


@pytest.mark.parametrize(("max_distance", "groups"), [(2, None), (3, 6), (0, None)])
def test_finds_all_edges_in_skewed_buckets_and_across_batches(
    spark, configure, max_distance, groups
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 700})
    rng = random.Random(0)

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    values = [rng.getrandbits(64) for _ in range(300)]
    values += [flip_random_bits(value, rng.randint(0, 4)) for value in values * 2]
    values += [flip_random_bits(values[0], rng.randint(1, 4)) for _ in range(450)]
    values = [value - 2**63 for value in values]
    roots_df = with_component_roots(
        table(spark, zip(values), "fingerprint long"),
        max_distance,
        tile_rows=30,
        groups=groups,
    )
    assert sorted(roots_df.collect()) == sorted(
        zip(values, reference_component_labels(values, values, max_distance))
    )


def test_long_chain_and_large_star_each_form_one_component(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [
        *((max(pair), min(pair)) for pair in zip(chain, chain[1:])),
        *((999, low) for low in range(100, 999)),
    ]
    roots = dict(
        find_connected_components(
            table(spark, edges * 2, "high long, low long")
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        range(101, 1000), 100
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(table(spark, [], SCHEMA)).isEmpty()


def test_query_matches_brute_force(spark, sample_dir):
    ids, texts = zip(
        *read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    fingerprints = list(map(plain_fingerprint, texts))
    expected = zip(
        ids,
        (f"{value:016x}" for value in fingerprints),
        reference_component_labels(fingerprints, ids, 2),
    )
    assert sorted(simhash_groups(spark, sample_dir).collect()) == sorted(expected)
