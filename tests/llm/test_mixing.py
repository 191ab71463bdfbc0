"""Tests for source mixing: hand-computed targets, full epochs before fractional sampling, and quality weighting."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ferrocast.llm.mixing import (
    round_robin_weights,
    fixed_weights,
    mix_sources,
    plain_text_quality,
)
from ferrocast.llm.prefix_sums import with_prefix_sum
from tests.compare import assert_same_rows
from tests.llm.corpus import table, with_conflicting_columns
from tests.plans import executed_plan

SCHEMA = "doc_id long, source string, text string"
MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": 11,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}

# In code point order the sources have weights 1, 2, 3, 1, 2 and contain 5000, 0, 100, 3900 and 1000 words. The
# third is capped at 300 and then the last at 3000, which leaves 3350 each for the two with weight 1.
DOCUMENTS = {"Z": 500, "a": 0, "b": 10, "é": 390, None: 100}
TARGETS = {"Z": 3350, "a": 0, "b": 300, "é": 3350, None: 3000}


@pytest.fixture(scope="module")
def docs(spark):
    sources = [source for source, count in DOCUMENTS.items() for _ in range(count)]
    rows = [
        (doc_id, source, "word\t" * (5 + 10 * (doc_id % 2)))
        for doc_id, source in enumerate(sources)
    ]
    rows[2], rows[4] = rows[0], (None, *rows[4][1:])
    rows += [(-1, "a", None), (-2, "Z", "")]
    return with_conflicting_columns(
        table(spark, rows, SCHEMA), "key", "size", "copies", "target"
    )


@pytest.fixture(scope="module")
def mix(docs):
    return mix_sources(docs, round_robin_weights([1, 2, 3]))


def test_sources_reach_their_capped_targets(mix):
    by_source = defaultdict(list)
    for row in mix.counts().collect():
        by_source[row.source].append(row)
    assert sum(map(len, by_source.values())) == 1002
    for source, rows in by_source.items():
        assert {(row.source_size, round(row.target, 6)) for row in rows} == {
            (10 * DOCUMENTS[source], TARGETS[source])
        }
        assert abs(sum(row.taken for row in rows) - TARGETS[source]) <= 7.5
        epochs = TARGETS[source] // max(10 * DOCUMENTS[source], 1)
        assert {row.copies for row in rows} <= {epochs, min(epochs + 1, 3)}


def test_mixed_corpus_replicates_rows_without_shuffling_text(docs, mix):
    mixed_df = mix.documents()
    expected_copies = Counter(
        row.doc_id for row in mix.counts().collect() for _ in range(row.copies)
    )
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected_copies
    assert mixed_df.columns == docs.columns
    assert "hashpartitioning" not in executed_plan(mixed_df)


def test_partitioning_does_not_change_the_mix(docs, mix, configure):
    configure(MANY_PARTITIONS_CONF)
    assert_same_rows(
        mix_sources(docs.repartition(3), round_robin_weights([1, 2, 3])).counts(),
        mix.counts(),
    )


def test_samples_in_proportion_to_quality_after_full_epoch(spark):
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "if(id < 24000, 'wanted', 'other') AS source", "'x' AS text"
    )
    quality = lit([None, 1.0, 4.0])[(col("doc_id") % 3).cast("int")]
    mix = mix_sources(
        docs_df, fixed_weights({"wanted": 1}), share=0.83, size=lit(2), quality=quality
    )
    counts = Counter(
        (row.source, row.doc_id % 3, row.copies) for row in mix.counts().collect()
    )
    assert {(source, copies) for source, _, copies in counts} == {
        ("wanted", 1),
        ("wanted", 2),
        ("other", 0),
    }
    null_quality_count, low_quality_count, high_quality_count = (
        counts["wanted", tier, 2] for tier in range(3)
    )
    assert (null_quality_count, low_quality_count + high_quality_count) == (0, 900)
    assert 3.2 < high_quality_count / low_quality_count < 4.6


def test_markup_lowers_the_default_quality(spark):
    texts_df = table(
        spark, zip(["Plain words.", None, "x" * 96 + "###"]), "text string"
    )
    assert [row[0] for row in texts_df.select(plain_text_quality()).collect()] == [
        1,
        1,
        0.5,
    ]


def test_prefix_sum_accumulates_across_partitions(spark, configure):
    configure(MANY_PARTITIONS_CONF)
    rng = random.Random(0)
    rows = [
        (rng.choice(["hot", "hot", "cold", None, str(n)]), n, rng.randrange(9))
        for n in range(500)
    ]
    df = table(spark, rows, "name string, at int, amount long")
    expected_df = df.withColumn(
        "before",
        F.sum("amount").over(Window.partitionBy("name").orderBy("at")) - col("amount"),
    )
    assert_same_rows(with_prefix_sum(df, ["name"], ["at"], col("amount")), expected_df)


def test_empty_input_returns_empty_mix(spark):
    assert (
        mix_sources(table(spark, [], SCHEMA), round_robin_weights([1]))
        .counts()
        .isEmpty()
    )
