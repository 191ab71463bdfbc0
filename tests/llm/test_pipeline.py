"""Tests for each pipeline stage on a synthetic corpus with injected data quality issues."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from ferrocast.storage.scratch import stage
from tests.llm.corpus import (
    generate_text,
    table,
    with_conflicting_columns,
    insert_insults,
)

DOCS = "doc_id long, text string, lang string, source string"
CLEAN = range(240)
TOXIC = range(300, 360)
LETTERLESS = range(400, 403)
COPIES = range(500, 520)


def write_corpus(spark, data_dir, rows, labels):
    docs = with_conflicting_columns(
        table(spark, rows, DOCS), "score", "predicted", "ambiguous", "key", "identity"
    )
    docs.coalesce(2).write.parquet(str(data_dir / "documents.parquet"))
    table(spark, labels, "doc_id long, toxic int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    rng = random.Random(0)

    def make_document(doc_id):
        language = ("north", "south", "east")[doc_id % 3]
        source = ("a", "b", None, "a")[doc_id % 4]
        return (
            doc_id,
            generate_text(rng, 80, language),
            None if doc_id % 10 == 0 else language,
            source,
        )

    rows = [make_document(doc_id) for doc_id in CLEAN]
    rows += [
        (doc_id, insert_insults(rng, text), *rest)
        for doc_id, text, *rest in map(make_document, TOXIC)
    ]
    rows += [
        (doc_id, text, "north", "a")
        for doc_id, text in zip(LETTERLESS, [None, "", "1 2 3"])
    ]
    rows += [
        (
            doc_id,
            rows[doc_id % 5][1].replace(" ", "\n", doc_id - 500),
            *rows[doc_id % 5][2:],
        )
        for doc_id in COPIES
    ]
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id, *_ in rows if doc_id % 7]
    data_dir = write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), [*rows, rows[9]], labels
    )

    results = {"input": spark.read.parquet(f"{data_dir}/documents.parquet")}
    for name, transform in corpus_pipeline.STAGES:
        results[name] = stage(transform(spark, list(results.values())[-1], data_dir))
    return results


def ids(docs):
    return sorted(row.doc_id for row in docs.collect())


def test_each_filter_drops_only_targeted_documents(results):
    assert ids(results["toxicity"]) == sorted([9, *CLEAN, *LETTERLESS, *COPIES])
    assert ids(results["language_id"]) == sorted([9, *CLEAN, *COPIES])
    assert ids(results["simhash_near_dedup"]) == list(CLEAN)


def test_stages_before_packing_preserve_schema_and_values(results):
    for docs in list(results.values())[1:-1]:
        assert docs.dtypes == results["input"].dtypes
        assert set(docs.collect()) <= set(results["input"].collect())


def test_source_mix_is_applied_and_all_sampled_rows_are_packed(results):
    assert Counter(row.source for row in results["source_mixing"].collect()) == {
        "a": 40,
        "b": 80,
        None: 120,
    }
    assert ids(results["best_fit_packing"].where("piece = 0")) == ids(
        results["source_mixing"]
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).isEmpty()
