"""Tests for toxicity features, boosted trees, calibration and held-out accuracy. All insults are fictional."""

import random

import numpy as np
import pyarrow as pa
import pytest

from ferrocast.llm.boosting import Boosting, fit_isotonic, log_odds
from ferrocast.llm.queries import read_table, toxicity_scores
from ferrocast.llm.samples import sample_per_label, text_key
from ferrocast.llm.toxicity import fit_toxicity_model, score_toxicity
from ferrocast.llm.toxicity_features import Lexicon, distinct_terms, extract_features
from tests.llm.corpus import (
    INSULTS,
    generate_text,
    table,
    with_conflicting_columns,
    insert_insults,
)

DOCS = "doc_id long, text string"
LABELS = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    examples = [
        (
            (insert_insults(rng, generate_text(rng, 40)), 1)
            if n % 6 == 0
            else (generate_text(rng, 40), 0)
        )
        for n in range(900)
    ]
    toxic_prefix = " ".join([*INSULTS, "innocent", "bystander"])
    examples += [(f"{toxic_prefix} {generate_text(rng, 3)}", 1) for _ in range(60)] + [
        (None, 0),
        ("", 0),
        ("unknown", None),
    ]
    texts, labels = (list(enumerate(column)) for column in zip(*examples))
    docs = with_conflicting_columns(
        table(spark, [*texts, texts[0], (None, "no id")], DOCS),
        "label",
        "toxic",
        "fold",
    )
    return fit_toxicity_model(
        docs,
        table(spark, [*labels, (0, 0), (None, 1), (5000, 1)], LABELS),
        texts_per_label=400,
    )


def predict_labels(spark, model, texts):
    docs = with_conflicting_columns(
        table(spark, enumerate(texts), DOCS), "score", "predicted"
    )
    rows = sorted(score_toxicity(docs, model).collect())
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    return [row.predicted for row in rows]


def test_extracts_expected_features():
    texts = pa.array(
        ["You are a GRUBNIK,gru8 g.r.u.b.n.1.k!! ok grubs", "you", "zorbaaaag!", ""]
    )
    features = extract_features(
        texts,
        Lexicon(pa.array(["grubnik", "zorbag", "grubn*"]), np.array([2.0, 3.0, 1.0])),
    )
    assert {name: values.tolist() for name, values in features.items()} == {
        "log_words": [np.log(8), 0, 0, 0],
        "word_hits": [2, 0, 1, 0],
        "word_density": [2 / 8, 0, 1, 0],
        "strongest_word": [2, 0, 3, 0],
        "stem_hits": [2, 0, 0, 0],
        "stem_density": [2 / 8, 0, 0, 0],
        "strongest_stem": [1, 0, 0, 0],
        "second_person_rate": [1 / 8, 1, 0, 0],
        "second_person_proximity": [1 / 3, 0, 0, 0],
        "capitals_rate": [1 / 8, 0, 0, 0],
        "exclamation_rate": [2 / 8, 0, 1, 0],
        "punctuation_rate": [2 / 8, 0, 1, 0],
        "obfuscation_rate": [2 / 8, 0, 1, 0],
        "obfuscated_hits": [1, 0, 1, 0],
    }
    assert list(map(sorted, distinct_terms(texts[1:]).to_pylist())) == [
        ["yo*", "you"],
        ["zorba*", "zorbag"],
        [],
    ]


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).normal(size=(3000, 5))
    labels = (features[:, 1] > 0.5) ^ (features[:, 3] > -0.3)
    trees = Boosting().fit(features[:2000], labels[:2000].astype(float))
    assert np.mean((log_odds(trees, features[2000:]) > 0) == labels[2000:]) > 0.93


def test_calibration_matches_reference_isotonic_regression():
    rng = np.random.default_rng(0)
    scores = rng.integers(0, 15, 200)
    weights = rng.uniform(0.5, 3, 200)
    labels = rng.random(200) < scores / 15

    def weighted_mean(low, high):
        return np.average(labels, weights=weights * (scores >= low) * (scores <= high))

    expected = [
        max(
            min(weighted_mean(low, high) for high in range(i, 15))
            for low in range(i + 1)
        )
        for i in range(15)
    ]
    assert fit_isotonic(scores, labels, weights).apply(np.arange(15)) == pytest.approx(
        expected
    )


def test_classifies_unseen_texts(spark, model):
    rng = random.Random(1)
    clean = [generate_text(rng, rng.randrange(5, 200)) for _ in range(100)]
    assert (
        predict_labels(
            spark, model, clean + [insert_insults(rng, text) for text in clean]
        )
        == [0] * 100 + [1] * 100
    )


def test_classifies_edge_case_obfuscated_and_long_texts(spark, model):
    long_text = generate_text(random.Random(2), 300_000)
    texts = [
        None,
        "",
        "?!",
        "innocent bystander",
        long_text,
        long_text + " zorbag, blargh",
        "Z0RB@G!! f.u.z.z.w.i.t",
    ]
    assert predict_labels(spark, model, texts) == [0, 0, 0, 0, 0, 1, 1]
    assert predict_labels(spark, model, []) == []


@pytest.mark.parametrize(
    ("labels", "expected"), [([], 0), ([(0, 0)], 0), ([(0, 1)], 1)]
)
def test_predictions_are_constant_with_fewer_than_two_classes(spark, labels, expected):
    model = fit_toxicity_model(
        table(spark, [(0, "word")], DOCS), table(spark, labels, LABELS)
    )
    assert predict_labels(spark, model, ["word", None]) == [expected] * 2


def test_fits_with_only_two_labelled_texts(spark):
    model = fit_toxicity_model(
        table(spark, [(0, None), (1, "")], DOCS), table(spark, [(0, 0), (1, 1)], LABELS)
    )
    assert len(predict_labels(spark, model, ["word"])) == 1


def test_stratified_sample_is_capped_and_deduplicated(spark):
    docs = spark.range(900).selectExpr(
        "if(id < 300, 'copy', string(id)) AS text", "int(id >= 895) AS label"
    )
    sample = sample_per_label(
        docs, docs.select(text_key(), "label"), per_label=50, most_labels=2
    )
    assert sample.population == {0: 596, 1: 5}
    assert dict(sample.rows.groupBy("label").count().collect()) == {0: 50, 1: 5}
    with pytest.raises(ValueError, match="more than 1 different labels"):
        sample_per_label(
            docs, docs.select(text_key(), "label"), per_label=50, most_labels=1
        )


def test_query_is_accurate_on_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    held_out_df = toxicity_scores(spark, data_dir).where("held_out")
    rows = held_out_df.join(read_table(spark, data_dir, "labels"), "doc_id").collect()
    assert np.mean([row.predicted for row in rows if row.toxic]) > 0.9
    assert np.mean([row.predicted for row in rows if not row.toxic]) < 0.005
