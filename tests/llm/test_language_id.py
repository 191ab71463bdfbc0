"""Tests for language identification on held-out texts in synthetic languages."""

import random
from itertools import combinations

import numpy as np
import pytest

from ferrocast.llm.language_id import (
    LanguageModel,
    NGrams,
    build_codewords,
    fit_language_model,
    identify_languages,
)
from ferrocast.llm.queries import document_languages, read_table
from tests.llm.corpus import SYLLABLES, generate_text, table, with_conflicting_columns
from tests.plans import executed_plan

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (generate_text(rng, 60, lang), lang)
        for lang in SYLLABLES
        for _ in range(200 if lang == "north" else 20)
    ]
    edge_case_rows = [
        (None, "north"),
        ("", "south"),
        (generate_text(rng, 9), None),
        *[(generate_text(rng, 60, "west"), "hill")] * 150,
    ]
    return fit_language_model(
        with_conflicting_columns(
            table(spark, rows + edge_case_rows, LABELLED_SCHEMA), "label", "text_key"
        ),
        30,
    )


def predict_languages(spark, model, texts):
    docs_df = with_conflicting_columns(
        table(spark, enumerate(texts), "id int, text string"),
        "guess",
        "score",
        "LANG_PRED",
    )
    predictions_df = identify_languages(docs_df, model)
    assert predictions_df.columns == [
        "id",
        "text",
        "row",
        "a.b",
        "guess",
        "lang_pred",
        "score",
        "ambiguous",
    ]
    assert "Exchange" not in executed_plan(predictions_df)
    return [row[-3:] for row in sorted(predictions_df.collect())]


@pytest.mark.parametrize(
    ("languages", "distance"), [(2, 1), (3, 2), (4, 4), (5, 8), (6, 4), (40, 32)]
)
def test_codewords_have_expected_min_distance_and_no_constant_bits(languages, distance):
    codewords = build_codewords(languages)
    assert (
        min((left != right).sum() for left, right in combinations(codewords, 2))
        == distance
    )
    assert (np.abs(codewords.sum(axis=0)) < languages).all()


def test_decoding_corrects_single_bit_errors_and_downweights_unreliable_bits():
    codewords = build_codewords(4)
    language_model = LanguageModel(
        list("abcd"), NGrams(), codewords, np.zeros(0), np.ones_like(codewords)
    )
    for language, codeword in enumerate(codewords):
        assert (
            language_model.decode(3 * codeword * (1 - 2 * np.eye(7))).argmax(axis=1)
            == language
        ).all()

    equidistant_code = codewords[0].copy()
    flipped_bits = np.flatnonzero(codewords[0] != codewords[1])[:2]
    equidistant_code[flipped_bits] *= -1
    first_score, second_score = language_model.decode(equidistant_code[None])[0, :2]
    assert first_score == pytest.approx(second_score)
    language_model.trust[0, flipped_bits] = 0.1
    first_score, second_score = language_model.decode(equidistant_code[None])[0, :2]
    assert first_score > 2 * second_score


def test_identifies_language_of_unseen_texts(spark, model):
    rng = random.Random(1)
    languages = list(SYLLABLES) * 30
    results = predict_languages(
        spark, model, [generate_text(rng, 15, lang).upper() for lang in languages]
    )
    assert [(lang, ambiguous) for lang, _, ambiguous in results] == [
        (lang, False) for lang in languages
    ]
    assert all(0.9 < score <= 1 for _, score, _ in results)


def test_handles_edge_case_texts(spark, model):
    rng = random.Random(2)
    long_mixed_text = (
        generate_text(rng, 20_000, "south") + " " + generate_text(rng, 150_000, "isle")
    )
    results = predict_languages(
        spark, model, [None, None, "", "12 + 3 … 😀", "漢字", long_mixed_text]
    )
    assert results[:4] == [("und", 0, True)] * 4
    assert results[4][0] in SYLLABLES and results[4][2]
    assert results[5][0] == "isle"


def test_flags_near_even_language_mix_as_ambiguous(spark, model):
    rng = random.Random(3)
    mixed_texts = [
        f"{generate_text(rng, 5 * share, 'south')} {generate_text(rng, 500 - 5 * share, 'north')}"
        for share in range(101)
    ]
    ambiguous_shares = [
        share
        for share, (_, _, ambiguous) in enumerate(
            predict_languages(spark, model, mixed_texts)
        )
        if ambiguous
    ]
    assert ambiguous_shares and 25 < min(ambiguous_shares) <= max(ambiguous_shares) < 75


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], ("und", 0, True)), ([("ka lu", "isle")], ("isle", 1, False))],
)
def test_handles_models_with_zero_or_one_language(spark, rows, expected):
    model = fit_language_model(table(spark, rows, LABELLED_SCHEMA))
    assert predict_languages(spark, model, ["word"]) == [expected]
    assert predict_languages(spark, model, []) == []


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    rows = (
        document_languages(spark, sample_dir)
        .join(read_table(spark, sample_dir, "documents"), "doc_id")
        .collect()
    )
    held_out_matches = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert 0.2 < len(held_out_matches) / len(rows) < 0.3
    assert np.mean(held_out_matches) > 0.98
