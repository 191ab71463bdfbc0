"""Toxicity scoring using gradient-boosted trees over dense features, with isotonic calibration.

The lexicon for the density features is learned from the labels, so the method is language-agnostic. Training uses
cross-fitting: each text's features come from an out-of-fold lexicon, and its calibration point from out-of-fold
trees. Otherwise both steps would overfit to words that correlate with the sample's labels only by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    col,
    count_if,
    explode_outer,
    greatest,
    lit,
    log,
    pmod,
    when,
)

from ferrocast.llm.boosting import Boosting, Calibration, Tree, fit_isotonic, log_odds
from ferrocast.llm.broadcasts import broadcast_model
from ferrocast.llm.samples import sample_per_label, text_key
from ferrocast.llm.texts import text_or_empty
from ferrocast.llm.toxicity_features import (
    STEM_MARKER,
    Lexicon,
    distinct_terms,
    build_feature_matrix,
)
from ferrocast.operators.skew import skew_aware_join

_FOLDS = 5
# Minimum lift (frequency in toxic vs. clean texts) and log-likelihood ratio for a candidate lexicon term.
_MIN_LIFT = 10.0
_MIN_EVIDENCE = 3.5
_VOTES_PER_TEXT = 4


class ToxicityModel(NamedTuple):
    """The fitted lexicon, trees and calibration used to score texts."""

    lexicon: Lexicon
    trees: list[Tree]
    calibration: Calibration

    def score(self, texts: pa.Array) -> np.ndarray:
        return self.calibration.apply(
            log_odds(self.trees, build_feature_matrix(texts, self.lexicon))
        )


def _term_strength(holdout_fold: int, fold_counts: np.ndarray) -> Column:
    """Aggregate a term's log-likelihood ratio per text, excluding ``holdout_fold``. Non-candidate terms score 0."""
    label_counts = np.maximum(
        fold_counts[np.arange(_FOLDS) != holdout_fold].sum(axis=0), 1
    ).tolist()
    clean_count, toxic_count = (
        count_if((col("label") == label) & (col("fold") != holdout_fold))
        for label in (0, 1)
    )
    pooled_rate = greatest(clean_count + toxic_count, lit(1)) / sum(label_counts)
    llr = sum(
        n * log(greatest(n, lit(1)) / total / pooled_rate)
        for n, total in zip((clean_count, toxic_count), label_counts)
    )
    is_candidate = (
        toxic_count / label_counts[1] >= _MIN_LIFT * clean_count / label_counts[0]
    ) & (llr >= _MIN_EVIDENCE)
    return when(is_candidate, llr / sum(label_counts)).otherwise(0.0)


def _select_terms_by_vote(
    toxic_docs: DataFrame, terms: pa.Array, strengths: np.ndarray
) -> np.ndarray:
    """Return a (term, lexicon) mask of the candidates that rank among the strongest words or stems of any toxic text.

    Near duplicates of a toxic text turn all its rare words into candidates. Its offensive terms also occur
    in other texts and so score higher, which leaves the benign words with no votes.
    """
    is_stem = pc.ends_with(terms, STEM_MARKER).to_numpy(zero_copy_only=False)

    def vote_for_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        votes = np.zeros(strengths.shape, bool)
        for batch in batches:
            doc_terms = distinct_terms(batch["text"])
            term_ids = pc.index_in(doc_terms.flatten(), terms).fill_null(-1).to_numpy()
            for doc_term_ids in np.split(term_ids, doc_terms.offsets.to_numpy()[1:-1]):
                doc_term_ids = np.sort(doc_term_ids[doc_term_ids >= 0])
                for candidate_ids in (
                    doc_term_ids[is_stem[doc_term_ids]],
                    doc_term_ids[~is_stem[doc_term_ids]],
                ):
                    top_ids = candidate_ids[
                        np.argsort(-strengths[candidate_ids], axis=0, kind="stable")[
                            :_VOTES_PER_TEXT
                        ]
                    ]
                    votes[top_ids, np.arange(_FOLDS + 1)] = True
        yield pa.record_batch({"cell": np.flatnonzero(votes)})

    is_selected = np.zeros(strengths.shape, bool)
    is_selected.flat[
        toxic_docs.mapInArrow(vote_for_terms, "cell long")
        .distinct()
        .toArrow()["cell"]
        .to_numpy()
    ] = True
    return is_selected & (strengths > 0)


def _learn_lexicons(
    sample: DataFrame, fold_counts: np.ndarray, max_terms: int
) -> list[Lexicon]:
    """Return one out-of-fold lexicon per fold, followed by a lexicon learned from the full sample."""
    doc_terms = sample.select(
        "fold",
        "label",
        arrow_udf(distinct_terms, "array<string>")("text").alias("terms"),
    )
    candidates = (
        doc_terms.select("fold", "label", explode_outer("terms").alias("term"))
        .dropna()
        .groupBy("term")
        .agg(
            array(
                [
                    _term_strength(holdout_fold, fold_counts)
                    for holdout_fold in range(_FOLDS + 1)
                ]
            ).alias("strengths")
        )
        .where(array_max("strengths") > 0)
        .orderBy(array_max("strengths").desc(), "term")
        .limit(max_terms)
        .toArrow()
    )
    terms = candidates["term"].combine_chunks()
    strengths = (
        candidates["strengths"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _FOLDS + 1)
    )
    is_selected = _select_terms_by_vote(sample.where("label = 1"), terms, strengths)
    return [
        Lexicon(terms.filter(mask), strength[mask])
        for mask, strength in zip(is_selected.T, strengths.T)
    ]


def _out_of_fold_features(sample: DataFrame, lexicons: list[Lexicon]) -> pa.Table:
    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold in batch["fold"].unique():
                rows = batch.filter(pc.equal(batch["fold"], fold))
                features = pa.array(
                    list(build_feature_matrix(rows["text"], lexicons[fold.as_py()]))
                )
                yield rows.select(["text_key", "label", "fold"]).append_column(
                    "features", features
                )

    features_df = sample.mapInArrow(
        extract_features, "text_key long, label int, fold long, features array<double>"
    )
    return features_df.toArrow().sort_by(
        [("text_key", "ascending"), ("label", "ascending")]
    )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    texts_per_label: int = 4000,
    max_terms: int = 50_000,
    boosting: Boosting = Boosting(),
) -> ToxicityModel:
    """Fit a model on the full texts of ``docs`` (doc_id, text) labelled 0 or 1 in ``labels`` (doc_id, toxic).

    At most ``texts_per_label`` distinct texts are sampled per label, and calibration reweights them to the
    true class proportions. The lexicon is selected from the ``max_terms`` strongest candidate terms.

    Other label values and null ids are ignored, and a document with both labels is treated as toxic. If only
    one class is present, every text scores as that label. With no labelled texts, every text scores 0.
    """
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).where(
        "toxic IN (0, 1)"
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("label"))
    text_labels = skew_aware_join(
        docs.select("doc_id", text_key()), doc_labels, ["doc_id"]
    ).drop("doc_id")
    rows, population = sample_per_label(
        docs, text_labels, texts_per_label, most_labels=2
    )
    if len(population) < 2:
        constant_calibration = Calibration(
            np.zeros(1), np.array([max(population, default=0)], float)
        )
        return ToxicityModel(
            Lexicon(pa.array([], pa.string()), np.zeros(0)), [], constant_calibration
        )

    sample = rows.withColumn("fold", pmod("text_key", lit(_FOLDS)))
    fold_counts = np.zeros((_FOLDS, 2), np.int64)
    for fold, label, count in sample.groupBy("fold", "label").count().collect():
        fold_counts[fold, label] = count
    lexicons = _learn_lexicons(sample, fold_counts, max_terms)

    feature_table = _out_of_fold_features(sample, lexicons)
    label, fold = feature_table["label"].to_numpy(), feature_table["fold"].to_numpy()
    features = (
        feature_table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(label), -1)
    )
    oof_log_odds = np.zeros(len(label))
    for is_holdout in (fold == i for i in range(_FOLDS)):
        oof_log_odds[is_holdout] = log_odds(
            boosting.fit(features[~is_holdout], label[~is_holdout]),
            features[is_holdout],
        )
    class_weights = np.array([population[0], population[1]]) / np.maximum(
        fold_counts.sum(axis=0), 1
    )
    return ToxicityModel(
        lexicons[-1],
        boosting.fit(features, label),
        fit_isotonic(oof_log_odds, label, class_weights[label]),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score`` (the probability that the full text is toxic) and ``predicted`` (1 if score >= ``threshold``).

    Null text is scored as an empty string. Duplicate rows are preserved, and existing columns with either
    name are replaced.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)

    @arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(model_broadcast.value.score(texts))

    scored = docs.withColumn("score", score_texts(text_or_empty()))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
