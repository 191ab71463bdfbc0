"""Language identification with error-correcting output codes.

Each language is assigned a codeword, and one linear classifier per bit predicts that bit from hashed
byte n-grams. Loss-weighted decoding (Escalera, Pujol and Radeva, 2010) then selects the nearest
codeword, weighting each bit by its accuracy on that language's training texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, count_if, posexplode_outer

from ferrocast.llm.broadcasts import broadcast_model
from ferrocast.llm.samples import sample_per_label, text_key
from ferrocast.llm.texts import text_or_empty, unnest_columns, nest_columns

UNDETERMINED = "und"

_MAX_LANGUAGES = 256
_POSITION_BATCH_SIZE = 16_384
_LETTERS_ONLY = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
# Weight of the pooled distribution used to smooth each language's n-gram distribution.
_SMOOTHING = 0.05
# A bit's log-odds on a typical long text, and the pseudo-count that shrinks it towards zero on short texts.
_TYPICAL_MARGIN = 4.0
_PRIOR_NGRAM_COUNT = 16


@dataclass(frozen=True)
class NGrams:
    """Feature hasher that maps byte n-grams (up to eight bytes) of lowercased words to ``2**bits`` buckets."""

    lengths: tuple[int, ...] = (1, 2, 3, 5)
    bits: int = 17

    def buckets(self, text: bytes) -> Iterator[np.ndarray]:
        """Yield the hash bucket of every n-gram in a lowercase text, in batches of bounded size."""
        padded = np.frombuffer(b"  " + text.translate(_LETTERS_ONLY) + b" ", np.uint8)
        words = (
            b" "
            + padded[1:][(padded[1:] != ord(" ")) | (padded[:-1] != ord(" "))].tobytes()
        )
        windows = np.ndarray(len(words) - 1, "<u8", words + bytes(8), strides=(1,))
        masks = np.array([[256**length - 1] for length in self.lengths], np.uint64)
        for start in range(0, len(windows), _POSITION_BATCH_SIZE):
            hashes = windows[start : start + _POSITION_BATCH_SIZE].copy() & masks
            hashes *= _GOLDEN_RATIO
            hashes >>= np.uint64(64 - self.bits)
            yield hashes.view(np.int64).ravel()


def _to_lowercase_bytes(texts: pa.Array) -> Iterator[bytes]:
    return (text.as_py().lower().encode() for text in texts)


def build_codewords(num_languages: int) -> np.ndarray:
    """Build a +1/-1 codeword per language: an exhaustive code for up to five languages, otherwise a Hadamard code."""
    language_ids = np.arange(num_languages)[:, None]
    if num_languages <= 5:
        bits = (np.arange(1, 2 ** max(num_languages - 1, 0)) >> language_ids) & 1
    else:
        bits = (
            np.bitwise_count(
                np.arange(1, 2 ** (num_languages - 1).bit_length()) & language_ids
            )
            & 1
        )
    return 2.0 * bits - 1.0


@dataclass(frozen=True)
class LanguageModel:
    """Fitted language classifier.

    ``code`` (codewords) and ``trust`` (decoding weights) have shape (languages, bits).
    ``weights`` (classifier coefficients) has shape (buckets, bits).
    """

    languages: list[str]
    ngrams: NGrams
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return the log-odds of each bit, with one row per text."""
        sums = np.zeros((len(texts), self.code.shape[1]))
        counts = np.full((len(texts), 1), _PRIOR_NGRAM_COUNT)
        for row, text in enumerate(_to_lowercase_bytes(texts)):
            for buckets in self.ngrams.buckets(text):
                sums[row] += np.ones(len(buckets), np.float32) @ self.weights.take(
                    buckets, axis=0
                )
                counts[row] += len(buckets)
        return sums / counts

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Return language probabilities as the softmax of each codeword's negative weighted logistic loss."""
        loss = sum(
            np.logaddexp(0, -sign * margins) @ (self.trust * (self.code == sign)).T
            for sign in (1, -1)
        )
        odds = np.exp(loss.min(axis=1, keepdims=True) - loss)
        return odds / odds.sum(axis=1, keepdims=True)


def _count_buckets(
    sample_df: DataFrame, languages: list[str], ngrams: NGrams
) -> np.ndarray:
    """Count n-grams by language and bucket. Tasks pre-aggregate one language at a time and emit only totals."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["label"].unique():
                counts = np.zeros(2**ngrams.bits, np.int64)
                for text in _to_lowercase_bytes(
                    batch["text"].filter(pc.equal(batch["label"], language))
                ):
                    for buckets in ngrams.buckets(text):
                        np.add.at(counts, buckets, 1)
                seen_buckets = np.flatnonzero(counts)
                row_offset = languages.index(language.as_py()) * len(counts)
                yield pa.record_batch(
                    {"cell": row_offset + seen_buckets, "n": counts[seen_buckets]}
                )

    totals = (
        sample_df.mapInArrow(count_partition, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((len(languages), 2**ngrams.bits))
    counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _fit_bit_classifiers(counts: np.ndarray, codewords: np.ndarray) -> np.ndarray:
    """Fit naive Bayes weights per bucket and bit, centred and scaled so both classes have symmetric mean margins."""
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    seen_mask = counts.any(axis=0)
    weights = np.zeros((counts.shape[1], codewords.shape[1]), np.float32)
    for bit, signs in enumerate(codewords.T):
        pos_freq, neg_freq = (
            frequencies[signs == sign].mean(axis=0)[seen_mask] for sign in (1, -1)
        )
        smoothing = _SMOOTHING * (pos_freq + neg_freq)
        log_ratio = np.log((pos_freq + smoothing) / (neg_freq + smoothing))
        pos_mean = pos_freq @ log_ratio
        neg_mean = neg_freq @ log_ratio
        if pos_mean > neg_mean:
            weights[seen_mask, bit] = (
                (2 * log_ratio - pos_mean - neg_mean)
                / (pos_mean - neg_mean)
                * _TYPICAL_MARGIN
            )
    return weights


def _bit_accuracy(sample_df: DataFrame, model: LanguageModel) -> np.ndarray:
    """Compute the smoothed accuracy of each bit classifier on each language's texts."""
    model_broadcast = broadcast_model(sample_df.sparkSession, model)

    @arrow_udf("array<double>")
    def compute_margins(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(model_broadcast.value.margins(texts)), pa.list_(pa.float64())
        )

    margins_df = sample_df.select(
        "label", compute_margins("text").alias("margins")
    ).select("label", posexplode_outer("margins"))
    rates_df = margins_df.groupBy("label", "pos").agg(
        (count_if(col("col") > 0) + 1) / (count("*") + 2)
    )
    positive_rates = np.zeros_like(model.code)
    for language, bit, rate in rates_df.collect():
        positive_rates[model.languages.index(language), bit] = rate
    return np.where(model.code > 0, positive_rates, 1 - positive_rates)


def fit_language_model(
    labelled_df: DataFrame, texts_per_language: int = 2000, ngrams: NGrams = NGrams()
) -> LanguageModel:
    """Fit a model on up to ``texts_per_language`` distinct full texts per language from ``labelled_df`` (text, lang).

    Rows with a null text or language are dropped, and duplicates count once. Model size depends only
    on the number of buckets and languages. At most 256 languages are supported.
    """
    labelled_df = labelled_df.select("text", "lang").dropna()
    labels_df = labelled_df.select(text_key(), col("lang").alias("label"))
    sample = sample_per_label(
        labelled_df, labels_df, texts_per_language, _MAX_LANGUAGES
    )
    languages = sorted(sample.population)
    codewords = build_codewords(len(languages))
    weights = _fit_bit_classifiers(
        _count_buckets(sample.rows, languages, ngrams), codewords
    )
    model = LanguageModel(
        languages, ngrams, codewords, weights, trust=np.ones_like(codewords)
    )
    if not codewords.size:
        return model
    accuracy = _bit_accuracy(sample.rows, model)
    return replace(model, trust=accuracy / accuracy.mean(axis=1, keepdims=True))


def identify_languages(
    docs_df: DataFrame, model: LanguageModel, ambiguity_ratio: float = 2.0
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` (0 to 1) and ``ambiguous`` to each row, based only on the row's full text.

    A prediction is ambiguous unless it is more than ``ambiguity_ratio`` times as likely as the runner-up.
    Ties go to the first language in code point order. Texts that are null or have no letters are labelled
    'und' with score 0 and marked ambiguous, as are all texts if the model has no languages. Duplicate rows
    are preserved, and existing columns with the three output names are overwritten.
    """
    model_broadcast = broadcast_model(docs_df.sparkSession, model)

    @arrow_udf("lang_pred string, score double, ambiguous boolean")
    def predict_language(texts: pa.Array) -> pa.Array:
        local_model = model_broadcast.value
        probabilities = np.zeros((len(texts), 1 + max(len(local_model.languages), 1)))
        if local_model.languages:
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            probabilities[:, 1:] = (
                local_model.decode(local_model.margins(texts)) * has_letter[:, None]
            )
        runner_up, best = np.sort(probabilities, axis=1)[:, -2:].T
        labels = pa.array([UNDETERMINED, *local_model.languages]).take(
            probabilities.argmax(axis=1)
        )
        columns = [
            labels,
            pa.array(best),
            pa.array(best <= ambiguity_ratio * runner_up),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "ambiguous"])

    predictions_df = nest_columns(
        docs_df, guess=predict_language(text_or_empty())
    ).select("row", "guess.*")
    return unnest_columns(predictions_df, "lang_pred", "score", "ambiguous")
