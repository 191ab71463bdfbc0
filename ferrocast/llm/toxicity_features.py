"""Dense text-level features for the toxicity model, computed once per distinct token in a batch."""

from __future__ import annotations

import re
import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ferrocast.llm.texts import byte_view, chunk_slices, from_bytes

# A stem is a word prefix, always excluding the last letter, followed by this marker.
STEM_MARKER = "*"
_STEM_LENGTH = 5
_CONTEXT_WINDOW_WORDS = 4
_CHUNK_BYTES = 2 * 1024 * 1024

# Second-person pronouns in English, German, French and Spanish.
_SECOND_PERSON = """
    you your yours yourself youre u ur du dich dir dein deine euch
    tu toi ton tes vous votre vos tú tus usted ustedes vosotros
""".split()
_PUNCTUATION = string.punctuation + "¡¿«»‘’‚“”„…–—"
_SEPARATORS = bytes.maketrans(b',;:/()[]"', b" " * 9)
# Digits and symbols commonly substituted for letters.
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")
_REPEATED_CHAR_PATTERN = re.compile(r"(.)\1{2,}")
_TRIPLED_LETTER_PATTERN = "|".join(letter * 3 for letter in string.ascii_lowercase)


class Lexicon(NamedTuple):
    """Words and stems that indicate toxicity, with the strength of the evidence for each."""

    terms: pa.Array
    strengths: np.ndarray

    def strength_of(self, terms: pa.Array) -> np.ndarray:
        return np.r_[self.strengths, 0.0][
            pc.index_in(terms, self.terms).fill_null(-1).to_numpy()
        ]


def _deobfuscate(word: str) -> str:
    """Normalize an obfuscated word: '1d10t', 'i.d.i.o.t' and 'idiooot' all become 'idiot'."""
    return _REPEATED_CHAR_PATTERN.sub(
        r"\1", "".join(filter(str.isalpha, word.translate(_LEETSPEAK_TABLE)))
    )


def _to_numpy_mask(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


class _TokenizedTexts:
    """Dictionary-encoded tokens: ``row`` maps each token to its text and ``index`` to its entry in ``spellings``."""

    def __init__(self, texts: pa.Array) -> None:
        data, offsets = byte_view(texts)
        token_lists = pc.ascii_split_whitespace(
            from_bytes(data.tobytes().translate(_SEPARATORS), offsets, pa.string())
        )
        encoded = pc.dictionary_encode(token_lists.flatten())
        self.texts = len(texts)
        self.row = pc.list_parent_indices(token_lists).to_numpy()
        self.index = encoded.indices.to_numpy().astype(np.intp)
        self.spellings = encoded.dictionary
        self.trimmed = pc.utf8_trim(self.spellings, _PUNCTUATION)

        lower = pc.utf8_lower(self.trimmed)
        is_irregular = pc.or_(
            pc.invert(pc.utf8_is_alpha(lower)),
            pc.match_substring_regex(lower, _TRIPLED_LETTER_PATTERN),
        )
        self.disguised = pc.and_(is_irregular, pc.utf8_is_lower(lower))
        deobfuscated = pa.array(
            map(_deobfuscate, lower.filter(self.disguised).to_pylist()), pa.string()
        )
        self.plain = pc.replace_with_mask(lower, self.disguised, deobfuscated)
        stems = pc.utf8_slice_codeunits(
            pc.utf8_slice_codeunits(self.plain, 0, _STEM_LENGTH + 1), 0, -1
        )
        self.stems = pc.binary_join_element_wise(stems, STEM_MARKER, "")

    def where(self, vocab_values: np.ndarray) -> np.ndarray:
        """Return the positions of tokens whose vocabulary entry has a nonzero value."""
        return np.flatnonzero(vocab_values.astype(bool)[self.index])

    def reduce(
        self, vocab_values: np.ndarray, operation: np.ufunc = np.add
    ) -> np.ndarray:
        """Aggregate token values per text with ``operation``, such as sum or maximum."""
        result = np.zeros(self.texts)
        positions = self.where(vocab_values)
        operation.at(
            result,
            self.row[positions],
            vocab_values[self.index[positions]].astype(float),
        )
        return result

    def closeness(self, first_mask: np.ndarray, second_mask: np.ndarray) -> np.ndarray:
        """Return each text's inverse minimum distance between two token classes, or 0 if beyond the context window."""
        result = np.zeros(self.texts)
        positions = self.where(first_mask)
        for distance in range(_CONTEXT_WINDOW_WORDS, 0, -1):
            for shifted in (positions - distance, positions + distance):
                clipped = shifted.clip(0, len(self.row) - 1)
                is_match = (
                    (clipped == shifted)
                    & (self.row[clipped] == self.row[positions])
                    & second_mask[self.index[clipped]]
                )
                result[self.row[positions[is_match]]] = 1 / distance
        return result


def _distinct_terms(tokens: _TokenizedTexts) -> pa.ListArray:
    terms = pc.dictionary_encode(pa.concat_arrays([tokens.plain, tokens.stems]))
    positions = tokens.where(pc.binary_length(tokens.plain).to_numpy())
    term_ids = terms.indices.to_numpy().reshape(2, -1)[:, tokens.index[positions]]
    pair_keys = np.sort(tokens.row[positions] * len(terms) + term_ids, axis=None)
    row_ids, distinct_term_ids = np.divmod(
        pair_keys[np.diff(pair_keys, prepend=-1) > 0], max(len(terms), 1)
    )
    offsets = np.searchsorted(row_ids, np.arange(tokens.texts + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, terms.dictionary.take(distinct_term_ids))


def distinct_terms(texts: pa.Array) -> pa.Array:
    """Return the distinct normalized words and marked stems of each text."""
    return pa.concat_arrays(
        [
            _distinct_terms(_TokenizedTexts(texts[rows]))
            for rows in chunk_slices(texts, _CHUNK_BYTES)
        ]
    )


def extract_features(texts: pa.Array, lexicon: Lexicon) -> dict[str, np.ndarray]:
    """Return feature arrays keyed by name, with one value per text. Rates are per word."""
    tokens = _TokenizedTexts(texts)
    word_counts = np.maximum(np.bincount(tokens.row, minlength=len(texts)), 1)
    strengths = {
        "word": lexicon.strength_of(tokens.plain),
        "stem": lexicon.strength_of(tokens.stems),
    }
    in_lexicon = sum(strengths.values()) > 0
    is_second_person = _to_numpy_mask(pc.is_in(tokens.plain, pa.array(_SECOND_PERSON)))
    is_obfuscated = _to_numpy_mask(tokens.disguised)
    punctuation_counts = pc.subtract(
        pc.utf8_length(tokens.spellings), pc.utf8_length(tokens.trimmed)
    ).to_numpy()

    features = {"log_words": np.log(word_counts)}
    for term_type, strength in strengths.items():
        features[f"{term_type}_hits"] = tokens.reduce(strength > 0)
        features[f"{term_type}_density"] = features[f"{term_type}_hits"] / word_counts
        features[f"strongest_{term_type}"] = tokens.reduce(strength, np.maximum)
    return features | {
        "second_person_rate": tokens.reduce(is_second_person) / word_counts,
        "second_person_proximity": tokens.closeness(in_lexicon, is_second_person),
        "capitals_rate": tokens.reduce(_to_numpy_mask(pc.utf8_is_upper(tokens.trimmed)))
        / word_counts,
        "exclamation_rate": tokens.reduce(
            pc.count_substring(tokens.spellings, "!").to_numpy()
        )
        / word_counts,
        "punctuation_rate": tokens.reduce(punctuation_counts) / word_counts,
        "obfuscation_rate": tokens.reduce(is_obfuscated) / word_counts,
        "obfuscated_hits": tokens.reduce(is_obfuscated & in_lexicon),
    }


def build_feature_matrix(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Build a feature matrix with one row per text."""
    chunks = (
        extract_features(texts[rows], lexicon)
        for rows in chunk_slices(texts, _CHUNK_BYTES)
    )
    return np.concatenate(
        [np.column_stack(list(features.values())) for features in chunks]
    )
