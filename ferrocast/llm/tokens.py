"""Batch tokenization of full texts using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ferrocast.llm.texts import byte_view, from_bytes

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_REMEMBERED_BYTES = 32 * 1024 * 1024
_WORD_BATCH_SIZE = 2048


def _splits_on_word_boundaries(config: dict) -> bool:
    """Return whether the tokenizer splits on word boundaries before merging, as plain byte-level BPE does."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and config["normalizer"] is None
        and all(token["special"] for token in config["added_tokens"])
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the positions between adjacent bytes where the byte-level regex is guaranteed to split.

    It always splits between an ASCII letter and an ASCII non-letter, and before a space or newline that
    follows printable ASCII or a two-byte character from U+00C0 onwards, none of which is whitespace.
    """
    is_letter = (data | 0x20) - ord("a") < 26
    is_printable = data - ord("!") <= ord("~") - ord("!")
    is_printable[1:] |= data[:-1] >= 0xC3
    next_bytes = data[1:]
    next_is_whitespace = (next_bytes == ord(" ")) | (next_bytes == ord("\n"))
    return (is_letter[:-1] & ~is_letter[1:] & (next_bytes < 0x80)) | (
        is_printable[:-1] & next_is_whitespace
    )


class TextEncoder:
    """A caching encoder that produces the same token ids as the underlying tokenizer.

    Most words recur, so their token ids are cached up to a fixed memory limit. No special tokens
    are added, and any that appear literally in the input are encoded as ordinary text.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json
        self._by_word = _splits_on_word_boundaries(json.loads(tokenizer_json))
        self._tokenizer = None
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, and each text's start offset followed by the final end offset."""
        data, text_offsets = byte_view(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word:
            is_boundary[1:-1] = _find_word_boundaries(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pc.dictionary_encode(from_bytes(data, word_offsets, pa.string()))
        ids = self._ids_of(words.dictionary).take(words.indices)
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            # Frequent words tend to be cached first, so evict the newer half.
            self._words, self._ids = (
                cached[: len(cached) // 2] for cached in (self._words, self._ids)
            )
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        encoded = (
            self._tokenize(misses[start : start + _WORD_BATCH_SIZE])
            for start in range(0, len(misses), _WORD_BATCH_SIZE)
        )
        self._words, self._ids = pa.concat_arrays(
            [self._words, misses]
        ), pa.concat_arrays([self._ids, *encoded])
        return self._ids.take(cache_indices)

    def _tokenize(self, words: pa.Array) -> pa.ListArray:
        if self._tokenizer is None:
            # Disable tokenizer parallelism because Spark allocates one core per task.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.encode_special_tokens = True
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        encodings = self._tokenizer.encode_batch_fast(
            words.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
