"""Bloom filters that prune non-matching rows before a join's shuffle.

Once the other side of a join is too large to broadcast, Spark shuffles every row. A Bloom filter of that
side's keys has a bounded size, so it can always be broadcast. It has no false negatives; more keys only
raise the false positive rate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Filter size in 64-bit words: enough to reject most non-matching rows for up to a few million keys.
_BLOOM_FILTER_WORDS = 2**18


def keep_bloom_matches(
    df: DataFrame, key: Sequence[Column | str], build_keys: DataFrame
) -> DataFrame:
    """Keep the rows whose ``key`` occurs in ``build_keys``, plus any false positives.

    Nulls match. The columns of ``build_keys`` must have the same order and types as ``key``.
    """
    return _probe_bloom_filter(df, key, build_keys, "left_semi")


def drop_bloom_matches(
    df: DataFrame, key: Sequence[Column | str], build_keys: DataFrame
) -> DataFrame:
    """Return exactly the rows that ``keep_bloom_matches`` filters out."""
    return _probe_bloom_filter(df, key, build_keys, "left_anti")


def _probe_bloom_filter(
    df: DataFrame, key: Sequence[Column | str], build_keys: DataFrame, how: str
) -> DataFrame:
    word_index, mask = _hash_to_word_and_mask(build_keys.columns)
    bloom_filter = build_keys.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    word_index, mask = _hash_to_word_and_mask(key)
    return df.join(
        broadcast(bloom_filter),
        (col("_word") == word_index) & (mask.bitwiseAND(bitwise_not("_bits")) == 0),
        how,
    )


def _hash_to_word_and_mask(key: Sequence[Column | str]) -> tuple[Column, Column]:
    key_hash = xxhash64(*key)
    bit_offsets = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (32, 48)
    )
    first_mask, second_mask = (
        call_function("shiftleft", lit(1).cast("long"), offset)
        for offset in bit_offsets
    )
    return pmod(key_hash, lit(_BLOOM_FILTER_WORDS)), first_mask.bitwiseOR(second_mask)
