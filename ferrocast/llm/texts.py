"""Column and Arrow helpers for tables of full document texts."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_count,
    struct,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: Column | str = "text") -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(text), lit(""))


def word_count(text: Column | str = "text") -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def nest_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest all input columns in the ``row`` struct to avoid name collisions, then add ``columns``."""
    return df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )


def unnest_columns(df: DataFrame, *result_cols: str) -> DataFrame:
    """Restore the columns nested by ``nest_columns`` and append ``result_cols``, replacing any with the same name."""
    passthrough_cols = (
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    )
    return df.select(
        *(col("row")[name].alias(name) for name in passthrough_cols), *result_cols
    )


def chunk_slices(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Yield batch slices of about ``chunk_bytes`` to bound task memory. Individual texts are never split."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    split_indices = np.flatnonzero(np.diff(end_offsets // chunk_bytes)) + 1
    for start, stop in pairwise([0, *split_indices.tolist(), len(texts)]):
        yield slice(start, stop)
        # Workers are reused across tasks, so Arrow's memory pool would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and their start offsets followed by the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a string or binary Arrow array without copying the bytes. This is the inverse of ``byte_view``."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)
