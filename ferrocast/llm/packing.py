"""Pack tokenized documents into training sequences using bounded-space online best-fit bin packing."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    struct,
    xxhash64,
)

from ferrocast.llm.broadcasts import broadcast_model
from ferrocast.llm.texts import chunk_slices, from_bytes, text_or_empty
from ferrocast.llm.tokens import TextEncoder
from ferrocast.storage.files import SharedPath

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"
_CHUNK_BYTES = 4 * 1024 * 1024
_SEQUENCES_PER_STREAM = 2**33


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


class BestFitPacker:
    """Best-fit packer that keeps at most ``max_open_bins`` bins open by closing the fullest (Csirik and Johnson, 2001).

    Free space is tracked in a bitmask where bit f is set if an open bin has exactly f free slots. The best fit
    for an item is the lowest set bit at or above its length, and the fullest bin is the lowest set bit overall.
    """

    def __init__(
        self, capacity: int, max_open_bins: int, first_bin_id: int = 0
    ) -> None:
        self.capacity = capacity
        self.limit = max_open_bins
        self._numbers = count(first_bin_id)
        self._free_spaces = 0
        self._by_free_space = defaultdict(list)
        self._open = 0

    def place(self, length: int) -> tuple[int, int]:
        """Permanently assign an item to a bin and return the bin id and the item's offset within it."""
        if fit_mask := self._free_spaces >> length:
            free_space = length + _lowest_set_bit(fit_mask)
            bin_id = self._remove(free_space)
        else:
            free_space = self.capacity
            bin_id = next(self._numbers)
        if free_space > length:
            if self._open == self.limit:
                self._remove(_lowest_set_bit(self._free_spaces))
            self._add(free_space - length, bin_id)
        return bin_id, self.capacity - free_space

    def _add(self, free_space: int, bin_id: int) -> None:
        self._by_free_space[free_space].append(bin_id)
        self._free_spaces |= 1 << free_space
        self._open += 1

    def _remove(self, free_space: int) -> int:
        bin_ids = self._by_free_space[free_space]
        if len(bin_ids) == 1:
            self._free_spaces ^= 1 << free_space
        self._open -= 1
        return bin_ids.pop()


def _split_and_pack(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    doc_lengths: np.ndarray,
    packer: BestFitPacker,
) -> pa.RecordBatch:
    """Split documents, given as concatenated ``token_ids`` and ``doc_lengths``, into pieces and assign each to a bin."""
    piece_counts = -(-doc_lengths // packer.capacity)
    doc_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_idx = (
        np.arange(len(doc_idx)) - (np.cumsum(piece_counts) - piece_counts)[doc_idx]
    )
    piece_ends = (
        doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * packer.capacity
    )
    piece_lengths = np.minimum(piece_ends, packer.capacity)

    longest_first = np.argsort(-piece_lengths, kind="stable")
    placements = np.empty((len(doc_idx), 2), np.int64)
    placements[longest_first] = [
        packer.place(length) for length in piece_lengths[longest_first].tolist()
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_ends - piece_lengths,
            "length": piece_lengths,
            "ids": from_bytes(
                token_ids.astype("<u4", copy=False),
                4 * np.r_[0, np.cumsum(piece_lengths)],
                pa.binary(),
            ),
            "sequence_id": placements[:, 0],
            "offset": placements[:, 1],
        }
    )


def _pack_stream(
    batches: Iterator[pa.RecordBatch],
    encoder: TextEncoder,
    packer: BestFitPacker,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in chunk_slices(batch["text"], _CHUNK_BYTES):
            token_ids, offsets = encoder.encode(batch["text"][row_slice])
            doc_lengths = np.diff(offsets).astype(np.int64) + 1
            yield _split_and_pack(
                batch["doc_id"][row_slice],
                np.insert(token_ids, offsets[1:], end_id),
                doc_lengths,
                packer,
            )


def pack_documents(
    docs_df: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    end_id: int = 0,
    open_bins: int = 2048,
    stream_docs: int = 4096,
) -> DataFrame:
    """Tokenize ``docs_df`` (doc_id, text) and pack the documents into sequences of at most ``capacity`` tokens.

    ``end_id`` is appended to each document's token ids. Only documents that exceed the capacity are split,
    with the remainder first, followed by full-length pieces. Returns one row per piece: doc_id, piece, start
    and length within the document, ids (little-endian 32-bit), and the assigned sequence_id and offset.

    Each partition is packed independently with up to ``open_bins`` open bins, so no shuffle is needed.
    Partitions are coalesced to average ``stream_docs`` documents and sorted by hash to make task retries
    deterministic. Within each chunk of a few megabytes, pieces are packed longest first.

    A null or empty text encodes to just ``end_id``. Duplicate rows are packed separately, null ids are kept,
    ties go to the most recently used bin, and other columns are ignored. Empty input yields no pieces.
    """
    if capacity < 1 or open_bins < 1:
        raise ValueError("capacity and open_bins must be positive")
    spark = docs_df.sparkSession
    encoder_broadcast = broadcast_model(
        spark, TextEncoder(SharedPath(spark, tokenizer_file).read_text())
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = BestFitPacker(
            capacity, open_bins, TaskContext.get().partitionId() * _SEQUENCES_PER_STREAM
        )
        return _pack_stream(batches, encoder_broadcast.value, packer, end_id)

    return (
        docs_df.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
        .coalesce(max(docs_df.count() // stream_docs, 1))
        .sortWithinPartitions(xxhash64("doc_id"), "doc_id", "text")
        .mapInArrow(pack_partition, _PIECE_SCHEMA)
    )


def assemble_sequences(pieces_df: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per sequence, with its token ids and its pieces' doc_ids and offsets."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    return (
        pieces_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
