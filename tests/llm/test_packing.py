"""Tests for sequence packing against a reference best-fit, and for the round trip from sequences to token IDs."""

import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct
from tokenizers import Tokenizer

from ferrocast.llm.packing import BestFitPacker, assemble_sequences, pack_documents
from ferrocast.llm.queries import sequence_packing
from ferrocast.llm.tokens import TextEncoder
from tests.llm.corpus import generate_text, table, with_conflicting_columns
from tests.plans import executed_plan


def tokenizer_path(name="byte_bpe_50k.json"):
    return Path(os.environ["TOKENIZER_DIR"], name)


def encode_texts(path, texts):
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=80), st.integers(1, 6))
def test_bitset_packer_matches_linear_scan_best_fit(lengths, max_open_bins):
    packer = BestFitPacker(20, max_open_bins)
    free_spaces = []
    bin_usage = Counter()
    for length in lengths:
        free = min((free for free in free_spaces if free >= length), default=20)
        if free < 20:
            free_spaces.remove(free)
        if free > length:
            if len(free_spaces) == max_open_bins:
                free_spaces.remove(min(free_spaces))
            free_spaces.append(free - length)
        bin_id, offset = packer.place(length)
        assert offset == 20 - free == bin_usage[bin_id]
        bin_usage[bin_id] += length


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_tokenizer(name, monkeypatch):
    monkeypatch.setattr("ferrocast.llm.tokens._REMEMBERED_BYTES", 60_000)
    rng = random.Random(0)
    whitespace = "   \t\r\n\x85\xa0\N{EM SPACE}\N{LINE SEPARATOR}\N{IDEOGRAPHIC SPACE}"
    fragments = [
        *whitespace,
        *"aZs1.'!é×ßш漢😀\0\x1c\x7f\N{COMBINING ACUTE ACCENT}",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    encoder = TextEncoder(tokenizer_path(name).read_text())
    for _ in range(6):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(400)
        ]
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == encode_texts(
            tokenizer_path(name), texts
        )


def test_packing_round_trip_preserves_tokens_and_order(spark):
    rng = random.Random(0)
    texts = [
        None,
        "",
        " a" * 63,
        " a" * 64,
        " a" * 127,
        "x" * 5000,
        generate_text(rng, 20_000, "east"),
    ]
    texts += [generate_text(rng, rng.randrange(30)) for _ in range(300)]
    rows = [*enumerate(texts), (2, texts[2]), (None, "no id")]
    docs = with_conflicting_columns(
        table(spark, rows, "doc_id int, text string"), "ids", "length", "offset"
    )
    packed_df = pack_documents(
        docs, str(tokenizer_path()), capacity=64, open_bins=16, stream_docs=100
    )
    assert "Exchange" not in executed_plan(packed_df)

    assembled = assemble_sequences(packed_df).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in assembled
    }
    chunks = packed_df.collect()
    chunks_by_doc = defaultdict(dict)
    assert max(map(len, sequences.values())) == 64
    for row in chunks:
        assert row.length == 64 or row.piece == 0
        chunks_by_doc[row.doc_id][row.piece, row.start] = sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    expected = [
        ids + [0] for ids in encode_texts(tokenizer_path(), [text for _, text in rows])
    ]
    assert (
        sum(map(len, sequences.values()))
        == sum(row.length for row in chunks)
        == sum(map(len, expected))
    )
    for (doc_id, _), ids in zip(rows, expected):
        starts = [0, *range((len(ids) - 1) % 64 + 1, len(ids), 64)]
        assert sorted(chunks_by_doc[doc_id]) == list(enumerate(starts))
        assert [
            token
            for _, chunk in sorted(chunks_by_doc[doc_id].items())
            for token in chunk
        ] == ids


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_input_and_empty_texts(spark, texts):
    docs = table(spark, enumerate(texts), "doc_id long, text string")
    packed_df = pack_documents(docs, str(tokenizer_path()), end_id=7)
    assert [row.ids for row in packed_df.collect()] == [b"\7\0\0\0"] * len(texts)


def test_query_packing_efficiency_exceeds_99_percent(spark, sample_dir):
    packed_df = sequence_packing(spark, sample_dir)
    num_tokens, num_sequences = packed_df.agg(
        F.sum("length"), count_distinct("sequence_id")
    ).first()
    assert num_tokens / (2048 * num_sequences) > 0.99
