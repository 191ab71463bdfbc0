"""Render canonical turns as training text with a loss mask, and parse that text back into turns."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby, islice, permutations
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_size,
    col,
    concat,
    concat_ws,
    expr,
    isnull,
    lit,
    regexp_replace,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ferrocast.llm.chat_layouts import LAYOUTS, Layout, canonical_turns

_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "unparsed_parts": pa.int64(),
    }
)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, ``separator``, text, ``closing`` and a newline.

    Roles and texts are escaped by doubling backslashes and inserting one after the first character of any
    marker. No marker remains intact, so content cannot inject a turn, and unescaping restores the original.
    """

    opening: str = "<turn>"
    separator: str = "<text>"
    closing: str = "</turn>"
    trained_roles: Sequence[str] = ("assistant",)

    def __post_init__(self) -> None:
        markers = self.markers
        reserved = {"\\", *(marker[:1] for marker in markers)}
        is_unsafe = any(
            len(marker) < 2 or marker[0] == "\\" or reserved & set(marker[1:])
            for marker in markers
        )
        if is_unsafe or any(
            marker.startswith(other) for marker, other in permutations(markers, 2)
        ):
            raise ValueError(
                "Markers need two characters or more, no backslash, and no way to overlap each other"
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.opening, self.separator, self.closing

    def escape(self, text: Column) -> Column:
        marker_patterns = (
            f"{re.escape(marker[0])}(?={re.escape(marker[1:])})"
            for marker in self.markers
        )
        return regexp_replace(text, "|".join([r"\\", *marker_patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def render(self, chats: DataFrame) -> DataFrame:
        """Add ``text`` and ``loss_spans`` (zero-based start and length, in code points) to rows with ``turns``.

        Each turn of a trained role gets one span covering exactly its escaped text. Null turns produce nulls.
        """
        suffix = self.closing + "\n"

        def escape_turn(turn: Column) -> Column:
            header = concat(
                lit(self.opening), self.escape(turn["role"]), lit(self.separator)
            )
            is_trained = turn["role"].isin(*self.trained_roles)
            return struct(
                header.alias("head"),
                self.escape(turn["text"]).alias("body"),
                is_trained.alias("trained"),
            )

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc["end"] + F.length(turn["head"])
            length = F.length(turn["body"])
            extended_spans = array_append(
                acc["spans"], struct(start.alias("start"), length.alias("length"))
            )
            spans = when(turn["trained"], extended_spans).otherwise(acc["spans"])
            return struct(
                (start + length + len(suffix)).alias("end"), spans.alias("spans")
            )

        initial = expr("struct(0, array())").cast(
            "struct<end:int,spans:array<struct<start:int,length:int>>>"
        )
        lines = transform(
            "text", lambda turn: concat(turn["head"], turn["body"], lit(suffix))
        )
        return chats.withColumn("text", transform("turns", escape_turn)).withColumns(
            {
                "loss_spans": aggregate("text", initial, accumulate_spans)["spans"],
                "text": array_join(lines, ""),
            }
        )

    def parse(self, text: Column) -> Column:
        """Parse rendered text into an array of turns."""

        def parse_turn(line: Column) -> Column:
            role = substr(
                substring_index(line, self.separator, 1), lit(len(self.opening) + 1)
            )
            body = substring_index(line, self.separator, -1)
            return struct(
                self.unescape(role).alias("role"), self.unescape(body).alias("text")
            )

        lines = split(text, re.escape(self.closing) + r"\n")
        return transform(F.filter(lines, lambda line: line != ""), parse_turn)

    def trained_text(self, text: Column, spans: Column) -> Column:
        """Return the concatenated, unescaped text covered by the loss spans."""
        span_texts = transform(
            spans,
            lambda span: self.unescape(substr(text, span["start"] + 1, span["length"])),
        )
        return array_join(span_texts, "")


def format_chats(
    records: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    layouts: Mapping[str, Layout] = LAYOUTS,
) -> DataFrame:
    """Convert each JSON ``record`` to turns and render them, without a shuffle.

    Adds the columns of ``canonical_turns`` and ``ChatTemplate.render``. See ``canonical_turns`` for edge cases.
    """
    return template.render(canonical_turns(records, layouts))


def _compute_digest(conv_id: int | None, parts: Iterator[dict]) -> dict:
    counts = dict.fromkeys(
        ("n_turns", "loss_chars", "formatted_chars", "unparsed_parts"), 0
    )
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    for part in parts:
        turns_hash.update(part["turns"])
        loss_hash.update(part["loss"])
        counts = {name: total + part[name] for name, total in counts.items()}
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **counts,
    }


def _digest_sorted_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    parts = (part for batch in batches for part in batch.to_pylist())
    digests = (
        _compute_digest(*conversation)
        for conversation in groupby(parts, itemgetter("conv_id"))
    )
    while rows := list(islice(digests, 4096)):
        yield pa.RecordBatch.from_pylist(rows, _DIGEST_SCHEMA)


def compute_conversation_digests(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Audit rendered parts (conv_id, part, text, loss_spans) by parsing and hashing their turns and loss text.

    Returns one row per conversation with n_turns, turns_sha256 (over role, newline, text, newline per turn),
    loss_chars, loss_sha256 and formatted_chars. Hashing is sequential, so a conversation's parts are
    streamed in order rather than collected in memory. unparsed_parts counts the parts with null text,
    whose records could not be parsed; those parts are excluded from the other columns.
    """
    parsed = formatted.select(
        "conv_id",
        "part",
        template.parse(col("text")).alias("turns"),
        template.trained_text(col("text"), col("loss_spans")).alias("loss"),
        F.length("text").alias("formatted_chars"),
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    parts = parsed.select(
        "conv_id",
        "part",
        concat_ws("", lines).cast("binary").alias("turns"),
        concat_ws("", "loss").cast("binary").alias("loss"),
        array_size("turns").alias("n_turns"),
        F.length("loss").alias("loss_chars"),
        "formatted_chars",
        isnull("formatted_chars").cast("int").alias("unparsed_parts"),
    ).fillna(0, ["n_turns", "loss_chars", "formatted_chars"])
    sorted_parts = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return sorted_parts.mapInArrow(
        _digest_sorted_batches, from_arrow_schema(_DIGEST_SCHEMA)
    )
