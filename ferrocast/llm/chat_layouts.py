"""Normalize prompt, instruction and message records with different layouts into canonical turns.

A record's nested field paths, such as ``messages[].role``, are hashed to a schema fingerprint. Each declared
layout covers a known set of fingerprints, so the hash selects the mapping. Everything runs in Spark SQL.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    create_map,
    expr,
    floor,
    from_json,
    get,
    left,
    length,
    lit,
    ltrim,
    nullif,
    octet_length,
    regexp_extract_all,
    row_number,
    schema_of_variant,
    sha2,
    sort_array,
    struct,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

from ferrocast.llm.texts import unnest_columns, nest_columns

# Matches the tokens of a type string such as OBJECT<messages: ARRAY<OBJECT<role: STRING>>>.
_TYPE_TOKEN_PATTERN = r"(?:(?:`[^`]*+`)++|\w+): |\w+<|>|\w+(?:\([\d,]+\))?"

# try_parse_json rejects longer strings; from_json can be configured to accept them.
_MAX_STRING_LENGTH = 20_000_000
_LARGE_JSON_OPTIONS = {
    "maxStringLen": str(2**31 - 1),
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def _parse_json(record: Column) -> Column:
    wrapped = from_json(
        concat(lit("["), record, lit("]")), "array<variant>", _LARGE_JSON_OPTIONS
    )
    return coalesce(
        try_parse_json(record),
        when(octet_length(record) > _MAX_STRING_LENGTH, get(wrapped, 0)),
    )


def _extract_text(value: Column, path: str) -> Column:
    """Extract the text at ``path``, concatenating the values if the path traverses an array."""
    array_path, separator, item_path = path.partition("[].")
    if not separator:
        return try_variant_get(value, f"$.{path}", "string")
    items = try_variant_get(value, f"$.{array_path}", "array<variant>")
    return array_join(transform(items, lambda item: _extract_text(item, item_path)), "")


def _build_turn(role: Column, text: Column) -> Column:
    return struct(
        coalesce(role, lit("")).alias("role"), coalesce(text, lit("")).alias("text")
    )


def _map_lookup(mapping: Mapping[str, str], key: Column) -> Column:
    map_col = create_map(*(lit(x) for entry in mapping.items() for x in entry)).cast(
        "map<string,string>"
    )
    return try_element_at(map_col, key)


@dataclass(frozen=True)
class Turn:
    """One turn with a fixed ``role``: the text at ``path``, then the non-empty ``optional`` texts as paragraphs.

    Without a ``path``, the turn is emitted only if an optional text is non-empty.
    """

    role: str
    path: str | None = None
    optional: tuple[str, ...] = ()

    @property
    def required(self) -> tuple[str, ...]:
        return (self.path,) if self.path else ()

    def read(self, record: Column) -> Column:
        optional_texts = [
            nullif(_extract_text(record, path), lit("")) for path in self.optional
        ]
        text = concat_ws(
            "\n\n",
            *(_extract_text(record, path) for path in self.required),
            *optional_texts,
        )
        turns = array(_build_turn(lit(self.role), text))
        return turns if self.path else F.filter(turns, lambda turn: turn["text"] != "")


@dataclass(frozen=True)
class TurnList:
    """One turn per item of the array at ``path``. Roles are mapped by ``role_names``; unmapped roles are kept.

    If only some items hold an array of content parts instead of a string, the fingerprint includes just ``text``.
    ``parts`` is the path to read in those items.
    """

    path: str
    role: str
    text: str
    role_names: Mapping[str, str] = field(default_factory=dict)
    parts: str | None = None
    optional = ()

    @property
    def required(self) -> tuple[str, ...]:
        return f"{self.path}[].{self.role}", f"{self.path}[].{self.text}"

    def read(self, record: Column) -> Column:
        def parse_turn(item: Column) -> Column:
            role = _extract_text(item, self.role)
            text = coalesce(
                *(_extract_text(item, path) for path in (self.parts, self.text) if path)
            )
            return _build_turn(coalesce(_map_lookup(self.role_names, role), role), text)

        return transform(
            try_variant_get(record, f"$.{self.path}", "array<variant>"), parse_turn
        )


# A layout is an ordered sequence of specs that extract turns from a record.
Layout = Sequence[Turn | TurnList]

_SYSTEM_TURN = Turn("system", optional=("system",))

LAYOUTS: Mapping[str, Layout] = {
    "prompt_completion": (
        _SYSTEM_TURN,
        Turn("user", "prompt"),
        Turn("assistant", "completion"),
    ),
    "question_answer": (
        _SYSTEM_TURN,
        Turn("user", "question.text", ("question.context",)),
        Turn("assistant", "answer.text"),
    ),
    "instruction": (
        _SYSTEM_TURN,
        Turn("user", "instruction", ("input",)),
        Turn("assistant", "output"),
    ),
    "messages": (
        _SYSTEM_TURN,
        TurnList("messages", "role", "content", parts="content[].text"),
    ),
    "message_parts": (_SYSTEM_TURN, TurnList("messages", "role", "content[].text")),
    "speakers": (
        _SYSTEM_TURN,
        TurnList(
            "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
        ),
    ),
}


def field_paths(record: Column) -> Column:
    """Return the sorted paths of all leaf fields in a variant value, with ``[]`` denoting array elements."""

    def consume_token(state: Column, token: Column) -> Column:
        current = state["here"]
        stack = state["opened"]
        paths = state["paths"]
        prefix = when(token == "ARRAY<", concat(current, lit("[]"))).otherwise(
            concat(current, lit("."))
        )
        nested_state = state.withField("here", prefix).withField(
            "opened", array_append(stack, prefix)
        )
        field_path = concat(
            try_element_at(stack, lit(-1)), left(token, length(token) - 2)
        )
        return (
            when(token.endswith(": "), state.withField("here", field_path))
            .when(token.endswith("<"), nested_state)
            .when(
                token == ">",
                state.withField("opened", F.slice(stack, 1, F.size(stack) - 1)),
            )
            .otherwise(
                state.withField("paths", array_append(paths, ltrim(current, lit("."))))
            )
        )

    tokens = regexp_extract_all(schema_of_variant(record), lit(_TYPE_TOKEN_PATTERN), 0)
    initial = expr("struct('', array(), array())").cast(
        "struct<here:string,opened:array<string>,paths:array<string>>"
    )
    return aggregate(
        tokens, initial, consume_token, lambda state: sort_array(state["paths"])
    )


def _path_sets(layout: Layout) -> Iterator[set[str]]:
    required = {path for spec in layout for path in spec.required}
    optional = {path for spec in layout for path in spec.optional}
    for size in range(len(optional) + 1):
        yield from (required.union(subset) for subset in combinations(optional, size))


def _layout_by_fingerprint(layouts: Mapping[str, Layout]) -> dict[str, str]:
    names = {}
    for name, layout in layouts.items():
        for paths in _path_sets(layout):
            fingerprint = hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()
            if names.setdefault(fingerprint, name) != name:
                raise ValueError(
                    f"The layouts {names[fingerprint]} and {name} both cover {sorted(paths)}"
                )
    return names


def canonical_turns(
    records: DataFrame, layouts: Mapping[str, Layout] = LAYOUTS
) -> DataFrame:
    """Parse the JSON ``record`` column and add ``paths``, ``fingerprint``, ``layout`` and ``turns`` (role, text).

    The fingerprint includes only paths that some layout reads, so ids and other metadata do not affect it.
    A record that is null, cannot be parsed by Spark, or has the fields of zero or multiple layouts is
    kept with null layout and turns; use its ``paths`` to declare a new layout. A null role or text becomes
    an empty string. Duplicate rows are preserved, and existing columns with the four names are overwritten.
    """
    known_paths = sorted(
        {
            path
            for layout in layouts.values()
            for paths in _path_sets(layout)
            for path in paths
        }
    )
    fingerprint = sha2(
        array_join(array_intersect("paths", lit(known_paths)), "\n"), 256
    )
    turn_exprs = (
        when(
            col("layout") == name, concat(*(spec.read(col("value")) for spec in layout))
        )
        for name, layout in layouts.items()
    )
    normalized = (
        nest_columns(records, value=_parse_json(col("record")))
        .withColumn("paths", field_paths(col("value")))
        .withColumn("fingerprint", fingerprint)
        .withColumn(
            "layout", _map_lookup(_layout_by_fingerprint(layouts), col("fingerprint"))
        )
        .withColumn("turns", coalesce(*turn_exprs))
    )
    return unnest_columns(normalized, "paths", "fingerprint", "layout", "turns")


def collect_turns(
    df: DataFrame, turns_per_part: int = 256, bytes_per_part: int = 2**22
) -> DataFrame:
    """Aggregate a table with one row per turn (conv_id, turn, role, text) into (conv_id, part, turns).

    A part holds at most ``turns_per_part`` turns and ``bytes_per_part`` bytes of roles and texts; an oversized
    turn is not split and gets its own part. This distributes a very long conversation across many rows
    and tasks; parts sort in turn order. Null turn numbers sort last, ties are broken by role and text,
    and duplicate rows produce duplicate turns. A null role or text becomes an empty string, and rows with
    a null id form one conversation.
    """
    position = coalesce(col("turn").cast("long"), lit(2**63 - 1))
    entries = df.select(
        "conv_id",
        floor(position / turns_per_part).alias("span"),
        struct(
            position.alias("position"),
            _build_turn(col("role"), col("text")).alias("turn"),
        ).alias("entry"),
    )
    # Turn numbers may repeat and texts may be long, so a span can overflow into additional parts.
    window = (
        Window.partitionBy("conv_id", "span")
        .orderBy("entry")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    row_index = row_number().over(window) - 1
    turn_bytes = octet_length("entry.turn.role").cast("long") + octet_length(
        "entry.turn.text"
    )
    # Summing the start and end offset buckets isolates any turn that crosses a multiple of bytes_per_part.
    byte_bucket = floor((col("end") - turn_bytes) / bytes_per_part) + floor(
        col("end") / bytes_per_part
    )
    return (
        entries.withColumns({"place": row_index, "end": F.sum(turn_bytes).over(window)})
        .withColumn("overflow", floor(col("place") / turns_per_part) + byte_bucket)
        .groupBy("conv_id", "span", "overflow")
        .agg(sort_array(collect_list("entry"))["turn"].alias("turns"))
        .select("conv_id", struct("span", "overflow").alias("part"), "turns")
    )
