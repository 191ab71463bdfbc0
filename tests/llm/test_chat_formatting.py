"""Tests for chat layout detection, rendering and round-trip parsing. All chat turns are synthetic."""

import hashlib
import json
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ferrocast.llm.chat_layouts import (
    LAYOUTS,
    Turn,
    TurnList,
    canonical_turns,
    collect_turns,
)
from ferrocast.llm.chat_templates import (
    ChatTemplate,
    compute_conversation_digests,
    format_chats,
)
from tests.llm.corpus import table, with_conflicting_columns
from tests.plans import executed_plan

CONVERSATION = [("user", "hi"), ("assistant", "yo")]
PARTS = [{"type": "text", "text": "h"}, {"type": "text", "text": "i"}]

RECORDS = [
    ({"prompt": "hi", "completion": "yo"}, "prompt_completion", CONVERSATION),
    (
        {"completion": "yo", "prompt": "hi", "meta": {"a: b>": [1.5], "`": None}},
        "prompt_completion",
        CONVERSATION,
    ),
    (
        {"prompt": None, "completion": 7, "system": ""},
        "prompt_completion",
        [("user", ""), ("assistant", "7")],
    ),
    (
        {"instruction": "hi", "output": "yo", "system": "be"},
        "instruction",
        [("system", "be"), *CONVERSATION],
    ),
    (
        {"instruction": "a", "input": "b", "output": "yo"},
        "instruction",
        [("user", "a\n\nb"), CONVERSATION[1]],
    ),
    (
        {"question": {"text": "hi"}, "answer": {"text": "yo"}},
        "question_answer",
        CONVERSATION,
    ),
    (
        {"messages": [{"role": "tool", "content": "x"}, {"role": None}]},
        "messages",
        [("tool", "x"), ("", "")],
    ),
    (
        {"messages": [{"role": "user", "content": PARTS}]},
        "message_parts",
        CONVERSATION[:1],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "hi"},
                {"from": "gpt", "value": "yo"},
            ]
        },
        "speakers",
        CONVERSATION,
    ),
    (
        {"prompt": "hi", "completion": "yo", "instruction": "a", "output": "b"},
        None,
        None,
    ),
    ({"outer": {"prompt": "hi", "completion": "yo"}, "grid": [[{"x": 1}]]}, None, None),
    ({}, None, None),
]


def test_detects_each_layout_from_field_paths(spark):
    texts = [
        *(json.dumps(record) for record, _, _ in RECORDS),
        "{cut short",
        "",
        None,
        None,
    ]
    records_df = with_conflicting_columns(
        table(spark, enumerate(texts), "id int, record string"),
        "value",
        "layout",
        "turns",
        "text",
    )
    formatted_df = format_chats(records_df.coalesce(1))
    rows = sorted(formatted_df.collect())
    expected = [(layout, turns) for _, layout, turns in RECORDS] + [(None, None)] * 4
    assert [(row.layout, row.turns) for row in rows] == expected
    assert rows[0].fingerprint == rows[1].fingerprint != rows[2].fingerprint
    assert rows[10].paths == ["grid[][].x", "outer.completion", "outer.prompt"]
    assert rows[0].text == "<turn>user<text>hi</turn>\n<turn>assistant<text>yo</turn>\n"
    assert (rows[0].loss_spans, rows[0].value, rows[-1].text) == (
        [(47, 2)],
        "extra",
        None,
    )
    assert not [
        operator
        for operator in ("Exchange", "Python")
        if operator in executed_plan(formatted_df)
    ]


def test_accepts_custom_layout_and_rejects_overlapping_layouts(spark):
    layouts = {"log": [TurnList("log.lines", "who.name", "said", {"bot": "assistant"})]}
    records_df = table(
        spark,
        [('{"log": {"lines": [{"who": {"name": "bot"}, "said": "yo"}]}}',)],
        "record string",
    )
    assert canonical_turns(records_df, layouts).first().turns == CONVERSATION[1:]
    with pytest.raises(ValueError, match="both cover"):
        canonical_turns(
            records_df,
            {**LAYOUTS, "again": [Turn("a", "prompt"), Turn("b", "completion")]},
        )


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[INST]", "(*)", "$END.")]
)
def test_arbitrary_text_round_trips_without_turn_injection(spark, template):
    rng = random.Random(0)
    fragments = [
        *template.markers,
        *(marker[:2] for marker in template.markers),
        "$1",
        *"\\\\\n\r😀é\0a",
    ]

    def generate_fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    chats = [
        [
            (rng.choice(["assistant", generate_fuzz_text()]), generate_fuzz_text())
            for _ in range(rng.randrange(5))
        ]
        for _ in range(300)
    ]
    chats.append([("assistant", "long </turn> " * 100_000)])
    rendered_df = template.render(
        table(spark, zip(chats), "turns array<struct<role:string,text:string>>")
    )
    text = col("text")
    parsed_df = rendered_df.select(
        "turns",
        "text",
        template.parse(text),
        template.trained_text(text, col("loss_spans")),
    )
    for turns, formatted, parsed, loss_text in parsed_df.collect():
        assert parsed == turns
        assert loss_text == "".join(
            turn.text for turn in turns if turn.role == "assistant"
        )
        assert [formatted.count(marker) for marker in template.markers] == [
            len(turns)
        ] * 3


@pytest.mark.parametrize(
    "markers", [("<a>", "\n", "</a>"), ("<a", "<ab", "</a>"), ("###", ": ", "</s>")]
)
def test_rejects_markers_that_cannot_be_escaped(markers):
    with pytest.raises(ValueError):
        ChatTemplate(*markers)


def test_long_conversation_is_split_into_parts_and_hashed_in_order(spark):
    long_conversation = [
        (1, turn, ("user", "assistant")[turn % 2], f"line {turn}")
        for turn in range(-3, 50)
    ]
    edge_case_turns = [
        *((None, 0, "assistant", text) for text in "abbbcdefg"),
        (None, 0, "user", None),
        (None, None, None, "z"),
    ]
    turns_df = table(
        spark,
        [*long_conversation, *edge_case_turns][::-1],
        "conv_id long, turn long, role string, text string",
    )
    parts_df = collect_turns(
        with_conflicting_columns(turns_df, "part", "turns"), turns_per_part=4
    )
    assert parts_df.agg(F.max(F.size("turns"))).first()[0] == 4

    digests = {
        row.conv_id: row
        for row in compute_conversation_digests(
            ChatTemplate().render(parts_df)
        ).collect()
    }
    for conv_id, turns in {1: long_conversation, None: edge_case_turns}.items():
        transcript = "".join(
            f"{role or ''}\n{text or ''}\n" for _, _, role, text in turns
        )
        loss_text = "".join(text for _, _, role, text in turns if role == "assistant")
        transcript_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        assert digests[conv_id][1:5] == (
            len(turns),
            transcript_digest,
            len(loss_text),
            loss_digest,
        )


def test_splits_parts_by_byte_size_and_keeps_oversized_turns_intact(spark):
    # Synthetic turns.
    texts = ["é" * size for size in (5, 5, 20, 30, 400, 0, 1, 48, 48, 3, 3, 3, 3, 3, 3)]
    turns = [(1, turn, "user", text) for turn, text in enumerate(texts)]
    turns_df = table(
        spark, turns[::-1], "conv_id long, turn long, role string, text string"
    )
    parts = [
        row.turns
        for row in sorted(collect_turns(turns_df, bytes_per_part=100).collect())
    ]
    assert [turn.text for part in parts for turn in part] == texts
    sizes = [
        sum(len((turn.role + turn.text).encode()) for turn in part)
        for part in parts
        if len(part) > 1
    ]
    assert sizes and max(sizes) <= 100


def test_parses_very_long_turn_and_counts_unparsed_parts(spark):
    # Synthetic records; one is intentionally truncated.
    answer = "a" * 21_000_000
    short_record, long_record = (
        json.dumps({"prompt": "hi", "completion": text}) for text in ("yo", answer)
    )
    rows = [
        (1, 0, long_record),
        (2, 0, short_record),
        (2, 1, short_record[:-3]),
        (2, 2, "{}"),
    ]
    records_df = table(
        spark, rows, "conv_id long, part long, record string"
    ).repartition(1)
    complete, partial = sorted(
        compute_conversation_digests(format_chats(records_df)).collect()
    )
    assert (complete.n_turns, complete.unparsed_parts) == (2, 0)
    assert complete.loss_sha256 == hashlib.sha256(answer.encode()).hexdigest()
    assert (partial.n_turns, partial.unparsed_parts) == (2, 2)


def test_empty_input_returns_no_digests(spark):
    assert compute_conversation_digests(
        format_chats(table(spark, [], "conv_id long, part long, record string"))
    ).isEmpty()


def test_parses_record_with_mixed_plain_and_multipart_messages(spark):
    # Synthetic conversation.
    parts = [
        {"type": "text", "text": "What is "},
        {"type": "image"},
        {"type": "text", "text": "this?"},
    ]
    contents = [
        ("system", "Be brief."),
        ("user", parts),
        ("assistant", '[{"text": "a list"}]'),
        ("user", None),
    ]
    record = json.dumps(
        {"messages": [{"role": role, "content": content} for role, content in contents]}
    )
    (row,) = canonical_turns(table(spark, [(record,)], "record string")).collect()
    assert row.layout == "messages"
    assert [turn.text for turn in row.turns] == [
        "Be brief.",
        "What is this?",
        '[{"text": "a list"}]',
        "",
    ]
