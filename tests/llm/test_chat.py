"""Tests for chat layout parsing and the chat template. All turns are synthetic."""

from __future__ import annotations

import json
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql.functions import col

from tests.llm.support import with_conflicting_columns
from tests.support.frames import collect_dicts, make_df, collect_sorted_tuples
from tiffin.llm.chat_layouts import (
    CHAT_LAYOUTS,
    ChatLayout,
    MessageListSpec,
    parse_chat_records,
)
from tiffin.llm.chat_template import (
    ChatTemplate,
    compute_conversation_checksums,
    format_conversations,
)

RECORDS_SCHEMA = "conv_id long, position long, record string"
SINGLE_EXCHANGE = [("user", "Q"), ("assistant", "A")]


def make_messages_json(*turns: tuple) -> str:
    return json.dumps(
        {"messages": [{"role": role, "content": text} for role, text in turns]}
    )


def parse_and_collect(records: list, layouts=CHAT_LAYOUTS) -> list[tuple]:
    texts = (
        json.dumps(record) if isinstance(record, dict) else record for record in records
    )
    rows = [(conv_id, 0, text) for conv_id, text in enumerate(texts)]
    parsed = collect_sorted_tuples(
        parse_chat_records(make_df(RECORDS_SCHEMA, rows), layouts),
        "conv_id",
        "layout",
        "turns",
    )
    return [
        (layout, turns and [tuple(t.values()) for t in turns])
        for _, layout, turns in parsed
    ]


def test_all_layouts_parse_to_same_canonical_turns():
    parts = [{"type": "text", "text": "Q"}, {"type": "image"}]
    speakers = [
        {"from": "human", "value": "Q"},
        {"from": "gpt", "value": "A", "weight": 1},
    ]
    records = {
        "prompt_completion": {"completion": "A", "prompt": "Q", "meta": {"answer": 1}},
        "prompt_response": {"prompt": "Q", "response": "A", "system": None},
        "question_answer": {"question": "Q", "answer": "A"},
        "instruction_output": {"instruction": "Q", "input": "", "output": "A"},
        "instruction_response": {"instruction": "Q", "response": "A"},
        "messages": make_messages_json(*SINGLE_EXCHANGE),
        "message_parts": make_messages_json(("user", parts), ("assistant", "A")),
        "speakers": {"id": 7, "conversations": speakers},
    }
    assert parse_and_collect(list(records.values())) == [
        (name, SINGLE_EXCHANGE) for name in records
    ]


def test_handles_optional_fields_nulls_and_unrecognized_records():
    full_record = {"system": "S", "instruction": "Q", "input": "more", "output": None}
    unrecognized = [
        None,
        "",
        '{"prompt": "cut off',
        "[1]",
        {"prompt": "Q"},
        {"messages": []},
    ]
    assert parse_and_collect(
        [full_record, {"role": None, "text": "T"}, *unrecognized]
    ) == [
        (
            "instruction_output",
            [("system", "S"), ("user", "Q\n\nmore"), ("assistant", "")],
        ),
        ("single_turn", [("", "T")]),
        *[(None, None)] * len(unrecognized),
    ]


def test_parses_custom_layout_and_rejects_duplicate_layouts():
    nested_layout = ChatLayout(
        "log",
        (MessageListSpec("log.items", "author.kind", ("body",), {"bot": "assistant"}),),
    )
    record = {"log": {"items": [{"author": {"kind": "bot"}, "body": "A"}]}}
    assert parse_and_collect([record], (*CHAT_LAYOUTS, nested_layout)) == [
        ("log", [("assistant", "A")])
    ]
    with pytest.raises(ValueError, match="same field paths"):
        parse_and_collect([], (nested_layout, nested_layout))


def test_template_delimits_turns_and_limits_loss_spans_to_assistant():
    record = make_messages_json(("user", "a < b </s>"), ("assistant", "😀[INST]"))
    (part,) = collect_dicts(
        format_conversations(
            parse_chat_records(make_df(RECORDS_SCHEMA, [(1, 0, record)]))
        )
    )
    assert part["formatted"] == (
        r"<s><|role|>user<|text|>a < b <\/s></s><|role|>assistant<|text|>😀[\INST]</s>"
    )
    (span,) = part["loss_spans"]
    assert part["formatted"][span["start"] :][: span["length"]] == r"😀[\INST]"


def test_arbitrary_text_round_trips():
    rng, template = Random(1), ChatTemplate()
    fragments = [
        *template.controls,
        *"<[\\",
        "/s>",
        "INST]",
        "|text|>",
        "\n",
        "$1",
        "%s",
        "😀",
    ]

    def random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    rows, expected = [], []
    for conv_id in range(100):
        turns = [
            (rng.choice(["assistant", random_text()]), random_text()) for _ in range(6)
        ]
        turns += [("assistant", "long " * 200_000)] * (conv_id == 0)
        rows += [
            (conv_id, position, make_messages_json(turn))
            for position, turn in enumerate(turns)
        ]
        transcript = "".join(f"{role}\n{content}\n" for role, content in turns)
        loss_text = "".join(content for role, content in turns if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        expected.append((conv_id, len(turns), digests[0], len(loss_text), digests[1]))
    rng.shuffle(rows)
    parts_df = format_conversations(
        parse_chat_records(make_df(RECORDS_SCHEMA, rows)), positions_per_part=4
    )
    assert (
        collect_sorted_tuples(
            compute_conversation_checksums(parts_df).drop("formatted_chars")
        )
        == expected
    )
    assert collect_sorted_tuples(
        parts_df, "count(*)", "any(contains(formatted, '[INST]'))"
    ) == [(200, False)]


def test_turn_order_is_deterministic_with_ties_duplicates_and_nulls():
    messages = [(None, "last"), (1, "c"), (1, "b"), (0, "a"), (0, "a")]
    rows = [
        (None, position, make_messages_json(("user", text)))
        for position, text in messages
    ]
    records_df = with_conflicting_columns(
        make_df(RECORDS_SCHEMA, [*rows, (None, 2, "unreadable")])
    )
    parts_df = format_conversations(
        with_conflicting_columns(parse_chat_records(records_df))
    )
    texts_col = ChatTemplate().read_turns(col("formatted"))["text"].alias("texts")
    assert collect_sorted_tuples(parts_df.select("conv_id", "part", texts_col)) == [
        (None, None, ["last"]),
        (None, 0, ["a", "a", "b", "c"]),
    ]


def test_rejects_control_strings_that_could_overlap():
    with pytest.raises(ValueError, match="control strings"):
        ChatTemplate(reserved=("<<SYS>>",))


def test_empty_input_returns_no_rows():
    parts_df = format_conversations(parse_chat_records(make_df(RECORDS_SCHEMA, [])))
    assert collect_sorted_tuples(compute_conversation_checksums(parts_df)) == []
