"""Tests for layout detection and lossless round-tripping of formatted conversations. All turns are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from rebuy.llm.chat import ChatTemplate, format_conversations
from rebuy.llm.chat_layouts import MessageTurns, to_json_record, normalize_turns
from tests.llm.support import uses_python_worker, table, with_conflicting_columns

RECORDS_SCHEMA = "conv_id long, record string"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
EXCHANGE = [("user", "Hi"), ("assistant", "Hello")]


def _read_back(spark, rows, template=ChatTemplate(), **options):
    records = with_conflicting_columns(
        table(spark, rows, TURNS_SCHEMA), "turns", "part", "chars"
    )
    turns = normalize_turns(records, to_json_record("role", "text"))
    parts = format_conversations(turns, "turn", template, **options)
    assert not uses_python_worker(turns) and not uses_python_worker(parts)
    formatted = F.col("formatted")
    parsed_columns = {
        "turns": template.parse(formatted),
        "trained": template.masked_texts(formatted, F.col("loss_spans")),
    }
    return parts.withColumns(parsed_columns).orderBy("conv_id", "part").collect()


def test_detects_each_layout_ignoring_extra_fields(spark):
    messages = [
        {"role": role, "content": text, "rating": {"stars": 5}}
        for role, text in EXCHANGE
    ]
    speakers = [{"from": "human", "value": "Hi"}, {"from": "gpt", "value": "Hello"}]
    addition_turns = [("user", "Add\n\n1 2"), ("assistant", "3")]
    cases = [
        ({"id": 1, "messages": messages}, "messages", EXCHANGE),
        (
            {"system": "Be brief", "conversations": speakers},
            "speakers",
            [("system", "Be brief"), *EXCHANGE],
        ),
        (
            {"output": "Hello", "input": "", "instruction": "Hi"},
            "instruction_output",
            EXCHANGE,
        ),
        (
            {"instruction": "Add", "input": "1 2", "output": 3},
            "instruction_output",
            addition_turns,
        ),
        (
            {"instruction": "Hi", "response": "Hello", "system": None},
            "instruction_response",
            EXCHANGE,
        ),
        (
            {"prompt": "Hi", "completion": "Hello", "meta": {"answer": 1}},
            "prompt_completion",
            EXCHANGE,
        ),
        (
            {"question": "Hi", "answer": None},
            "question_answer",
            [("user", "Hi"), ("assistant", "")],
        ),
        (
            {"messages": [{"role": "user"}, None, {"content": "Hi"}]},
            "messages",
            [("user", ""), ("", ""), ("", "Hi")],
        ),
        ({"messages": "not a list"}, None, None),
        ({"prompt": "Hi"}, None, None),
        ([1, 2], None, None),
    ]
    records = [*(json.dumps(record) for record, _, _ in cases), "{broken", "", None]
    actual = (
        normalize_turns(table(spark, enumerate(records), RECORDS_SCHEMA))
        .orderBy("conv_id")
        .collect()
    )
    assert [(row.layout, row.turns) for row in actual] == [
        case[1:] for case in cases
    ] + [(None, None)] * 3


def test_supports_custom_nested_layout(spark):
    record = {
        "log": {
            "lines": [
                {"by": {"name": "me"}, "said": "Hi"},
                {"by": {"name": "assistant"}, "said": "Hello"},
            ]
        }
    }
    layouts = {"log": [MessageTurns("by.name", "said", "log.lines", {"me": "user"})]}
    turns = normalize_turns(
        table(spark, [(1, json.dumps(record))], RECORDS_SCHEMA), layouts=layouts
    )
    assert format_conversations(turns).collect() == [
        (
            1,
            0,
            "<turn>user<text>Hi</turn>\n<turn>assistant<text>Hello</turn>\n",
            [(47, 52)],
            True,
        )
    ]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[|start|]", "[|says|]", "$end")]
)
def test_round_trips_text_containing_template_markers(spark, template):
    rng = random.Random(1)
    fragments = [
        "<turn>",
        "<text>",
        "</turn>",
        "/turn>",
        "[|says|]",
        "$end",
        "$1",
        "\N{BYTE ORDER MARK}",
        *'\\\\<\n😀"\0a',
    ]

    def random_turn():
        text = "".join(rng.choices(fragments, k=rng.randint(0, 9)))
        return rng.choice(["user", "assistant", "odd<text>\\"]), text

    conversations = [[random_turn() for _ in range(9)] for _ in range(40)]
    conversations.append([("assistant", "long \\ " * 100_000)])
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in enumerate(conversations)
        for i, turn in enumerate(turns)
    ]
    parts = _read_back(spark, rng.sample(rows, len(rows)), template)
    assert [part.turns for part in parts] == conversations
    assert [part.trained for part in parts] == [
        [text for role, text in turns if role == "assistant"] for turns in conversations
    ]
    assert all(
        part.formatted.count(template.after_text) == len(part.turns) for part in parts
    )


def test_orders_nulls_ties_and_duplicates_deterministically(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 5, "user", "b"),
        *[(1, 5, "user", "a")] * 2,
        (1, -1, None, None),
    ]
    parts = _read_back(spark, [*rows, (None, 0, "user", "no id")])
    assert [part.turns for part in parts] == [
        [("user", "no id")],
        [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "last")],
    ]


def test_splits_long_conversation_at_turn_boundaries(spark, many_slices):
    conversation = [(i, "assistant", f"turn {i}") for i in range(300)] + [
        (300, "user", "again")
    ] * 50
    parts = _read_back(
        spark,
        [(None, *turn) for turn in conversation] + [(1, 0, "user", "short")],
        part_chars=500,
    )
    assert parts.pop().turns == [("user", "short")]
    assert [turn for part in parts for turn in part.turns] == [
        turn[1:] for turn in conversation
    ]
    assert [part.part for part in parts] == list(range(len(parts))) and max(
        len(part.formatted) for part in parts
    ) < 540


def test_handles_empty_input_and_rejects_ambiguous_template(spark):
    assert _read_back(spark, []) == []
    with pytest.raises(ValueError):
        ChatTemplate(before_role="### ")
