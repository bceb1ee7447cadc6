"""Tests for chat layout selection, template round trips and the loss mask. All chat turns are synthetic."""

import hashlib
import json
import random

import pytest
from pyspark.sql.functions import col, parse_json, struct, to_json

from opsloom.llm.chat_layouts import (
    TURNS_SCHEMA,
    Layout,
    MessagesExtractor,
    normalize_turns,
    extract_field_paths,
    collect_turns,
)
from opsloom.llm.chat_template import (
    ChatTemplate,
    compute_conversation_digests,
    format_chats,
)
from tests.llm.corpus import (
    assert_no_python_udfs,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows

EXCHANGE = [("user", "Q"), ("assistant", "A")]
CASES = [
    (
        {"prompt": "Q", "response": "A", "id": 7, "meta": {"a": [1]}},
        "prompt_response",
        EXCHANGE,
    ),
    (
        {"completion": "A", "prompt": "Q", "system": "S", "messages": None},
        "prompt_completion",
        [("system", "S"), *EXCHANGE],
    ),
    ({"instruction": "Q", "input": "", "output": "A"}, "instruction", EXCHANGE),
    (
        {"instruction": "Add", "input": "1 1", "output": 2},
        "instruction",
        [("user", "Add\n\n1 1"), ("assistant", "2")],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Q"},
                {"from": "gpt", "value": "A"},
            ]
        },
        "speakers",
        EXCHANGE,
    ),
    (
        {"messages": [{"role": "tool", "content": None}, {"content": "x", "n": 1}]},
        "messages",
        [("tool", ""), ("", "x")],
    ),
    (
        {"messages": [{"role": "user", "content": [{"text": "a"}, {"text": "b"}]}]},
        "message_parts",
        [("user", "ab")],
    ),
    ({"prompt": "Q"}, None, None),
    ({"prompt": "Q", "response": "A", "output": "B"}, None, None),
    ([1, 2], None, None),
]


def test_selects_layout_by_fingerprint(spark):
    texts = [*(json.dumps(record) for record, *_ in CASES), None, "", "{not json", "{}"]
    records = spark.createDataFrame(list(enumerate(texts)), "id int, record string")
    normalized = normalize_turns(
        add_conflicting_columns(records, "layout", "turns", "fingerprint")
    )
    assert_no_python_udfs(normalized)
    expected = [case[1:] for case in CASES] + [(None, None)] * 4
    rows = normalized.orderBy("id").collect()
    assert [
        (row.layout, row.turns and list(map(tuple, row.turns))) for row in rows
    ] == expected
    assert all(row.row == row.found == "extra" for row in rows)
    formatted = (
        format_chats(add_conflicting_columns(records, "formatted", "rendered"))
        .orderBy("id")
        .collect()
    )
    assert [row.formatted is None for row in formatted] == [
        layout is None for layout, _ in expected
    ]
    assert (
        formatted[0].formatted
        == "<|turn|>user<|text|>Q</s><|turn|>assistant<|text|>A</s>"
    )


def test_supports_custom_nested_layout(spark):
    record = json.dumps(
        {"log": {"lines": [{"who": {"name": "bot"}, "said": "A"}], "empty": []}, "n": 1}
    )
    records = spark.createDataFrame([(record,)], "body string")
    paths = records.select(extract_field_paths(parse_json("body"), 5)).first()[0]
    assert paths == ["log.lines[].said", "log.lines[].who.name", "n"]
    layout = Layout(
        "log",
        [MessagesExtractor("log.lines", "who.name", "said", {"bot": "assistant"})],
    )
    assert_same_rows(
        normalize_turns(records, "body", [layout]).select("turns"),
        [([("assistant", "A")],)],
    )


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("<|im_start|>", "<|im_sep|>", "<|im_end|>\n", ())],
)
def test_adversarial_text_round_trips_without_marker_injection(spark, template):
    markers = [template.turn_start, template.role_end, template.turn_end]
    partial_markers = [part for marker in markers for part in (marker[:2], marker[2:])]
    fragments = [*markers, *partial_markers, "\\", "[INST]", "$1", "🙂", "\n", "<"]
    rng = random.Random(0)

    def fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    chats = [
        [
            (rng.choice(["user", "assistant", fuzz_text()]), fuzz_text())
            for _ in range(n % 5)
        ]
        for n in range(400)
    ]
    chats.append([("assistant", generate_text(0, 100_000))])
    rendered = spark.createDataFrame(
        [(chat,) for chat in chats], f"turns {TURNS_SCHEMA}"
    )
    rendered = rendered.select(
        "turns", template.render(col("turns")).alias("out")
    ).select("turns", "out.*")
    formatted = col("formatted")
    mask = col("loss_mask")
    for row in rendered.select(
        "*", template.parse(formatted), template.trained_text(formatted, mask)
    ).collect():
        turns, text, _, parsed, loss_text = row
        assert parsed == turns and loss_text == "".join(
            turn.text for turn in turns if turn.role == "assistant"
        )
        assert [text.count(marker) for marker in markers] == [len(turns)] * 3
        assert "[INST]" not in text or not template.reserved


def test_rejects_markers_vulnerable_to_injection():
    with pytest.raises(ValueError, match="markers"):
        ChatTemplate(turn_end="####")


@pytest.mark.parametrize("part_turns", [2, 256])
def test_digests_with_nulls_and_ties_are_independent_of_chunk_size(spark, part_turns):
    ordered_turns = [
        (-1, "system", "S"),
        (0, "user", None),
        (1, "assistant", "A"),
        (1, "assistant", "A"),
    ]
    ordered_turns += [
        (1, "user", "tie"),
        (7, None, "no role"),
        (900, "assistant", "é</s>"),
        (None, "user", "no turn"),
    ]
    rows = [
        (conv_id, *turn) for conv_id in (1, None) for turn in reversed(ordered_turns)
    ]
    turns_df = spark.createDataFrame(
        rows, "conv_id bigint, turn bigint, role string, text string"
    )

    def compute_digests(df):
        messages = (
            col("turns")
            .cast("array<struct<role: string, content: string>>")
            .alias("messages")
        )
        chunks = collect_turns(add_conflicting_columns(df, "part", "turns"), part_turns)
        return compute_conversation_digests(
            format_chats(chunks.withColumn("record", to_json(struct(messages))))
        )

    transcript = "".join(
        f"{role or ''}\n{text or ''}\n" for _, role, text in ordered_turns
    )
    turns_sha, loss_sha = (
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, "AAé</s>")
    )
    length = (
        len(transcript) + len(ordered_turns) * (len("<|turn|><|text|></s>") - 2) + 1
    )
    expected = [
        (conv_id, 8, turns_sha, 7, loss_sha, length, "messages")
        for conv_id in (1, None)
    ]
    assert_same_rows(compute_digests(turns_df), expected)
    assert compute_digests(turns_df.limit(0)).count() == 0
