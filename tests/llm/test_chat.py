"""Tests for chat formatting and parsing. All turns are synthetic."""

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import col

from ridgepole.llm.chat import ChatTemplate, audit_chats, format_chats
from tests.llm.samples import collect_by_key, get_physical_plan, with_extra_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
CUSTOM_TEMPLATE = ChatTemplate(
    "<|open|>", "<|says|>", "<|and|>", "<|close|>\n", ("$.(x)",), ("assistant", "tool")
)


def test_merges_adjacent_same_role_turns_and_limits_loss_to_assistant_text(
    spark, scratch
):
    rows = [
        (1, 3, "assistant", "😀"),
        (1, 0, "user", "Hi </s>"),
        (1, 2, "assistant", "Yes"),
        (1, 1, "user", None),
    ]
    formatted_df = format_chats(
        with_extra_columns(
            spark.createDataFrame(rows, TURNS_SCHEMA), "key", "part", "turns"
        ),
        scratch,
    )
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(formatted_df))
    (row,) = formatted_df.collect()
    assert (
        row.text
        == r"<s>user<|text|>Hi <\/s><|more|></s><s>assistant<|text|>Yes<|more|>😀</s>"
    )
    assert [tuple(span) for span in row.loss_spans] == [(55, 58), (66, 67)]
    assert (row.part, row.n_turns, row.n_messages) == (0, 4, 2)


@pytest.mark.parametrize(
    "template", [ChatTemplate(), CUSTOM_TEMPLATE], ids=["default", "other"]
)
def test_adversarial_texts_and_roles_round_trip(spark, scratch, template):
    rng = random.Random(4)
    fragments = [
        part
        for control in template.controls
        for part in (control, control[0], control[1:], control[:-1])
    ]
    fragments += ["\\", "\n", "é😀"]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    roles = ["user", "assistant", "assistant", "tool"]
    chats = {
        n: [
            (rng.choice([*roles, random_text()]), random_text())
            for _ in range(rng.randint(1, 7))
        ]
        for n in range(300)
    }
    rows = [
        (n, turn_index, *turn)
        for n, turns in chats.items()
        for turn_index, turn in enumerate(turns)
    ]
    formatted_df = format_chats(
        spark.createDataFrame(rng.sample(rows, len(rows)), TURNS_SCHEMA),
        scratch,
        template,
    )
    text_col = col("text")
    spans_col = col("loss_spans")
    parsed_df = formatted_df.withColumns(
        {
            "turns": template.read_turns(text_col),
            "loss": template.read_loss_texts(text_col, spans_col),
        }
    )
    for row in parsed_df.collect():
        turns = chats.pop(row.conv_id)
        assert list(map(tuple, row.turns)) == turns
        assert row.loss == [text for role, text in turns if role in template.loss_roles]
        assert row.text.count(template.start) == row.n_messages
        assert not any(control in row.text for control in template.reserved)
    assert not chats


def test_null_and_duplicate_turns_are_ordered_deterministically(spark, scratch):
    rows = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, 1, "user", "a"),
    ]
    rows += [(None, 0, None, None), (2, 0, "assistant", "x" * 2_000_000)]
    audits_by_id = collect_by_key(
        audit_chats(format_chats(spark.createDataFrame(rows, TURNS_SCHEMA), scratch))
    )
    expected_lines = b"\n\nuser\na\nuser\na\nuser\nb\nuser\nlast\n"
    assert audits_by_id[None][1:5] == (
        5,
        hashlib.sha256(expected_lines).hexdigest(),
        0,
        hashlib.sha256().hexdigest(),
    )
    assert audits_by_id[2][3:5] == (
        2_000_000,
        hashlib.sha256(b"x" * 2_000_000).hexdigest(),
    )


def test_splits_conversation_by_max_turns_without_data_loss(
    spark, scratch, uncoalesced
):
    rows = [
        (1, n // 30, "assistant" if n % 3 else "user", f"line {n % 7}")
        for n in range(95)
    ] + [(2, 0, "user", "x")]
    turns_df = spark.createDataFrame(rows, TURNS_SCHEMA)
    split_df = format_chats(turns_df, scratch, max_turns=10)
    part_sizes = sorted(
        map(tuple, split_df.select("conv_id", "part", "n_turns").collect())
    )
    assert part_sizes == [*((1, part, 10) for part in range(9)), (1, 9, 5), (2, 0, 1)]
    digests = [
        sorted(row[:5] for row in audit_chats(chats_df).collect())
        for chats_df in (split_df, format_chats(turns_df, scratch))
    ]
    assert digests[0] == digests[1]


def test_splits_conversation_with_long_turns_by_max_bytes(spark, scratch):
    texts_by_id = {1: ["é" * 20] * 5, 2: ["x" * 300, None, "y"], None: ["z" * 50] * 2}
    rows = [
        (conv_id, turn_index, "assistant", text)
        for conv_id, texts in texts_by_id.items()
        for turn_index, text in enumerate(texts)
    ]
    turns_df = spark.createDataFrame(rows, TURNS_SCHEMA)
    split_df = format_chats(turns_df, scratch, max_bytes=100)
    part_sizes = {(row.conv_id, row.part): row.n_turns for row in split_df.collect()}
    assert part_sizes == {
        (1, 0): 2,
        (1, 1): 2,
        (1, 2): 1,
        (2, 0): 1,
        (2, 1): 1,
        (2, 2): 1,
        (None, 0): 2,
    }
    digests = [
        {row[:5] for row in audit_chats(chats_df).collect()}
        for chats_df in (split_df, format_chats(turns_df, scratch))
    ]
    assert digests[0] == digests[1]


def test_empty_input_returns_no_chats(spark, scratch):
    assert audit_chats(
        format_chats(spark.createDataFrame([], TURNS_SCHEMA), scratch)
    ).isEmpty()


@pytest.mark.parametrize(
    "fault",
    [
        {"start": "<"},
        {"start": "<<s>"},
        {"end": "<s>"},
        {"end": "<s>x"},
        {"end": "<\\"},
    ],
)
def test_rejects_ambiguous_templates(fault):
    with pytest.raises(ValueError):
        ChatTemplate(**fault)
