"""Tests for formatting conversations and parsing them back. All turns are synthetic."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from lotlens.llm.chat import (
    ChatTemplate,
    format_conversations,
    extract_trained_text,
    parse_turns,
)
from lotlens.operators.columns import literal_table
from tests.llm.corpus import generate_text, with_conflicting_columns

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def round_trip_conversations(spark, rows, **options):
    formatted_df = format_conversations(
        with_conflicting_columns(literal_table(spark, rows, TURN_SCHEMA)), **options
    )
    trained_text = extract_trained_text(F.col("formatted"), F.col("loss_spans"))
    turns = parse_turns(F.col("formatted"), open_role=F.col("open_role"))
    parsed_df = formatted_df.withColumns({"turns": turns, "trained": trained_text})
    return parsed_df.orderBy("conv_id", "segment").collect()


def test_merges_consecutive_turns_with_same_role(spark):
    rows = [
        (1, 2, "assistant", "b</s>"),
        (1, 0, "user", "1 < 2"),
        (1, 1, "assistant", "😀"),
        (1, 3, "user", "[INST]"),
    ]
    [actual] = round_trip_conversations(spark, rows)
    assert actual.formatted == (
        r"<s><|role|>user<|text|>1 < 2<|end|><|role|>assistant<|text|>😀<|part|>b<\/s><|end|>"
        r"<|role|>user<|text|>[\INST]<|end|></s>"
    )
    assert [
        actual.formatted[start : start + length] for start, length in actual.loss_spans
    ] == ["😀", r"b<\/s>"]
    assert (actual.n_messages, actual.trained) == (3, "😀b</s>")


def test_escapes_control_tokens_and_splits_long_conversations(spark):
    rng = random.Random(0)
    control_tokens = ChatTemplate().controls
    fragments = [
        *control_tokens,
        *[token[1:] for token in control_tokens],
        *"<<[\\\\$|\n😀 ",
        "$0",
    ]
    roles = ["user", "assistant", "assistant", "<|text|>\n", ""]
    rows = [
        (
            conv_id,
            10 * turn,
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randint(0, 8))),
        )
        for conv_id in range(60)
        for turn in range(conv_id + 1)
    ]
    actual = round_trip_conversations(spark, rng.sample(rows, len(rows)), max_turns=25)
    assert [(row.conv_id, *turn) for row in actual for turn in row.turns] == [
        (row[0], *row[2:]) for row in rows
    ]
    assert "".join(row.trained for row in actual) == "".join(
        row[3] for row in rows if row[2] == "assistant"
    )
    assert [(row.segment, row.n_segments, len(row.turns)) for row in actual[-3:]] == [
        (0, 3, 25),
        (1, 3, 25),
        (2, 3, 10),
    ]
    assert all(
        row.formatted.count("</s>") == (row.segment == row.n_segments - 1)
        for row in actual
    )
    assert not any("[INST]" in row.formatted for row in actual)


@pytest.mark.parametrize("max_turns", [1, 25, 1_024])
def test_concatenated_segments_match_unsegmented_output(spark, max_turns):
    roles = [
        "user",
        *["assistant"] * 1_030,
        *random.Random(0).choices(["user", "assistant", ""], k=69),
    ]
    turns = [(role, "é" * (index % 3)) for index, role in enumerate(roles)]
    messages = [
        (role, "<|part|>".join(text for _, text in group))
        for role, group in groupby(turns, lambda turn: turn[0])
    ]
    expected = "".join(
        f"<|role|>{role}<|text|>{body}<|end|>" for role, body in messages
    )

    actual = round_trip_conversations(
        spark,
        [(1, index, *turn) for index, turn in enumerate(turns)],
        max_turns=max_turns,
    )
    assert "".join(row.formatted for row in actual) == f"<s>{expected}</s>"
    trained_texts = [
        row.formatted[start : start + length]
        for row in actual
        for start, length in row.loss_spans
    ]
    assert trained_texts == [text for role, text in turns if role == "assistant"]
    assert [tuple(turn) for row in actual for turn in row.turns] == turns
    assert sum(row.n_messages for row in actual) == len(messages)


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = generate_text(0, 50_000)
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    without_id, with_id = round_trip_conversations(
        spark, [*rows, (1, 1, None, None), (None, 0, "assistant", long_text)]
    )
    assert list(map(tuple, with_id.turns)) == [
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("", ""),
        ("user", "last"),
    ]
    assert (without_id.conv_id, without_id.trained, with_id.trained) == (
        None,
        long_text,
        "",
    )
    assert round_trip_conversations(spark, []) == []


@pytest.mark.parametrize(
    "change", [{"end": "<<end>>"}, {"end": "<s>x"}, {"end": "x"}, {"end": "<\\e>"}]
)
def test_rejects_templates_that_cannot_round_trip(change):
    with pytest.raises(ValueError):
        ChatTemplate(**change)
