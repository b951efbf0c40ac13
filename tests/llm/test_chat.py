"""Tests for chat formatting. All turns are synthetic."""

from __future__ import annotations

from random import Random

import pytest

from tallyhouse.llm.chat import format_conversations, parse_formatted_text
from tallyhouse.llm.chat_digests import format_and_digest
from tests.llm.support import (
    sha256_hex,
    generate_random_texts,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, create_df, rows

COLUMNS = ("conv_id", "turn", "role", "text")


def create_turns_df(spark, *turns):
    records = [dict(zip(COLUMNS, turn, strict=True)) for turn in turns]
    return with_conflicting_columns(
        create_df(
            spark, records, "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
        )
    )


def test_consecutive_same_role_turns_merge_and_loss_spans_cover_only_assistant_text(
    spark,
):
    unordered_turns = (
        (1, 10**9, "assistant", "b<c"),
        (1, 0, "user", "hé </turn>"),
        (1, 1, "assistant", "\U0001f600"),
    )
    turns_df = create_turns_df(spark, *unordered_turns)
    [(text, spans)] = rows(format_conversations(turns_df), "text", "loss_spans")
    assert (
        text
        == "<turn>user<text>hé <\\/turn></turn>\n<turn>assistant<text>\U0001f600<more>b<c</turn>\n"
    )
    assert [text[span["start"] : span["end"]] for span in spans] == [
        "\U0001f600",
        "b<c",
    ]


def test_delimiters_in_role_or_text_cannot_inject_turns(spark):
    rng = Random(1)
    fragments = [
        "<turn>",
        "</turn>",
        "<text>",
        "<more>",
        "<",
        "\\",
        "turn>",
        "/",
        "\n",
        "a",
        "$1",
        "assistant",
    ]
    texts = generate_random_texts(rng, fragments, 600, 6)
    roles = ["assistant", "user", *generate_random_texts(rng, fragments, 3, 3)]
    turns = [
        (index // 300, index, rng.choice(roles), text)
        for index, text in enumerate(texts)
    ]
    for conv_id, parsed_turns, loss_text in rows(
        parse_formatted_text(format_conversations(create_turns_df(spark, *turns))),
        "conv_id",
        "turns",
        "loss_text",
    ):
        expected = [
            (role, text)
            for turn_conv_id, _, role, text in turns
            if turn_conv_id == conv_id
        ]
        assert [(turn["role"], turn["text"]) for turn in parsed_turns] == expected
        assert loss_text == "".join(
            text for role, text in expected if role == "assistant"
        )


@pytest.mark.parametrize("turns_per_part", [1024, 2])
@pytest.mark.parametrize("conv_id", [5, None])
def test_digests_handle_nulls_ties_duplicates_and_long_text(
    spark, conv_id, turns_per_part
):
    long_text = "é" * 1_000_000
    ordered_turns = [
        (None, "user", "a"),
        (-1, None, None),
        (1, "assistant", "b"),
        (1, "assistant", "b"),
        (1, "user", ""),
    ]
    ordered_turns += [(4, "assistant", long_text), (2**40, "assistant", "z")]
    turns_df = create_turns_df(
        spark,
        (9, 0, "user", "hi"),
        *((conv_id, *turn) for turn in reversed(ordered_turns)),
    )
    transcript = "".join(
        f"{role or ''}\n{text or ''}\n" for _, role, text in ordered_turns
    )
    first, second = rows(format_and_digest(turns_df, turns_per_part))
    assert first[:5] == (
        conv_id,
        7,
        sha256_hex(transcript),
        len(long_text) + 3,
        sha256_hex(f"bb{long_text}z"),
    )
    assert second == (
        9,
        1,
        sha256_hex("user\nhi\n"),
        0,
        sha256_hex(""),
        len("<turn>user<text>hi</turn>\n"),
    )


@pytest.mark.parametrize("number", ["id", "0"], ids=["numbered", "all_tied"])
def test_long_conversation_is_split_into_parts_without_python_udfs(spark, number):
    turns_df = spark.range(5000).selectExpr(
        "1 AS conv_id", f"{number} AS turn", "id % 2 AS role", "'x' AS text"
    )
    formatted_df = format_conversations(turns_df)
    assert rows(parse_formatted_text(formatted_df), "part", "size(turns)") == [
        *((part, 1024) for part in range(4)),
        (4, 904),
    ]
    assert "Python" not in get_executed_plan(formatted_df)


def test_empty_input_returns_no_rows(spark):
    assert rows(format_and_digest(create_turns_df(spark))) == []
