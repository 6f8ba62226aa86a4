"""Tests for chat formatting. All conversation turns are synthetic."""

import random
from dataclasses import replace

import pytest

from tests.llm.corpora import uses_python_udf, with_conflicting_columns
from tillstar.llm.chat import format_conversations, loss_text
from tillstar.llm.chat_template import INSTRUCT, ChatTemplate, Role

ROLES = {
    "s": "system",
    "u": "user",
    "a": "assistant",
    "t": "tool",
    "x": "critic",
    "-": None,
}


def _create_conversations_df(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return with_conflicting_columns(df)


def test_formats_conversation_into_segments_with_loss_flags(spark):
    rows = [(1, 5, "assistant", "😀 </s>"), (1, 2, "user", "[INST] &#1")]
    formatted_df = format_conversations(_create_conversations_df(spark, rows))
    row = formatted_df.first()
    assert not uses_python_udf(formatted_df)
    assert row.formatted == "<s>[INST]&#91;INST] &#38;#1[/INST][REPLY]😀 &#60;/s></s>"
    assert [x.text for x in row.segments if x.loss] == ["😀 &#60;/s>"]
    assert [
        row.formatted[start : start + length] for start, length in row.loss_spans
    ] == ["😀 &#60;/s>"]
    assert (row.piece, row.is_last, row.error) == (0, True, None)


@pytest.mark.parametrize("max_turns", [1024, 2])
def test_reports_first_invalid_role_transition(spark, max_turns):
    expected_errors = {
        "suaua": None,
        "uattaua": None,
        "aua": "starts with 'assistant'",
        "uaaua": "'assistant' follows 'assistant'",
        "uasua": "'system' follows 'assistant'",
        "uau": "ends with 'user'",
        "uxa": "'critic' follows 'user'",
        "-": "starts with ''",
    }
    rows = [
        (conv_id, turn, ROLES[role_code], "hi")
        for conv_id, role_codes in enumerate(expected_errors)
        for turn, role_code in enumerate(role_codes)
    ]
    chunks_df = format_conversations(
        _create_conversations_df(spark, rows), max_turns=max_turns
    )
    actual_errors = [None] * len(expected_errors)
    for row in chunks_df.orderBy("piece").collect():
        actual_errors[row.conv_id] = actual_errors[row.conv_id] or row.error
    assert actual_errors == list(expected_errors.values())


def test_arbitrary_turns_round_trip(spark, many_partitions):
    rng = random.Random(15)
    fragments = [
        *INSTRUCT.control_strings,
        "&#",
        "&#60;",
        "&#38;",
        "&",
        "<",
        "[",
        "/s>",
        "\n",
        "é",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 5)))

    rows = [
        (
            rng.choice([None, 7, 7, 7, *range(30)]),
            rng.choice([None, *range(9)]),
            rng.choice([*ROLES.values(), random_text()]),
            rng.choice([None, random_text(), random_text()]),
        )
        for _ in range(400)
    ]
    rows += [rows[0], (99, 0, "assistant", "long </s>" * 200_000)]
    chunks_df = format_conversations(
        _create_conversations_df(spark, rows), max_turns=16
    )
    parsed = chunks_df.orderBy("piece").select(
        "conv_id", INSTRUCT.parse("formatted"), loss_text()
    )
    parsed = parsed.collect()
    assert max(len(turns) for _, turns, _ in parsed) == 16
    for conv_id in {row[0] for row in rows}:
        input_turns = [
            (x[1] is None, x[1], x[2] or "", x[3] or "")
            for x in rows
            if x[0] == conv_id
        ]
        expected = [turn[2:] for turn in sorted(input_turns)]
        chunks = [row for row in parsed if row.conv_id == conv_id]
        assert [tuple(turn) for _, turns, _ in chunks for turn in turns] == expected
        replies = "".join(content for role, content in expected if role == "assistant")
        assert "".join(chunk_loss_text for _, _, chunk_loss_text in chunks) == replies


def test_closing_loss_includes_end_marker_in_loss_text(spark):
    assistant = replace(INSTRUCT.roles["assistant"], closing_loss=True)
    template = replace(INSTRUCT, roles={**INSTRUCT.roles, "assistant": assistant})
    turns_df = _create_conversations_df(
        spark, [(1, 0, "user", "hi"), (1, 1, "assistant", "hello")]
    )
    loss_text_df = format_conversations(turns_df, template).select(loss_text(template))
    assert loss_text_df.first()[0] == "hello</s>"


@pytest.mark.parametrize(
    "role", [Role("<a>", "<a>>"), Role("<a|", "|a>"), Role("", "<e>"), Role("#", "<e>")]
)
def test_rejects_ambiguous_markers(role):
    with pytest.raises(ValueError):
        ChatTemplate("<s>", {"user": role})


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(_create_conversations_df(spark, [])).isEmpty()
