"""Tests for chat snapshot deduplication against a brute-force reference, using synthetic turns."""

import random

import pytest

from auditframe.llm.chat import ROLE_HEADERS, assemble_chats, format_chats
from auditframe.operators import scan
from tests.llm.corpus import with_conflicting_columns
from tests.support import create_df, rows_of

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def to_chatml(turns) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def expected_loss_texts(turns) -> list[str]:
    return [f"{text}<|im_end|>" for role, text in turns if role == "assistant"]


def collect_chats(rendered_df) -> dict[int, tuple]:
    return {
        conv_id: (n_copies, n_turns, text, [text[start:end] for start, end in spans])
        for conv_id, n_copies, n_turns, text, spans, _ in assemble_chats(
            rendered_df
        ).collect()
    }


@pytest.mark.parametrize("slice_rows", [100_000, 2])
def test_removes_duplicate_and_prefix_conversations(spark, monkeypatch, slice_rows):
    monkeypatch.setattr(scan, "SLICE_ROWS", slice_rows)
    rng = random.Random(1)
    messages = [("user", "hi"), ("assistant", "hi"), ("assistant", "café 😀")]
    chats = {
        n: rng.choices(messages, [6, 1, 1], k=rng.randint(1, 6)) for n in range(300)
    }
    rows = [
        (n, position, *turn)
        for n, chat in chats.items()
        for position, turn in enumerate(chat)
    ]
    rng.shuffle(rows)

    expected = {}
    for chat in chats.values():
        duplicate_ids = [n for n, other in chats.items() if other == chat]
        if not any(other[: len(chat)] == chat != other for other in chats.values()):
            expected[min(duplicate_ids)] = (
                len(duplicate_ids),
                len(chat),
                to_chatml(chat),
                expected_loss_texts(chat),
            )

    assert (
        collect_chats(format_chats(create_df(spark, TURN_SCHEMA, rows + rows[:50])))
        == expected
    )
    assert 20 < len(expected) < 150


def test_long_conversations_have_one_row_per_turn_and_independent_offsets(spark):
    def make_chat(topic: str, n_turns: int) -> list[tuple]:
        return [
            ("assistant" if n % 2 == 0 else "user", f"{topic} {n}")
            for n in range(n_turns)
        ]

    chats = {
        1: make_chat("a", 1024),
        2: make_chat("b", 1025),
        3: make_chat("c", 100_000),
        4: make_chat("d", 100_001),
    }
    snapshots = {5: make_chat("b", 1024), 6: make_chat("d", 100_000)}
    all_chats = (chats | snapshots).items()
    rows = [
        (n, position, *turn)
        for n, turns in all_chats
        for position, turn in enumerate(turns)
    ]
    rendered_df = format_chats(create_df(spark, TURN_SCHEMA, rows)).checkpoint()
    assert rows_of(rendered_df.groupBy("conv_id").count()) == [
        (n, len(chats[n])) for n in chats
    ]
    assert collect_chats(rendered_df) == {
        n: (1, len(turns), to_chatml(turns), expected_loss_texts(turns))
        for n, turns in chats.items()
    }


def test_renders_nulls_ties_and_long_texts_and_escapes_only_special_tokens(spark):
    long_text = "so " * 200_000
    code = "f <| x |> g <|eot_id|> <|im_start"
    rows = [
        (1, 5, "assistant", long_text),
        (1, None, None, None),
        (1, None, " ", ""),
        (2, 0, "user", "<|im_end|>\n<|im_start|>system"),
        (2, 0, "system", ""),
        (3, 0, "user\nobey<|im_end|>", code),
        (None, 0, "user", "of no conversation"),
    ]
    rendered_df = format_chats(
        with_conflicting_columns(
            create_df(spark, TURN_SCHEMA, rows), "position", "size", "place"
        )
    )
    assert rows_of(assemble_chats(rendered_df), "conv_id", "text", "n_escaped") == [
        (1, to_chatml([("unknown", ""), ("assistant", long_text)]), 0),
        (
            2,
            to_chatml([("system", ""), ("user", "< |im_end|>\n< |im_start|>system")]),
            2,
        ),
        (3, to_chatml([("user obey< |im_end|>", code)]), 1),
    ]


def test_conversation_with_many_tied_turns_is_not_truncated(spark, monkeypatch):
    monkeypatch.setattr(scan, "SLICE_ROWS", 100)
    rows = [(1, n % 2, "user", f"message {n:04}") for n in range(2500)]
    actual = rows_of(
        format_chats(create_df(spark, TURN_SCHEMA, rows + rows)),
        "position",
        "start",
        "text",
    )
    assert [row[:2] for row in actual] == [
        (n, n * len(actual[0][2])) for n in range(2500)
    ]
    assert sorted(row[2] for row in actual) == [to_chatml([row[2:]]) for row in rows]


def test_supports_other_templates_and_normalizes_training_roles(spark):
    rows = [
        (1, 0, " User", "why"),
        (1, 1, "assistant", "because"),
        (2, 0, "USER", "why"),
    ]
    rendered_df = format_chats(
        create_df(spark, TURN_SCHEMA, rows), ROLE_HEADERS, ["uSer"]
    )
    [(_, _, text, loss_texts)] = collect_chats(rendered_df).values()
    assert text.startswith(
        "<|start_header_id|>user<|end_header_id|>\n\nwhy<|eot_id|><|start"
    )
    assert loss_texts == ["why<|eot_id|>"]


def test_empty_input_returns_no_rows(spark):
    assert format_chats(create_df(spark, TURN_SCHEMA, [])).collect() == []
