"""Tests for chat event replay and conversation formatting. All turns are synthetic."""

import random

import pytest

from starmart.llm import chat
from tests.llm.corpus import LONG_TEXT, is_jvm_only_plan, with_clashing_columns
from tests.support import (
    assert_rows_equal,
    create_df,
    largest_task_share,
    collect_tuples,
)

EVENT_SCHEMA = "conv_id long, turn long, message_id int, seq long, kind string, role string, text string"


def create_events_df(spark, rows):
    return with_clashing_columns(create_df(spark, EVENT_SCHEMA, rows).repartition(3))


def test_applies_deltas_edits_regenerations_and_deletes(spark):
    rows = [
        (1, 0, 0, 1, "message", "user", "Helo"),
        (1, 1, 0, 2, "message", "assistant", ""),
        (1, 1, 0, 3, "delta", None, "What?"),
        (1, 0, 0, 4, "edit", None, "Hello"),
        (1, 1, 0, 5, "regenerate", None, None),
        (1, 1, 0, 6, "delta", None, "Hi "),
        (1, 1, 0, 6, "delta", None, "Hi "),
        (1, 1, 0, 7, "delta", None, "🙂</turn>"),
        (1, 2, 0, 8, "message", "user", "Oops"),
        (1, 2, 0, 9, "delete", None, None),
    ]
    formatted_df = chat.format_conversations(create_events_df(spark, rows))
    expected_text = (
        "<turn>user<said>Hello</turn>\n<turn>assistant<said>Hi 🙂<\\/turn></turn>\n"
    )
    assert collect_tuples(formatted_df) == [
        (1, 0, expected_text, [{"start": 50, "length": 12}])
    ]
    assert is_jvm_only_plan(formatted_df)


def test_batched_replay_matches_sequential_replay(spark):
    rng = random.Random(3)
    kinds = ["delta"] * 8 + list(chat.REPLACING_EVENTS)
    rows, state_by_turn = [], {}
    for seq in range(0, 5 * chat.EVENTS_PER_RUN, 20):
        turn, kind, role = map(rng.choice, (range(80), kinds, ["a", "b", None, None]))
        rows.append((1, turn, None, seq, kind, role, f"{seq} "))
        previous_role, text, is_deleted = state_by_turn.get(turn, (None, "", False))
        if kind != "delta":
            text, is_deleted = "", kind == "delete"
        state_by_turn[turn] = role or previous_role, f"{text}{seq} ", is_deleted
    expected = [
        (turn, role, text)
        for turn, (role, text, deleted) in state_by_turn.items()
        if not deleted
    ]
    assert_rows_equal(
        chat.replay_events(create_events_df(spark, rows * 2)).select(
            "turn", "role", "text"
        ),
        expected,
    )


def test_arbitrary_roles_and_texts_round_trip(spark):
    rng = random.Random(4)
    fragments = [
        "<",
        "\\",
        "/",
        "turn>",
        "said>",
        "<turn>",
        "</turn>\n",
        "<said>",
        "\n",
        "é🙂",
        "$1",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(250)
    ] + [LONG_TEXT]
    turns = [
        ("assistant" if i % 2 else texts[i - 2], text) for i, text in enumerate(texts)
    ]
    rows = [(1, i, 0, 0, "message", *turn) for i, turn in enumerate(turns)]
    formatted_df = chat.format_conversations(create_events_df(spark, rows))
    columns = chat.parse_turns("formatted"), chat.extract_loss_texts(
        "formatted", "loss_spans"
    )
    [(parsed_turns, loss_texts)] = collect_tuples(formatted_df.select(*columns))
    assert [(turn["role"], turn["text"]) for turn in parsed_turns] == turns
    assert loss_texts == texts[1::2]


def test_orders_nulls_and_ties_deterministically(spark):
    rows = [
        (None, None, None, None, None, None, None),
        (None, 0, None, 1, "delta", "user", "b"),
        (None, 0, None, 1, "delta", "user", "a"),
        (None, 0, None, 1, "edit", "user", ">"),
        (None, 0, 5, None, "message", "user", "first"),
    ]
    assert_rows_equal(
        chat.format_conversations(create_events_df(spark, rows)).drop("loss_spans"),
        [
            (None, 0, "<turn>user<said>first</turn>\n<turn>user<said>>ab</turn>\n"),
            (None, None, "<turn><said></turn>\n"),
        ],
    )


def test_handles_empty_input_and_rejects_unknown_event_kind(spark):
    assert chat.format_conversations(create_events_df(spark, [])).isEmpty()
    with pytest.raises(Exception, match="unknown kind of chat event: poke"):
        chat.format_conversations(
            create_events_df(spark, [(1, 0, 0, 0, "poke", "user", "")])
        ).collect()


def test_large_conversation_does_not_cause_task_skew(as_if_large, spark):
    rows = [(1, turn, 0, turn, "message", "user", "hi") for turn in range(20_000)]
    assert (
        largest_task_share(chat.format_conversations(create_events_df(spark, rows)))
        < 0.3
    )
