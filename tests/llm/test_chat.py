"""Test event replay against a Python reference and formatting by round trip, on synthetic chats."""

import random

from pyspark.sql.functions import lit

from tabulark.llm.chat import (
    replay_events,
    format_chats,
    extract_loss_text,
    parse_turns,
)
from tabulark.runtime import literal_table
from tests.support import assert_rows_equal, get_executed_plan, to_tuples

EVENT_SCHEMA = "conv_id long, turn long, message_id int, seq long, kind string, role string, text string"


def make_events_df(spark, rows):
    conflicting_columns = {
        name: lit("other") for name in ("part", "event", "events", "formatted")
    }
    return literal_table(spark, rows, EVENT_SCHEMA).withColumns(conflicting_columns)


def test_replay_events_matches_reference(spark):
    rng = random.Random(1)
    kinds = ["message", "edit", "regenerate", "delete", "typing", None, *["delta"] * 6]
    events, messages = [], {}
    for seq in range(900):
        key = (
            rng.choice([1, 2, None]),
            rng.choice([*range(-3, 12), None]),
            rng.randrange(2),
        )
        kind, role = rng.choice(kinds), rng.choice(["user", "assistant", None, None])
        text = rng.choice([f"{seq},", "", None])
        events += [(*key, seq, kind, role, text)] * rng.choice([1, 1, 2])
        if kind not in ("typing", None):
            old_role, old_text, is_deleted = messages.get(key, ("", "", False))
            prefix, is_deleted = (
                (old_text, is_deleted) if kind == "delta" else ("", kind == "delete")
            )
            messages[key] = (role or old_role, prefix + (text or ""), is_deleted)
    rng.shuffle(events)
    expected = [
        (*key, role, text)
        for key, (role, text, deleted) in messages.items()
        if not deleted
    ]
    assert_rows_equal(
        replay_events(make_events_df(spark, events), turns_per_part=4).drop("part"),
        expected,
    )


def test_chat_template_loss_mask_and_tie_breaking(spark):
    events = [
        (1, 1, 0, 5, "delta", None, "b"),
        (1, 1, 0, 5, "delta", None, "a"),
        (1, 1, 0, 5, "regenerate", None, "</turn>"),
        (1, 1, 0, None, "message", "assistant", "first try"),
        (1, 0, 0, 0, "message", "user", "😀 < 2"),
    ]
    formatted = (
        "<turn>user<text>😀 < 2</turn>\n<turn>assistant<text><\\/turn>ab</turn>\n"
    )
    spans = [{"start": formatted.index("<\\"), "length": 10}]
    assert to_tuples(format_chats(make_events_df(spark, events))) == [
        (1, 0, formatted, spans)
    ]


def test_long_conversation_round_trips_arbitrary_text_and_roles(spark):
    rng = random.Random(2)
    fragments = [
        "<turn>",
        "</turn>",
        "<text>",
        "<",
        "\\",
        "/",
        "turn>",
        "\n",
        "$1",
        "é😀",
    ]
    turns = [
        (
            rng.choice(["user", "assistant", "", "<text>\n"]),
            "".join(rng.choices(fragments, k=n % 9)),
        )
        for n in range(600)
    ] + [("assistant", "long " * 100_000)]
    events = [
        (1, turn, 0, turn, "message", *message) for turn, message in enumerate(turns)
    ]
    parts = format_chats(make_events_df(spark, events)).orderBy("part")
    actual = to_tuples(
        parts.select(
            parse_turns("formatted"), extract_loss_text("formatted", "loss_spans")
        )
    )
    assert len(actual) == 3
    assert [
        (turn["role"], turn["text"]) for part, _ in actual for turn in part
    ] == turns
    assert "".join(loss_text for _, loss_text in actual) == "".join(
        t for r, t in turns if r == "assistant"
    )


def test_plan_has_one_shuffle_and_no_python_udfs(spark, as_at_scale):
    events = [(conv_id, 0, 0, 0, "message", "user", "") for conv_id in (1, 2)]
    plan = get_executed_plan(format_chats(make_events_df(spark, events)))
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan


def test_empty_input(spark):
    assert format_chats(make_events_df(spark, [])).count() == 0
