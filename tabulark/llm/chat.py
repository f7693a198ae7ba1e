"""Rebuild conversations from event logs and render them with a training loss mask, all in the JVM.

An event identifies its message by ``conv_id``, ``turn`` and ``message_id``, which also order the
messages, and has a ``seq``, ``kind``, ``role`` and ``text``. These kinds are replayed by ``seq``:

- ``message`` creates a message with a role and its initial text;
- ``delta`` appends streamed text;
- ``edit`` replaces the text;
- ``regenerate`` discards the text and starts again;
- ``delete`` removes the message, unless a later event recreates, edits or regenerates it.

A turn is rendered as ``<turn>role<text>content</turn>`` followed by a newline. These three control
tokens are escaped in roles and content by inserting a backslash after the ``<``. Tokens that
already have backslashes there get one more, which makes the escaping reversible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    desc,
    floor,
    lit,
    nvl,
    regexp_replace,
    sort_array,
    split,
    split_part,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from tabulark.functions.columns import ColumnOrName, column

OPEN = "<turn>"
BODY = "<text>"
CLOSE = "</turn>\n"
RESET_EVENT_TYPES = ("message", "edit", "regenerate", "delete")
TRAINED_ROLES = ("assistant",)
TURNS_PER_PART = 256

_CONTROL_TOKEN_PATTERN = r"(\\*(?:/?turn|text)>)"


def escape(text: Column) -> Column:
    """Escape every control token in ``text``."""
    return regexp_replace(text, f"<{_CONTROL_TOKEN_PATTERN}", r"<\\$1")


def unescape(text: Column) -> Column:
    """Restore the control tokens escaped by :func:`escape`."""
    return regexp_replace(text, rf"<\\{_CONTROL_TOKEN_PATTERN}", "<$1")


def replay_events(events: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Return the final state of each message: its three keys, ``part``, ``role`` and ``text``.

    The log is shuffled once, by conversation and by ``part``, a range of ``turns_per_part`` turns,
    so a very long conversation is spread over many tasks. Redelivered events are deduplicated.
    At equal ``seq``, deltas sort after other events and ties are broken by kind, role and text; a
    null ``seq`` sorts first. A message takes its latest non-null role. Null texts and roles become
    empty strings. A null id or turn forms its own group. Null and unknown kinds are ignored.
    """
    is_delta = col("kind") == "delta"
    event = struct(
        "seq",
        is_delta.alias("is_delta"),
        "kind",
        "role",
        nvl("text", lit("")).alias("text"),
    )
    part = floor(col("turn") / turns_per_part)
    partitioned_df = (
        events.filter(is_delta | col("kind").isin(*RESET_EVENT_TYPES))
        .select(
            "conv_id", part.alias("part"), "turn", "message_id", event.alias("event")
        )
        .repartition("conv_id", "part")
    )

    message_keys = ["conv_id", "part", "turn", "message_id"]
    latest_first = Window.partitionBy(*message_keys).orderBy(desc("event"))
    later_events = latest_first.rowsBetween(Window.unboundedPreceding, -1)
    flagged_df = partitioned_df.withColumn(
        "is_current", count_if(~col("event.is_delta")).over(later_events) == 0
    )
    role_update = when(col("event.role").isNotNull(), struct("event.seq", "event.role"))
    messages_df = flagged_df.groupBy(*message_keys).agg(
        sort_array(collect_set(when(col("is_current"), col("event")))).alias("events"),
        F.max(role_update)["role"].alias("role"),
    )
    return messages_df.filter(col("events")[0]["kind"] != "delete").select(
        *message_keys,
        nvl("role", lit("")).alias("role"),
        array_join("events.text", "").alias("text"),
    )


def render_conversations(
    messages: DataFrame, trained_roles: tuple[str, ...] = TRAINED_ROLES
) -> DataFrame:
    """Render each conversation part from :func:`replay_events` as one ``formatted`` string.

    A full conversation is its parts in ascending order, with the null part last. ``loss_spans``
    holds the 0-based ``start`` and the ``length``, in code points, of all trained-role content.
    """
    header = concat(lit(OPEN), escape(col("role")), lit(BODY))
    content = escape(col("text"))
    is_trained = col("role").isin(*trained_roles).alias("loss")
    turn = struct(
        "turn", "message_id", header.alias("head"), content.alias("content"), is_trained
    )
    parts_df = messages.groupBy("conv_id", "part").agg(
        sort_array(collect_list(turn)).alias("turns")
    )

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["end"] + F.length(turn["head"])
        length = F.length(turn["content"])
        span = struct(start.alias("start"), length.alias("length"))
        appended = array_append(acc["spans"], span)
        spans = when(turn["loss"], appended).otherwise(acc["spans"])
        return struct((start + length + len(CLOSE)).alias("end"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start: int, length: int>>")
    initial_state = struct(lit(0).alias("end"), empty_spans.alias("spans"))
    texts = transform(
        "turns", lambda turn: concat(turn["head"], turn["content"], lit(CLOSE))
    )
    return parts_df.select(
        "conv_id",
        "part",
        array_join(texts, "").alias("formatted"),
        aggregate("turns", initial_state, accumulate_spans)["spans"].alias(
            "loss_spans"
        ),
    )


def format_chats(events: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Replay and render an event log. Return no rows if it is empty or all messages are deleted."""
    return render_conversations(replay_events(events, turns_per_part))


def parse_turns(formatted: ColumnOrName) -> Column:
    """Parse a formatted conversation into the ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role = substr(substring_index(turn, BODY, 1), lit(len(OPEN) + 1))
        text = split_part(turn, lit(BODY), lit(2))
        return struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return transform(array_remove(split(column(formatted), CLOSE), ""), parse_turn)


def extract_loss_text(formatted: ColumnOrName, spans: ColumnOrName) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""
    texts = transform(
        column(spans),
        lambda span: unescape(
            substr(column(formatted), span["start"] + 1, span["length"])
        ),
    )
    return array_join(texts, "")
