"""Chat formatting from an event log: replay events into messages, then render them for training.

A turn is rendered as ``<turn>role<said>text</turn>`` and a newline. Markers inside roles and texts
are reversibly escaped with an extra backslash after the ``<``, so content cannot inject a turn.

Long conversations are rendered in parts of `TURNS_PER_PART` turns, and messages with many events
are pre-aggregated in runs, so neither has to fit in a single task. Uses only built-in functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_position,
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    element_at,
    floor,
    inline,
    lit,
    raise_error,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    when,
)

from starmart.llm.tables import null_to_empty

TURN_START = "<turn>"
TEXT_START = "<said>"
TURN_END = "</turn>\n"
MARKER_NAME = r"\\*+(?:/?turn|said)>"

# Events that overwrite a message's text. A ``delta`` appends to it instead.
REPLACING_EVENTS = ("message", "edit", "regenerate", "delete")

EVENTS_PER_RUN = 4096
TURNS_PER_PART = 256

MESSAGE_KEY = ("conv_id", "turn", "message_id")


def format_conversations(
    events: DataFrame, loss_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Convert an event log to training text with `replay_events` and `render_messages`."""
    return render_messages(replay_events(events), loss_roles)


def replay_events(events: DataFrame) -> DataFrame:
    """Replay a log into the final messages: ``conv_id, part, turn, message_id, role, text``.

    Args:
        events: Event log. ``conv_id``, ``turn`` and ``message_id`` form the message key;
            ``message_id`` is only needed when a turn has several messages. Events are applied in
            ``seq`` order. ``kind`` determines how ``text`` is used: ``message`` starts the message,
            ``delta`` appends a streamed chunk, ``edit`` replaces the text and ``regenerate``
            restarts it. ``delete`` removes the message until it is next replaced. Any other kind
            raises an error. The latest non-null ``role`` is used.

    Duplicate events are applied once. Ties on ``seq`` are ordered with deltas last, then by kind
    and text. A null text is treated as empty, a null kind defaults to ``message``, a null ``seq``
    sorts first, and message keys use null-safe equality. Other columns are ignored.
    """
    kind = coalesce("kind", lit("message"))
    unknown_kind_error = raise_error(concat(lit("unknown kind of chat event: "), kind))
    is_append = when(kind == "delta", True).when(kind.isin(*REPLACING_EVENTS), False)
    event = struct(
        col("seq").cast("long").alias("seq"),
        is_append.otherwise(unknown_kind_error).alias("appends"),
        (kind == "delete").alias("deletes"),
        null_to_empty("text").alias("text"),
        col("role").cast("string").alias("role"),
    )
    run = floor(col("seq") / EVENTS_PER_RUN).alias("run")
    runs = _compact_events(
        events.select(*MESSAGE_KEY, run, event.alias("event")), [*MESSAGE_KEY, "run"]
    )
    # Repartition once so the final compaction and the rendering share a single shuffle.
    by_conversation = runs.withColumn("part", _part()).repartition("conv_id", "part")
    messages = _compact_events(by_conversation, [*MESSAGE_KEY, "part"])
    non_deleted = F.filter(array("event"), lambda e: ~e["deletes"])
    active_messages = messages.select(
        "conv_id", "part", "turn", "message_id", inline(non_deleted)
    )
    return active_messages.select(
        "conv_id", "part", "turn", "message_id", "role", "text"
    )


def render_messages(
    messages: DataFrame, loss_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Render the output of `replay_events`, ordered by turn and message id with nulls last.

    Returns:
        ``conv_id``, ``part``, the ``formatted`` text and its ``loss_spans``: the zero-based
        ``start`` and the ``length``, in code points, of each text whose role is in ``loss_roles``.
        To rebuild a conversation, concatenate its parts in ascending order, nulls last. A null
        role is rendered as an empty string.
    """
    prefix = concat(lit(TURN_START), escape("role"), lit(TEXT_START))
    turns = messages.select(
        *MESSAGE_KEY,
        "part",
        col("role").isin(*loss_roles).alias("in_loss"),
        F.length(prefix).alias("opening"),
        concat(prefix, escape("text"), lit(TURN_END)).alias("rendered"),
    )
    order = [asc_nulls_last("turn"), asc_nulls_last("message_id")]
    length = F.length("rendered")
    end_offset = F.sum(length).over(
        Window.partitionBy("conv_id", "part").orderBy(*order)
    )
    span = struct(
        (end_offset - length + col("opening")).alias("start"),
        (length - col("opening") - len(TURN_END)).alias("length"),
    )
    sorted_turns = sort_array(
        collect_list(struct("span", "in_loss", "rendered"))
    ).alias("turns")
    parts = turns.withColumn("span", span).groupBy("conv_id", "part").agg(sorted_turns)
    return parts.select(
        "conv_id",
        "part",
        array_join("turns.rendered", "").alias("formatted"),
        F.filter("turns", lambda turn: turn["in_loss"])["span"].alias("loss_spans"),
    )


def escape(text: Column | str) -> Column:
    return regexp_replace(null_to_empty(text), f"<(?={MARKER_NAME})", r"<\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, rf"<\\(?={MARKER_NAME})", "<")


def parse_turns(formatted: Column | str) -> Column:
    """Parse rendered text into the ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role = substr(substring_index(turn, TEXT_START, 1), lit(len(TURN_START) + 1))
        text = substring_index(turn, TEXT_START, -1)
        return struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return transform(array_remove(split(formatted, TURN_END), ""), parse_turn)


def extract_loss_texts(formatted: Column | str, spans: Column | str) -> Column:
    """Return the unescaped text of each loss span."""
    return transform(
        spans,
        lambda span: unescape(substr(formatted, span["start"] + 1, span["length"])),
    )


def _part() -> Column:
    return floor(col("turn") / TURNS_PER_PART)


def _compact_events(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compact each group's events into a single event equivalent to applying them in order."""
    logs = events.groupBy(*keys).agg(sort_array(collect_set("event")).alias("log"))
    count = size("log")
    # One-based position from the end; 0 if the group contains only appends.
    last_replacement = array_position(reverse("log.appends"), False)
    start_pos = (
        when(last_replacement > 0, count - last_replacement + 1)
        .otherwise(1)
        .cast("int")
    )
    compacted = struct(
        col("log")[0]["seq"].alias("seq"),
        (last_replacement == 0).alias("appends"),
        element_at("log.deletes", start_pos).alias("deletes"),
        array_join(F.slice("log.text", start_pos, count), "").alias("text"),
        try_element_at(array_compact("log.role"), lit(-1)).alias("role"),
    )
    return logs.select(*keys, compacted.alias("event"))
