"""Reconstruct conversations from a chat service's event log and render them for training, using only Spark SQL.

Each event has a ``conv_id``, a ``seq`` of any orderable type, the ``turn`` it applies to, a ``kind``, a ``role`` and
a ``text``. Events are applied in ``seq`` order within each turn:

- ``message`` starts a new message with the given role and text;
- ``delta`` appends to the current message;
- ``edit`` and ``regenerate`` replace its text, and later deltas append to the new text;
- ``delete`` removes it, unless a later edit or regeneration restores it.

Conversations are split into *parts* with a fixed number of turns, so a very long conversation does not end up in a
single task or column value. Replaying and rendering together require only one shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    floor,
    lag,
    length,
    lit,
    min_by,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from namebridge.llm.frames import text_or_empty

# The order also defines the precedence of events with the same sequence number.
EVENT_KINDS = ("message", "regenerate", "edit", "delta", "delete")


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats each turn as ``opening``, role, ``role_end``, text, ``closing``.

    Each marker must contain one of the ``control_strings``. Roles and texts are escaped to prevent marker injection:
    backslashes are doubled, and a backslash is inserted after the first character of every control string. Control
    strings must have at least two characters and no backslash.
    """

    opening: str = "<|"
    role_end: str = "|>\n"
    closing: str = "</s>\n"
    control_strings: tuple[str, ...] = ("<|", "|>", "<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.control_strings):
            raise ValueError(
                "a control string needs at least two characters and no backslash"
            )
        for marker in (self.opening, self.role_end, self.closing):
            if not any(control in marker for control in self.control_strings):
                raise ValueError(
                    f"{marker!r} holds no control string, so a text could forge it"
                )

    def escape(self, text: Column) -> Column:
        """Escape backslashes and control strings in ``text``."""
        control_pattern = "|".join(
            f"{_escape_regex(control[0])}(?={_escape_regex(control[1:])})"
            for control in self.control_strings
        )
        return regexp_replace(text, rf"\\|{control_pattern}", r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse the escaping applied by ``escape``."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse a rendered conversation into an array of (``role``, ``text``) structs, one per turn."""

        def parse_turn(turn: Column) -> Column:
            role_and_text = split(
                substr(turn, lit(len(self.opening) + 1)),
                _escape_regex(self.role_end),
                2,
            )
            return struct(
                *[
                    self.unescape(role_and_text[i]).alias(name)
                    for i, name in enumerate(("role", "text"))
                ]
            )

        turns = F.filter(
            split(formatted, _escape_regex(self.closing)), lambda turn: turn != ""
        )
        return transform(turns, parse_turn)

    def masked_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the text covered by ``loss_spans``, concatenated and unescaped."""
        span_texts = transform(
            loss_spans,
            lambda span: substr(formatted, span.start + 1, span.end - span.start),
        )
        return self.unescape(array_join(span_texts, ""))


def replay_events(events: DataFrame, turns_per_part: int = 1024) -> DataFrame:
    """Replay an event log and return the final state of each message.

    The output columns are ``conv_id``, ``part``, ``turn``, ``message``, ``role`` and ``text``. ``message`` is the
    1-based index within a turn; events before the first message form message 0. Duplicate events are applied once.
    Ties on ``seq`` are broken by kind, role and text, and a null ``seq`` sorts first. Unknown kinds are skipped.

    A message takes the first non-null role among its events. Missing roles and null texts become empty strings. Null
    turns are grouped into their own part, and null ids into their own conversation. Texts may have any length, an
    empty log returns no rows, and extra columns are ignored.
    """
    valid_events = events.select(
        "conv_id",
        floor(col("turn") / turns_per_part).alias("part"),
        "turn",
        "seq",
        array_position(array(*map(lit, EVENT_KINDS)), col("kind")).alias("precedence"),
        "kind",
        col("role").cast("string").alias("role"),
        text_or_empty().alias("text"),
    ).filter("precedence > 0")
    sort_cols = "seq", "precedence", "role", "text"
    turn_window = Window.partitionBy("conv_id", "part", "turn").orderBy(*sort_cols)
    running_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_duplicate = (
        lag(struct(*sort_cols)).over(turn_window).eqNullSafe(struct(*sort_cols))
    )
    numbered_events = (
        valid_events.repartition("conv_id", "part")
        .withColumn("again", is_duplicate)
        .filter(~col("again"))
        .withColumn("step", count("*").over(running_window))
        .withColumn("message", count_if(col("kind") == "message").over(running_window))
    )
    message_keys = "conv_id", "part", "turn", "message"
    rewrite_step = when(col("kind") != "delta", col("step")).otherwise(0)
    last_rewrite_step = F.max(rewrite_step).over(Window.partitionBy(*message_keys))
    text_chunks = sort_array(collect_list(when(col("current"), struct("step", "text"))))
    return (
        numbered_events.withColumn("current", col("step") >= last_rewrite_step)
        .groupBy(*message_keys)
        .agg(
            coalesce(
                min_by("role", when(col("role").isNotNull(), col("step"))), lit("")
            ).alias("role"),
            array_join(text_chunks["text"], "").alias("text"),
            bool_or(col("current") & (col("kind") == "delete")).alias("withdrawn"),
        )
        .filter(~col("withdrawn"))
        .drop("withdrawn")
    )


def render_conversations(
    messages: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render replayed messages as ``formatted`` text with ``loss_spans``, one row per ``conv_id`` and ``part``.

    Each span (``start``, ``end``; in code points, end exclusive) covers exactly the text of one assistant message.
    Concatenating the parts in ascending ``part`` order, nulls last, gives the full conversation. ``replay_events``
    guarantees non-null texts and a unique message order. Empty input returns no rows, and extra columns are ignored.
    """
    rendered_messages = messages.withColumns(
        {
            "header": concat(
                lit(template.opening),
                template.escape(col("role")),
                lit(template.role_end),
            ),
            "body": template.escape(col("text")),
        }
    ).withColumn("rendered", concat("header", "body", lit(template.closing)))
    part_window = Window.partitionBy("conv_id", "part").orderBy("turn", "message")
    body_end = F.sum(length("rendered")).over(part_window) - len(template.closing)
    span = struct((col("end") - length("body")).alias("start"), "end")
    return (
        rendered_messages.withColumn("end", body_end)
        .groupBy("conv_id", "part")
        .agg(
            array_join(
                sort_array(collect_list(struct("end", "rendered")))["rendered"], ""
            ).alias("formatted"),
            sort_array(collect_list(when(col("role") == "assistant", span))).alias(
                "loss_spans"
            ),
        )
    )


def _escape_regex(text: str) -> str:
    return "".join(rf"\x{{{ord(character):x}}}" for character in text)
