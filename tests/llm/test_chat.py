"""Test event replay against a sequential reference implementation, and rendering by round trip. All turns are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from namebridge.llm.chat import (
    EVENT_KINDS,
    ChatTemplate,
    replay_events,
    render_conversations,
)
from tests.llm.samples import EDGE_CASE_TEXTS, get_physical_plan, table
from tests.support import assert_same_rows, rows_of

EVENT_SCHEMA = (
    "conv_id bigint, seq bigint, turn bigint, kind string, role string, text string"
)
CHAT_TEMPLATE = ChatTemplate(
    "<|im_start|>",
    "<|im_sep|>",
    "<|im_end|>",
    ("<|im_start|>", "<|im_sep|>", "<|im_end|>"),
)


def replayed(events: list[tuple]) -> list[tuple]:
    turns = defaultdict(list)
    for conv_id, _, turn, kind, role, text in sorted(
        set(events), key=lambda event: event[1]
    ):
        messages = turns[conv_id, turn]
        if kind == "message" or not messages:
            messages.append({"role": None, "text": "", "gone": False})
        message = messages[-1]
        message["role"] = message["role"] or role
        message["text"] = (message["text"] if kind == "delta" else "") + (text or "")
        message["gone"] = message["gone"] if kind == "delta" else kind == "delete"
    return [
        (*key, msg["role"] or "", msg["text"])
        for key, messages in turns.items()
        for msg in messages
        if not msg["gone"]
    ]


def test_replay_matches_reference_with_out_of_order_and_duplicate_events(spark):
    rng = random.Random(0)
    events = [
        (
            rng.choice([None, *range(12)]),
            seq,
            rng.choice([None, *range(-2, 9)]),
            rng.choice([*EVENT_KINDS, "delta", "delta"]),
            rng.choice([None, "user", "assistant"]),
            rng.choice([None, "", f"<{seq}>"]),
        )
        for seq in range(1200)
    ]
    shuffled_events = rng.sample(events + events[:300], 1500)
    result_df = replay_events(
        table(spark, shuffled_events, EVENT_SCHEMA), turns_per_part=4
    )
    assert_same_rows(
        rows_of(result_df, "conv_id", "turn", "role", "text"), replayed(events)
    )


def test_renders_conversation_with_loss_mask(spark):
    events = [
        (1, None, 0, "message", "user", "Helo"),
        (1, 2, 1, "message", "assistant", "Wha"),
        (1, 3, 0, "edit", None, "Hello </s>"),
        (1, 4, 1, "delta", None, "i"),
        (1, 4, 1, "regenerate", None, "H"),
        (1, 5, 1, "delta", None, " \U0001f600"),
        (1, 6, 1, "typing", None, "ignored"),
        (1, 7, 1, None, None, "ignored"),
    ]
    rendered_df = render_conversations(
        replay_events(table(spark, events, EVENT_SCHEMA))
    )
    assert rows_of(rendered_df) == [
        (
            1,
            0,
            "<|user|>\nHello <\\/s></s>\n<|assistant|>\nHi \U0001f600</s>\n",
            [(39, 43)],
        )
    ]


@pytest.mark.parametrize("template", [ChatTemplate(), CHAT_TEMPLATE])
def test_arbitrary_roles_and_texts_round_trip(spark, template):
    rng = random.Random(1)
    fragments = [
        *template.control_strings,
        template.closing,
        template.role_end,
        *"<|>\\/s\n$0",
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(300)
    ]
    turns = [
        (rng.choice(["user", "assistant", "assistant", *texts[-3:]]), text or "")
        for text in texts
    ]
    events_df = table(
        spark,
        [(1, turn, turn, "message", *message) for turn, message in enumerate(turns)],
        EVENT_SCHEMA,
    )
    formatted = col("formatted")
    parts_df = render_conversations(
        replay_events(events_df, turns_per_part=100), template
    ).orderBy("part")
    parsed_parts = parts_df.select(
        template.parse(formatted),
        template.masked_text(formatted, col("loss_spans")),
        formatted,
    ).collect()
    assert [len(part[0]) for part in parsed_parts] == [100, 100, 100, len(turns) - 300]
    assert [tuple(turn) for part in parsed_parts for turn in part[0]] == turns
    assert "".join(part[1] for part in parsed_parts) == "".join(
        text for role, text in turns if role == "assistant"
    )
    full_text = "".join(part[2] for part in parsed_parts)
    assert (
        full_text.count(template.closing.strip()) == len(turns)
        and "[INST]" not in full_text
    )


def test_empty_log_returns_no_rows_with_one_shuffle_and_no_python_udfs(spark):
    rendered_df = render_conversations(replay_events(table(spark, [], EVENT_SCHEMA)))
    assert get_physical_plan(rendered_df).count(
        "Exchange"
    ) == 1 and "Python" not in get_physical_plan(rendered_df)
    assert rendered_df.count() == 0


def test_template_rejects_forgeable_delimiters():
    with pytest.raises(ValueError):
        ChatTemplate(role_end=": ")
