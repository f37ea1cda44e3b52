"""Test message reconstruction and chat template rendering on synthetic event logs."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, sort_rows
from walletlens.llm.chat import ChatTemplate, reconstruct_messages, render

EVENTS_SCHEMA = "conv_id long, turn long, message_id long, seq long, kind string, role string, text string"
MESSAGES_SCHEMA = "conv_id long, turn long, message_id long, role string, text string"
TEMPLATE = ChatTemplate()


def test_out_of_order_and_duplicate_events_match_sequential_replay(spark):
    rng, events, state = random.Random(1), [], {}
    for seq in range(3_000):
        key, text = (rng.randrange(40), rng.randrange(8), 0), f"<{seq}>"
        kind = (
            rng.choices(("delta", "edit", "regenerate", "delete"), (8, 1, 1, 1))[0]
            if key in state
            else "message"
        )
        events.append((*key, seq, kind, "user" if kind == "message" else None, text))
        state[key] = (
            state[key] and state[key] + text
            if kind == "delta"
            else None if kind == "delete" else text
        )
    log = events + rng.sample(events, 500)
    rng.shuffle(log)
    expected = [(*key, "user", text) for key, text in state.items() if text]
    assert sort_rows(
        reconstruct_messages(documents(spark, log, EVENTS_SCHEMA)).collect()
    ) == sort_rows(expected)


def test_reconstruction_handles_nulls_and_sequence_ties(spark):
    log = [
        (None, None, None, None, "message", None, None),
        (1, 0, 0, None, "message", "user", "early"),
        (1, 0, 0, 1, "delta", None, " b"),
        (1, 0, 0, 1, "delta", None, " a"),
        (1, 0, 0, 2, "typing", None, "ignored"),
        (1, 0, 0, 3, None, None, "ignored"),
        (1, 1, 0, 5, "message", "assistant", "z"),
        (1, 1, 0, 5, "edit", None, "edited"),
        (1, 2, 0, 1, "delta", None, "orphan"),
    ]
    expected = [
        (None, None, None, "", ""),
        (1, 0, 0, "user", "early a b"),
        (1, 1, 0, "assistant", "edited"),
    ]
    expected.append((1, 2, 0, "", "orphan"))
    assert sort_rows(
        reconstruct_messages(documents(spark, log, EVENTS_SCHEMA)).collect()
    ) == sort_rows(expected)


def test_renders_expected_text_and_loss_spans(spark):
    messages = [
        (1, 1, 0, "assistant", "é</s>"),
        (1, 0, 0, "user", "hi"),
        (1, 2, 0, None, None),
    ]
    [row] = render(documents(spark, messages, MESSAGES_SCHEMA)).collect()
    turns = ["user<|im_sep|>hi", "assistant<|im_sep|>é<\\/s>", "<|im_sep|>"]
    assert row.text == "".join(f"<|im_start|>{turn}<|im_end|>" for turn in turns)
    assert [row.text[start:stop] for start, stop in row.loss_spans] == ["é<\\/s>"]


def test_adversarial_content_round_trips_without_injecting_turns(spark):
    rng = random.Random(2)
    fragments = [
        *TEMPLATE.controls,
        "\\",
        "<",
        "<|",
        "|>",
        "<\\|im_end|>",
        "\n",
        "$1",
        "🙂",
        "ok",
    ]

    def make_payload() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    turns = [
        (rng.choice(["user", "assistant", make_payload()]), make_payload())
        for _ in range(1_000)
    ]
    turns += [("assistant", "long " * 200_000), ("user", "twice"), ("user", "twice")]
    turn_numbers = [*range(-5, len(turns) - 7), None, None]
    messages_df = documents(
        spark,
        [
            (7, number, 0, *turn)
            for number, turn in zip(turn_numbers, turns, strict=True)
        ],
        MESSAGES_SCHEMA,
    )
    text = F.col("text")
    parsed_df = render(messages_df, turns_per_part=100).select(
        "part",
        text,
        TEMPLATE.turns(text).alias("turns"),
        TEMPLATE.loss_text(text, F.col("loss_spans")).alias("loss"),
    )
    parts = sorted(parsed_df.collect())
    assert max(len(part.turns) for part in parts) == 100
    assert [tuple(turn) for part in parts for turn in part.turns] == turns
    assert "".join(part.loss for part in parts) == "".join(
        text for role, text in turns if role == "assistant"
    )
    full_text = "".join(part.text for part in parts)
    assert [full_text.count(control) for control in TEMPLATE.controls] == [
        len(turns)
    ] * 3 + [0] * len(TEMPLATE.reserved)


def test_uses_no_python_udfs_and_handles_empty_log(spark, capsys):
    render(
        reconstruct_messages(
            documents(spark, [(1, 0, 0, 0, "message", "user", "hi")], EVENTS_SCHEMA)
        )
    ).explain()
    assert not re.search("Python|Arrow", capsys.readouterr().out)
    assert (
        render(reconstruct_messages(documents(spark, [], EVENTS_SCHEMA))).collect()
        == []
    )


@pytest.mark.parametrize(
    "markers", [{"separator": "\n"}, {"closing": "##"}, {"opening": "<|im_end|>x"}]
)
def test_rejects_template_with_unparseable_markers(markers):
    with pytest.raises(ValueError):
        ChatTemplate(**markers)
