"""Test resolving chat events into messages and rendering conversations. All chat turns are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from starsieve.llm.chat import (
    resolve_messages,
    format_conversations,
    parse_turns,
    render_parts,
    extract_trained_texts,
)

EVENT_SCHEMA = "conv_id long, turn long, message_id long, seq long, kind string, role string, text string"
FRAGMENTS = [
    "<|im_end|>",
    "<|im_start|>",
    "<",
    "|",
    "\\",
    "<\\|",
    "\n",
    "%0A",
    "%",
    "$1",
    "é",
    "😀",
    "\ufeff",
    "ok",
    "",
]


def parse_conversations(formatted_df) -> dict:
    text = F.col("formatted")
    spans = F.col("loss_spans")
    rows = formatted_df.select(
        "conv_id", parse_turns(text), extract_trained_texts(text, spans)
    ).collect()
    return {conv_id: (turns, trained_texts) for conv_id, turns, trained_texts in rows}


def test_large_conversation_renders_in_bounded_parts_and_round_trips(spark):
    constant_cols = (
        "1L AS conv_id",
        "0 AS message_id",
        "'message' AS kind",
        "'assistant' AS role",
    )
    events_df = spark.range(25_600).selectExpr(
        "id AS turn", "id AS seq", "repeat('é', 200) || id AS text", *constant_cols
    )
    assert (
        render_parts(resolve_messages(events_df)).select(F.size("loss_spans")).collect()
        == [(256,)] * 100
    )
    assert parse_conversations(format_conversations(events_df))[1][1] == [
        f"{'é' * 200}{turn}" for turn in range(25_600)
    ]
