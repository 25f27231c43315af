"""Tests for chat formatting. All chat turns and attachment URIs are synthetic."""

import hashlib
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from brookmill.llm.chat import digest_conversations, format_conversations
from brookmill.llm.chat_parts import PARTS_TYPE, Text, text_parts
from brookmill.llm.chat_template import (
    CONTROL_STRINGS,
    ChatTemplate,
    Flattener,
    parse_turns,
)
from brookmill.llm.tables import SCHEMAS
from brookmill.session import create_literal_df
from tests.llm.support import generate_text, with_clashing_columns
from tests.support import assert_rows

ADVERSARIAL_TEXT = st.lists(
    st.sampled_from([*CONTROL_STRINGS, "<|end|>\n", "<|content|>", *"\\<|>[s\n😀"])
).map("".join)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(ADVERSARIAL_TEXT, st.lists(ADVERSARIAL_TEXT, max_size=3)), max_size=4
    )
)
def test_content_round_trips_without_injecting_control_strings(turns):
    flattener = Flattener(ChatTemplate())
    for role, texts in turns:
        flattener.add_turn(role, map(Text, texts))
    assert list(parse_turns(flattener.text)) == [
        (role, "".join(texts)) for role, texts in turns
    ]
    assert sum(map(flattener.text.count, CONTROL_STRINGS)) == 3 * len(turns)


def test_attachments_become_ordered_placeholders_with_uris_and_token_counts(spark):
    figure = {"type": "image", "uri": "figure.png", "width": 28, "height": 29}
    question = [
        {"type": "text", "text": "See "},
        {"type": "image", "uri": "cat.png"},
        None,
        {"type": "audio", "uri": "purr.wav", "seconds": 1.5},
        {"type": "audio", "seconds": math.nan},
    ]
    answer = [
        {"type": "text", "text": "Here:"},
        {
            "type": "document",
            "uri": "a.pdf",
            "pages": 2,
            "parts": [{"type": "text", "text": "<|image_1|>"}, figure],
        },
        {"type": None, "text": "done"},
        {"type": "video", "uri": "b.mp4"},
    ]
    rows = [(1, 1, "assistant", answer), (1, 0, "user", question), (1, 2, "user", None)]
    turns_df = create_literal_df(
        spark, rows, f"conv_id bigint, turn bigint, role string, parts {PARTS_TYPE}"
    )
    (row,) = format_conversations(turns_df).collect()
    assert row.text == (
        "<|turn|>user<|content|>See <|image_1|><|audio_2|><|audio_3|><|end|>\n"
        "<|turn|>assistant<|content|>Here:<|document_4|><\\|image_1|><|image_5|><|/document|>"
        "done<|document_6|><|/document|><|end|>\n"
        "<|turn|>user<|content|><|end|>\n"
    )
    assert [
        (row.text[attachment.start : attachment.end], attachment.uri, attachment.tokens)
        for attachment in row.attachments
    ] == [
        ("<|image_1|>", "cat.png", 256),
        ("<|audio_2|>", "purr.wav", 38),
        ("<|audio_3|>", None, 750),
        ("<|document_4|>", "a.pdf", 512),
        ("<|image_5|>", "figure.png", 2),
        ("<|document_6|>", "b.mp4", 256),
    ]
    assert row.attachment_tokens == 1814
    assert [row.text[start:end] for start, end in row.loss_spans] == ["Here:", "done"]


@pytest.mark.parametrize(
    "options",
    [{}, {"block_turns": 7, "segment_chars": 100}],
    ids=["whole", "in segments"],
)
def test_edge_case_conversations_round_trip(spark, options):
    conversations = {
        None: [(0, "user", "no id")],
        1: [
            (None, "system", "first"),
            (-9, None, None),
            (0, "assistant", ""),
            (1, "assistant", "</s>\\"),
        ],
        2: [
            (0, "assistant", "a"),
            (0, "assistant", "a"),
            (0, "assistant", "b"),
            (0, "user", "😀"),
        ],
        3: [(n, ("user", "assistant")[n % 2], f"<|end|>\n{n}") for n in range(3000)],
        4: [(0, "assistant", generate_text(300_000, seed=1)), (1, "user", "and on")],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ][::-1]
    turns_df = with_clashing_columns(
        create_literal_df(spark, rows, SCHEMAS["conversations"])
    )
    segments_df = format_conversations(
        turns_df.withColumn("parts", text_parts(col("text"))), **options
    )
    expected = []
    for conv_id, conv_turns in conversations.items():
        full_text = "".join(
            f"{role or ''}\n{text or ''}\n" for _, role, text in conv_turns
        )
        loss_text = "".join(text for _, role, text in conv_turns if role == "assistant")
        expected.append(
            (
                conv_id,
                len(conv_turns),
                sha256(full_text),
                len(loss_text),
                sha256(loss_text),
            )
        )
    assert_rows(digest_conversations(segments_df).drop("formatted_chars"), expected)
    assert segments_df.agg(F.max("n_turns")).first()[0] <= options.get(
        "block_turns", 1024
    )


def test_only_single_segment_conversations_are_marked_whole(spark):
    turn_numbers = {1: [0, 1], 2: [0, 4], 3: [None, 0], 4: [4, 8], None: [0, 9]}
    rows = [
        (conv_id, turn, "user", "hi")
        for conv_id, conv_turns in turn_numbers.items()
        for turn in conv_turns
    ]
    rows += [
        (5, 0, "user", "long" * 50),
        (6, 0, "user", "long" * 50),
        (6, 1, "user", "hi"),
    ]
    turns_df = create_literal_df(spark, rows, SCHEMAS["conversations"]).withColumn(
        "parts", text_parts(col("text"))
    )
    segments_df = format_conversations(turns_df, block_turns=4, segment_chars=100)
    split_rows = [(conv_id, False) for conv_id in (2, 3, 4, None, 6)]
    assert_rows(
        segments_df.select("conv_id", "whole"),
        [(1, True), (5, True), *split_rows, *split_rows],
    )
    expected_turn_counts = [(5, 1), (6, 2), *((conv_id, 2) for conv_id in turn_numbers)]
    assert_rows(
        digest_conversations(segments_df).select("conv_id", "n_turns"),
        expected_turn_counts,
    )
    assert digest_conversations(format_conversations(turns_df.limit(0))).collect() == []
