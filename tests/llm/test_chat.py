"""Tests for chat formatting, using synthetic conversation turns."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import collect_sorted_rows
from tests.llm.samples import EDGE_CASE_TEXTS, with_conflicting_columns
from tillhouse.llm.chat import (
    MARKERS,
    compute_conversation_digests,
    format_conversations,
    load_template,
)
from tillhouse.sources.frames import create_local_dataframe

TEXT_FRAGMENTS = [
    *MARKERS,
    "\\",
    "<",
    "/",
    "turn>",
    "\n",
    " ",
    "é",
    "😀",
    "<|endoftext|>",
]
edge_case_texts = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=8).map("".join)


@pytest.fixture(scope="module")
def template(spark):
    return load_template(spark)


def make_turns_df(spark, rows):
    schema = "conv_id bigint, turn bigint, role string, text string"
    return with_conflicting_columns(create_local_dataframe(spark, rows, schema))


def compute_expected_digests(turns):
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    assistant_text = "".join(text or "" for role, text in turns if role == "assistant")
    digests = [
        sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
    ]
    return len(turns), digests[0], len(assistant_text), digests[1]


@given(
    st.lists(
        st.tuples(st.just("assistant") | edge_case_texts, edge_case_texts | st.text()),
        min_size=1,
    )
)
@settings(database=None, deadline=None)
def test_turns_round_trip_without_marker_injection(template, turns):
    token_ids, loss_mask, _ = template.assemble(turns, "assistant", train_on_end=False)
    assert template.turns(token_ids) == turns
    assert template.trained_text(token_ids, loss_mask) == "".join(
        t for r, t in turns if r == "assistant"
    )
    assert [template.render(token_ids).count(marker) for marker in MARKERS] == [
        len(turns)
    ] * 3
    assert list(token_ids[token_ids >= template.reserved[0]]) == list(
        template.reserved
    ) * len(turns)


def test_segments_encode_independently_and_loss_mask_can_include_end_marker(
    spark, template
):
    turns_df = make_turns_df(
        spark, [(1, 1, "assistant", " Hello"), (1, 0, "user", "Say </turn>")]
    )
    (row,) = format_conversations(turns_df, template, train_on_end=True).collect()
    token_ids = np.array(row.input_ids)
    expected = r"<turn>user<text>Say <\/turn></turn><turn>assistant<text> Hello</turn>"
    assert template.render(token_ids) == expected
    assert list(token_ids[row.loss_mask]) == [
        *template.encoding.encode(" Hello"),
        template.reserved[2],
    ]


def test_edge_case_turns_have_deterministic_order_and_content(spark, template):
    texts = [*EDGE_CASE_TEXTS, "long " * 300_000, " " * 1_200_000 + "x", "last"]
    sequential_turns = [(1, i, "assistant", text) for i, text in enumerate(texts)]
    tied_turns = [
        (2, 0, None, "z"),
        (2, 0, "user", "a"),
        (2, 0, "user", "b"),
        (2, 0, "user", "b"),
    ]
    conversations = [
        [(None, 0, "user", "x")],
        sequential_turns,
        [*tied_turns, (2, None, "assistant", "a")],
    ]
    turns_df = make_turns_df(
        spark, reversed([turn for conv in conversations for turn in conv])
    )
    actual = collect_sorted_rows(
        compute_conversation_digests(format_conversations(turns_df, template), template)
    )
    expected = [
        (conv[0][0], *compute_expected_digests([turn[2:] for turn in conv]))
        for conv in conversations
    ]
    assert [row[:5] for row in actual] == expected


def test_large_conversation_is_split_across_rows(any_spark, template):
    turns = [(("user", "assistant")[i % 2], f"turn {i}") for i in range(2000)]
    turns_df = make_turns_df(any_spark, [(1, i, *turn) for i, turn in enumerate(turns)])
    formatted_df = format_conversations(turns_df, template, part_chars=1000)
    assert max(len(row.input_ids) for row in formatted_df.collect()) < 1000
    assert compute_conversation_digests(formatted_df, template).first()[
        1:5
    ] == compute_expected_digests(turns)


def test_empty_input_returns_no_conversations(spark, template):
    formatted_df = format_conversations(make_turns_df(spark, []), template)
    assert compute_conversation_digests(formatted_df, template).collect() == []
