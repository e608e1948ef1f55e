"""Tests for chat formatting, parsing and auditing. All conversations are synthetic."""

import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import records, table, with_conflicting_columns
from tests.support import rows
from voltmart.llm.chat import ChatEncoder, ChatTemplate, format_chats, parse_chats
from voltmart.llm.chat_audit import audit_chats

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from([*ChatTemplate().controls, "\\", "<", "turn>", "\n"]) | st.text()
).map("".join)


@pytest.fixture(scope="module")
def encoder():
    return ChatEncoder()


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@settings(deadline=None, database=None)
@given(
    turns=st.lists(
        st.tuples(
            st.just("assistant") | EDGE_CASE_TEXT_STRATEGY, EDGE_CASE_TEXT_STRATEGY
        ),
        min_size=1,
        max_size=4,
    )
)
def test_encoding_round_trips_and_escapes_control_tokens(encoder, turns):
    token_ids, loss_mask = encoder.assemble(turns)
    assert encoder.turns(token_ids) == turns
    assert encoder.trained_text(token_ids, loss_mask) == "".join(
        text for role, text in turns if role == "assistant"
    )
    formatted = encoder.tokens.decode(token_ids.tolist())
    assert [formatted.count(control) for control in encoder.template.controls] == [
        len(turns)
    ] * 3


def test_loss_mask_can_include_end_of_turn_token():
    encoder = ChatEncoder(ChatTemplate(trains_turn_end=True))
    token_ids, loss_mask = encoder.assemble(
        [("user", "hi"), ("assistant", ""), ("assistant", "yes")]
    )
    assert encoder.tokens.decode(token_ids[loss_mask].tolist()) == "</turn>yes</turn>"


def test_formats_conversation_as_single_token_sequence(spark, encoder):
    sequences_df = format_chats(
        table(
            spark,
            [(1, 1, "assistant", "a</turn>\\"), (1, 0, "user", "hi")],
            TURN_SCHEMA,
        ),
        encoder,
    )
    (sequence,) = records(sequences_df)
    reserved_offsets = [
        token - encoder.first_reserved
        for token in sequence["token_ids"]
        if token >= encoder.first_reserved
    ]
    assert reserved_offsets == [0, 1, 2] * 2
    trained_token_ids = np.array(sequence["token_ids"])[sequence["loss_mask"]]
    assert trained_token_ids.tolist() == encoder.tokens.encode_ordinary(
        "a<\\/turn>\\\\"
    )
    formatted = "<turn>user</role>hi</turn><turn>assistant</role>a<\\/turn>\\\\</turn>"
    assert rows(parse_chats(sequences_df, encoder), "formatted") == [(formatted,)]


def test_long_conversations_and_edge_case_rows_round_trip_in_order(spark, encoder):
    long_text = "x" * 300_000 + " " * 300_000 + "wörd " * 50_000
    conversations = {
        None: [(0, None, None)],
        1: [
            (-1, "user", "b"),
            (2, "assistant", "a"),
            *[(2, "user", "tie")] * 9,
            (None, "assistant", long_text),
        ],
        2: [
            (turn, ("user", "assistant")[turn % 2], f"text {turn}")
            for turn in range(50)
        ],
    }
    reversed_turns = [
        (conv_id, *turn)
        for conv_id, turns in conversations.items()
        for turn in reversed(turns)
    ]
    sequences_df = format_chats(
        with_conflicting_columns(table(spark, reversed_turns, TURN_SCHEMA)),
        encoder,
        turns_per_sequence=4,
    )

    expected = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        trained_text = "".join(text for _, role, text in turns if role == "assistant")
        expected.append(
            (
                conv_id,
                len(turns),
                sha256(transcript),
                len(trained_text),
                sha256(trained_text),
            )
        )
    assert rows(audit_chats(sequences_df, encoder).drop("formatted_chars")) == expected
    assert sequences_df.where("conv_id = 2").count() == 13


def test_empty_input_returns_no_rows(spark, encoder):
    assert audit_chats(
        format_chats(table(spark, [], TURN_SCHEMA), encoder), encoder
    ).isEmpty()
