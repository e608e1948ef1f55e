"""Digests of formatted conversations, used to reconcile a training set with its source data."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, concat, length, lit, size, transform

from voltmart.llm.chat import ChatEncoder, parse_chats
from voltmart.llm.row_stream import map_rows

_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def audit_chats(sequences: DataFrame, encoder: ChatEncoder) -> DataFrame:
    """Compute one audit row per conversation from the token ids and masks produced by `format_chats`.

    turns_sha256 covers each turn's role and text, each followed by a line feed. loss_chars and loss_sha256 cover
    the unescaped text selected by the loss mask. Long conversations are hashed one sequence at a time.
    """
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    audit_columns = (
        size("turns"),
        array_join(lines, ""),
        col("trained_text"),
        length("formatted"),
    )
    parts = parse_chats(sequences, encoder).select(
        "conv_id", "section", "part", *audit_columns
    )
    parts = parts.toDF(
        "conv_id",
        "section",
        "part",
        "n_turns",
        "transcript",
        "trained_text",
        "formatted_chars",
    )
    sorted_parts = (
        parts.repartition("conv_id")
        .sortWithinPartitions("conv_id", "section", "part")
        .drop("section", "part")
    )
    return map_rows(
        sorted_parts,
        _compute_digests,
        f"conv_id {parts.schema['conv_id'].dataType.simpleString()}, {_DIGEST_SCHEMA}",
    )


def _compute_digests(parts: Iterable[tuple]) -> Iterator[tuple]:
    for conv_id, conv_parts in groupby(parts, lambda part: part[0]):
        turns_digest = hashlib.sha256()
        loss_digest = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for _, turn_count, transcript, trained_text, char_count in conv_parts:
            turns_digest.update(transcript.encode())
            loss_digest.update(trained_text.encode())
            n_turns += turn_count
            loss_chars += len(trained_text)
            formatted_chars += char_count
        yield conv_id, n_turns, turns_digest.hexdigest(), loss_chars, loss_digest.hexdigest(), formatted_chars
