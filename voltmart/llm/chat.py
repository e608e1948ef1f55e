"""Token-level chat formatting.

Each turn is encoded as a turn-start token, the role, a header-end token, the text and a turn-end token. Roles
and texts are encoded separately and the special tokens are inserted between them, so no token spans a boundary
and content can never produce a special token. Control strings in the content are also escaped to keep the
decoded text unambiguous.
"""

import base64
import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, asc_nulls_last, coalesce, expr, lit

from voltmart.functions.text import null_to_empty
from voltmart.llm.row_stream import map_rows

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# Pre-tokenization regex used by this family of byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# BPE merging is quadratic in the length of an unbroken run, so very long runs are encoded in chunks.
_MAX_RUN_CHARS = 4096
_LONG_RUN_PATTERN = re.compile(rf"(\S{{{_MAX_RUN_CHARS}}}|\s{{{_MAX_RUN_CHARS}}})")
_SEGMENTS_PER_TURN, _TEXT_SEGMENT = 5, 3


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings and loss mask settings. Control strings get the first token ids after the vocabulary."""

    turn_start: str = "<turn>"
    header_end: str = "</role>"
    turn_end: str = "</turn>"
    trained_roles: tuple[str, ...] = ("assistant",)
    trains_turn_end: bool = False

    def __post_init__(self) -> None:
        if len(set(self.controls)) < 3 or any(
            len(control) < 2 or "\\" in control for control in self.controls
        ):
            raise ValueError(
                "Control strings must differ, have two characters or more and hold no backslash"
            )

    @property
    def controls(self) -> tuple[str, str, str]:
        return self.turn_start, self.header_end, self.turn_end

    def escape(self, content: str) -> str:
        """Double every backslash and insert a backslash after the first character of every control string."""
        content = content.replace("\\", "\\\\")
        for control in self.controls:
            while control in content:
                content = content.replace(control, f"{control[0]}\\{control[1:]}")
        return content

    @staticmethod
    def unescape(content: str) -> str:
        return re.sub(r"(?s)\\(.)", r"\1", content)


class ChatEncoder:
    """Encodes chats with a template and a byte-level BPE vocabulary, loaded from TOKENIZER_DIR by default."""

    def __init__(
        self, template: ChatTemplate = ChatTemplate(), rank_file: str | None = None
    ):
        lines = (
            Path(rank_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
            .read_bytes()
            .splitlines()
        )
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
        self.template = template
        self.first_reserved = max(ranks.values()) + 1
        special_ids = {
            control: self.first_reserved + offset
            for offset, control in enumerate(template.controls)
        }
        self.tokens = tiktoken.Encoding(
            "chat",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_ids,
        )

    def assemble(self, turns: list[tuple[str, str]]) -> tuple[np.ndarray, np.ndarray]:
        """Encode (role, text) pairs into token ids and a loss mask."""
        start, header_end, end = ([self.first_reserved + offset] for offset in range(3))
        segments = [
            segment
            for role, text in turns
            for segment in (
                start,
                self._encode(role),
                header_end,
                self._encode(text),
                end,
            )
        ]
        segment_offsets = np.cumsum([0, *map(len, segments)])
        is_trained = [role in self.template.trained_roles for role, _ in turns]
        trained_segments = (
            np.flatnonzero(is_trained) * _SEGMENTS_PER_TURN + _TEXT_SEGMENT
        )
        mask_deltas = np.zeros(segment_offsets[-1] + 1, np.int8)
        mask_deltas[segment_offsets[trained_segments]] += 1
        mask_deltas[
            segment_offsets[trained_segments + 1 + self.template.trains_turn_end]
        ] -= 1
        return (
            np.concatenate(segments).astype(np.int32),
            np.cumsum(mask_deltas[:-1]) > 0,
        )

    def turns(self, token_ids: np.ndarray) -> list[tuple[str, str]]:
        """Decode token ids back into the (role, text) pairs passed to `assemble`."""
        delimiter_positions = np.flatnonzero(token_ids >= self.first_reserved).reshape(
            -1, 3
        )
        return [
            (
                self._decode(token_ids[start + 1 : header_end]),
                self._decode(token_ids[header_end + 1 : end]),
            )
            for start, header_end, end in delimiter_positions
        ]

    def trained_text(self, token_ids: np.ndarray, loss_mask: np.ndarray) -> str:
        return self._decode(token_ids[loss_mask])

    def _encode(self, content: str) -> np.ndarray:
        escaped = self.template.escape(content)
        chunks = (
            _LONG_RUN_PATTERN.split(escaped)
            if len(escaped) > _MAX_RUN_CHARS
            else [escaped]
        )
        return np.concatenate(
            [np.array(self.tokens.encode_ordinary(chunk), np.int32) for chunk in chunks]
        )

    def _decode(self, token_ids: np.ndarray) -> str:
        return self.template.unescape(self.tokens.decode(token_ids.tolist()))


def format_chats(
    turns: DataFrame, encoder: ChatEncoder, turns_per_sequence: int = 256
) -> DataFrame:
    """Encode rows of conv_id, turn (an integer), role and text into conv_id, section, part, token_ids, loss_mask.

    A typical conversation produces one row. Longer ones are split across multiple rows, ordered by section and
    part, and their sections are encoded in parallel. Nothing is truncated.

    Null roles and texts are treated as empty. Rows with a null conv_id form one conversation. Null turn numbers
    sort last, ties are broken by role and text, and duplicate rows become repeated turns. Other columns are
    ignored, and empty input returns an empty result.
    """
    section = coalesce(
        expr(f"turn div {turns_per_sequence:d}"), lit(2**63 - 1)
    ).alias("section")
    rows = turns.select(
        "conv_id",
        section,
        "turn",
        *(null_to_empty(name).alias(name) for name in ("role", "text")),
    )
    sorted_turns = rows.repartition("conv_id", "section").sortWithinPartitions(
        "conv_id", "section", asc_nulls_last("turn"), "role", "text"
    )

    def encode_sequences(sorted_rows: Iterable[tuple]) -> Iterator[tuple]:
        for key, group in groupby(sorted_rows, lambda row: row[:2]):
            for part, chunk in enumerate(
                _iter_chunks((row[2:] for row in group), turns_per_sequence)
            ):
                yield *key, part, *encoder.assemble(chunk)

    schema = (
        f"{_sequence_key_schema(turns)}, token_ids array<int>, loss_mask array<boolean>"
    )
    return map_rows(sorted_turns.drop("turn"), encode_sequences, schema)


def parse_chats(sequences: DataFrame, encoder: ChatEncoder) -> DataFrame:
    """Decode sequences from token ids and masks alone into conv_id, section, part, formatted, turns, trained_text."""

    @arrow_udf(
        "formatted string, turns array<struct<role: string, text: string>>, trained_text string"
    )
    def decode_sequences(token_ids: pa.Array, loss_masks: pa.Array) -> pa.Array:
        ids = [row.values.to_numpy() for row in token_ids]
        masks = (row.values.to_numpy(zero_copy_only=False) for row in loss_masks)
        turn_type = pa.struct({"role": pa.string(), "text": pa.string()})
        columns = {
            "formatted": pa.array(
                (encoder.tokens.decode(row.tolist()) for row in ids), pa.string()
            ),
            "turns": pa.array(map(encoder.turns, ids), pa.list_(turn_type)),
            "trained_text": pa.array(
                map(encoder.trained_text, ids, masks), pa.string()
            ),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    decoded = sequences.withColumn(
        "decoded", decode_sequences("token_ids", "loss_mask")
    )
    return decoded.select("conv_id", "section", "part", "decoded.*")


def _sequence_key_schema(turns: DataFrame) -> str:
    return f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, section long, part int"


def _iter_chunks(items: Iterator[tuple], size: int) -> Iterator[list[tuple]]:
    while chunk := list(islice(items, size)):
        yield chunk
