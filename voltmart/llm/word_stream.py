"""Tokenize batches of texts into flat NumPy arrays, for operators that process Arrow batches."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = 0x20
MAX_SLICE_TEXTS = 1024
# Sized so that the arrays for one slice fit in the CPU cache.
_SLICE_BYTES = 512 * 1024
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class WordStream(NamedTuple):
    """UTF-8 words delimited by single spaces, with a leading space, a trailing space and eight bytes of padding.

    `gaps` holds the offset of each space, so word i lies between gaps[i] and gaps[i + 1]. Text t contains the words
    from index firsts[t] up to, but excluding, firsts[t + 1].
    """

    data: bytes
    gaps: np.ndarray
    firsts: np.ndarray

    def word_counts(self) -> np.ndarray:
        return np.diff(self.firsts)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, first word index and word count of each sliding window.

        A text with at least one but fewer than `width` words produces a single window.
        """
        counts = self.word_counts()
        text_ids, offsets = expand_run_lengths(
            np.maximum(counts - width + 1, np.minimum(counts, 1))
        )
        return (
            text_ids,
            self.firsts[text_ids] + offsets,
            np.minimum(counts, width)[text_ids],
        )


def build_normalization_table(separators: Iterable[int]) -> bytes:
    """Build a byte translation table that maps separators to spaces and A-Z to lowercase."""
    separator_bytes = bytes(separators)
    return bytes.maketrans(separator_bytes, b" " * len(separator_bytes)).lower()


def split_words(texts: pa.Array, normalization_table: bytes) -> WordStream:
    """Apply `normalization_table` to the texts and split them into words. Null texts produce no words."""
    space = pa.scalar(" ", pa.large_string())
    empty = pa.scalar("", pa.large_string())
    padded = pc.binary_join_element_wise(
        space, texts.cast(pa.large_string()).fill_null(""), space, empty
    )
    _, offset_buffer, byte_buffer = padded.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(padded) + 1)
    normalized = np.frombuffer(
        byte_buffer[: offsets[-1]].to_pybytes().translate(normalization_table), np.uint8
    )

    in_word = normalized != SPACE
    keep_mask = np.ones(len(normalized), bool)
    np.logical_or(in_word[1:], in_word[:-1], out=keep_mask[1:])
    stream = normalized[keep_mask]
    boundaries = np.flatnonzero(in_word[1:] > in_word[:-1])
    return WordStream(
        stream.tobytes() + bytes(8),
        np.flatnonzero(stream == SPACE),
        boundaries.searchsorted(offsets),
    )


def iter_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts to bound memory usage regardless of batch size."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy()
        + _SLICE_BYTES // MAX_SLICE_TEXTS
    )
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // _SLICE_BYTES
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(texts)]
    ):
        yield texts[start:end]


def read_blocks(
    data: bytes, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Read up to eight bytes at each start offset as a little-endian integer. `data` must end with padding."""
    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    return blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def expand_run_lengths(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its offset within that run."""
    run_ids = np.repeat(np.arange(len(lengths)), lengths)
    return run_ids, np.arange(len(run_ids)) - (np.cumsum(lengths) - lengths)[run_ids]


def lists_by_row(
    row_ids: np.ndarray, values: pa.Array | np.ndarray, row_count: int
) -> pa.ListArray:
    """Group values into one list per row. The input must be sorted by row index."""
    return pa.ListArray.from_arrays(
        row_ids.searchsorted(np.arange(row_count + 1)).astype(np.int32), values
    )
