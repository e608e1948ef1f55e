"""Convert texts to multisets of hashed word shingles. Texts are lowercased and split on ASCII whitespace."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from voltmart.functions.expressions import ColumnOrName
from voltmart.llm.bag_minhash import SPLITMIX_GAMMA, Bags, mix64, compute_signatures
from voltmart.llm.word_stream import (
    MAX_SLICE_TEXTS,
    WordStream,
    build_normalization_table,
    iter_slices,
    lists_by_row,
    read_blocks,
    expand_run_lengths,
    split_words,
)

_NORMALIZATION_TABLE = build_normalization_table(b"\t\n\v\f\r")
_TEXT_BITS = np.uint64(MAX_SLICE_TEXTS.bit_length())
_HASH_BITS = np.uint64(64) - _TEXT_BITS


def band_hashes(
    text: ColumnOrName, shingle_words: int, num_bands: int, rows_per_band: int
) -> Column:
    """Return one hash per LSH band of the text's BagMinHash signature. A text without words has no hashes."""

    def hash_slice(texts: pa.Array) -> pa.Array:
        bags = shingle_bags(texts, shingle_words)
        nonempty_rows = np.flatnonzero(np.bincount(bags.bag, minlength=bags.count))
        salted_signatures = compute_signatures(bags, num_bands * rows_per_band)[
            nonempty_rows
        ] + SPLITMIX_GAMMA * np.arange(num_bands * rows_per_band, dtype=np.uint64)
        hashes = mix64(salted_signatures).reshape(-1, rows_per_band).sum(axis=1)
        return lists_by_row(
            nonempty_rows.repeat(num_bands), hashes.view(np.int64), bags.count
        )

    @arrow_udf("array<long>")
    def bag_minhash_bands(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [hash_slice(text_slice) for text_slice in iter_slices(texts)]
        )

    return bag_minhash_bands(text)


def shingle_occurrences(text: ColumnOrName, shingle_words: int) -> Column:
    """Encode the shingle multiset as a set, with a distinct hash for each occurrence of each shingle.

    The Jaccard similarity of two such sets is the weighted Jaccard similarity of the multisets.
    """

    def hash_slice(texts: pa.Array) -> pa.Array:
        bags = shingle_bags(texts, shingle_words)
        entry_indices, occurrence_indices = expand_run_lengths(bags.weight)
        hashes = bags.element[entry_indices] + SPLITMIX_GAMMA * occurrence_indices.view(
            np.uint64
        )
        return lists_by_row(bags.bag[entry_indices], hashes.view(np.int64), bags.count)

    @arrow_udf("array<long>")
    def numbered_shingles(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [hash_slice(text_slice) for text_slice in iter_slices(texts)]
        )

    return numbered_shingles(text)


def shingle_bags(texts: pa.Array, shingle_words: int) -> Bags:
    """Count the shingles of each text in a slice. A text with fewer than `shingle_words` words is one shingle."""
    stream = split_words(pc.utf8_lower(texts), _NORMALIZATION_TABLE)
    word_hashes = np.append(_word_hashes(stream), np.zeros(shingle_words, np.uint64))
    text_indices, window_starts, word_counts = stream.windows(shingle_words)
    shingles = word_hashes[window_starts]
    for offset in range(1, shingle_words):
        shingles = shingles * SPLITMIX_GAMMA + word_hashes[window_starts + offset] * (
            offset < word_counts
        )
    keys = text_indices.view(np.uint64) << _HASH_BITS | mix64(shingles) >> _TEXT_BITS
    keys, weights = np.unique(keys, return_counts=True)
    return Bags(
        len(texts), (keys >> _HASH_BITS).view(np.int64), keys << _TEXT_BITS, weights
    )


def _word_hashes(stream: WordStream) -> np.ndarray:
    """Hash each word in full, in 8-byte blocks."""
    starts = stream.gaps[:-1] + 1
    lengths = np.diff(stream.gaps) - 1
    hashes = mix64(
        read_blocks(stream.data, starts, lengths)
        + SPLITMIX_GAMMA * lengths.view(np.uint64)
    )
    word_indices, block_indices = expand_run_lengths((lengths - 1) >> 3)
    byte_offsets = 8 * (block_indices + 1)
    tail_blocks = read_blocks(
        stream.data,
        starts[word_indices] + byte_offsets,
        lengths[word_indices] - byte_offsets,
    )
    np.add.at(
        hashes,
        word_indices,
        mix64(tail_blocks - SPLITMIX_GAMMA * byte_offsets.view(np.uint64)),
    )
    return hashes
