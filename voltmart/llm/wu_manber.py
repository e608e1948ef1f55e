"""Wu-Manber (1994) multi-pattern search, vectorized over many cursors that scan the text in lockstep.

A window the length of the shortest pattern slides over the text. Its suffix block is looked up in a shift table to
find how far it can advance without skipping a match. When the shift is zero, the hashes of the suffix and prefix
blocks select a bucket of candidate patterns, which are verified directly against the text.
"""

import numpy as np

from voltmart.llm.word_stream import read_blocks, expand_run_lengths

# The shortest pattern limits the maximum shift, so short patterns get separate tables.
_LENGTH_CLASSES = (6, 12, 24)
_MAX_WINDOW = 64
_BYTES_PER_CURSOR = 256
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class PatternSet:
    """Non-empty patterns given as byte ranges of `data`. `data` and searched texts must end in eight padding bytes."""

    def __init__(self, data: bytes, starts: np.ndarray, ends: np.ndarray):
        self._data = data
        self._starts = starts
        self._ends = ends
        classes = np.digitize(ends - starts, _LENGTH_CLASSES)
        self._tables = [
            _SearchTables(data, starts, ends, np.flatnonzero(classes == c))
            for c in np.unique(classes)
        ]

    def find(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and pattern index of every match, including overlapping matches."""
        candidates = np.hstack(
            [
                np.empty((2, 0), np.int64),
                *(tables.candidates(text) for tables in self._tables),
            ]
        )
        positions, patterns = candidates
        ranges = zip(
            positions.tolist(),
            self._starts[patterns].tolist(),
            self._ends[patterns].tolist(),
            strict=True,
        )
        is_match = np.fromiter(
            (text.startswith(self._data[start:end], pos) for pos, start, end in ranges),
            bool,
        )
        return positions[is_match], patterns[is_match]


class _SearchTables:
    """Shift table and hash buckets for the patterns in one length class."""

    def __init__(
        self, data: bytes, starts: np.ndarray, ends: np.ndarray, patterns: np.ndarray
    ):
        starts, ends = starts[patterns], ends[patterns]
        self._window = min(int((ends - starts).min()), _MAX_WINDOW)
        self._block = min(8, self._window // 2 + 1)
        self._suffix = self._window - self._block
        self._bits = int(np.clip(len(patterns).bit_length() + 7, 16, 26))

        self._shifts = np.full(1 << self._bits, self._suffix + 1, np.uint8)
        for offset in range(self._suffix + 1):
            self._shifts[self._hash(data, starts + offset)] = self._suffix - offset
        keys = self._bucket_keys(data, starts)
        order = np.argsort(keys)
        self._keys = keys[order]
        self._patterns = patterns[order]

    def candidates(self, text: bytes) -> np.ndarray:
        """Return candidate matches as a two-row array of start positions and pattern indices."""
        positions = self._stops(text)
        keys = self._bucket_keys(text, positions)
        bucket_starts = self._keys.searchsorted(keys)
        position_ids, offsets = expand_run_lengths(
            self._keys.searchsorted(keys, side="right") - bucket_starts
        )
        return np.vstack(
            [
                positions[position_ids],
                self._patterns[bucket_starts[position_ids] + offsets],
            ]
        )

    def _stops(self, text: bytes) -> np.ndarray:
        """Return the scanned window positions with a zero shift. Each cursor scans its own segment of the text."""
        scan_end = len(text) - 8 - self._window + 1
        cursors = np.arange(0, scan_end, _BYTES_PER_CURSOR)
        limits = np.minimum(cursors + _BYTES_PER_CURSOR, scan_end)
        positions = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._hash(text, cursors + self._suffix)]
            positions.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(positions)

    def _bucket_keys(self, data: bytes, starts: np.ndarray) -> np.ndarray:
        return self._hash(data, starts + self._suffix) << self._bits | self._hash(
            data, starts
        )

    def _hash(self, data: bytes, starts: np.ndarray) -> np.ndarray:
        return (
            read_blocks(data, starts, self._block) * _ODD_MULTIPLIER
            >> np.uint64(64 - self._bits)
        ).view(np.int64)
