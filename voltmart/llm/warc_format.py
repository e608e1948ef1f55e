"""Zstandard-compressed WARC files, following the International Internet Preservation Consortium specification.

A file may start with a skippable frame containing a dictionary. Each record is compressed as a separate frame, so
a reader that has the dictionary can start at any record.
"""

import io
import struct
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import zstandard

# Magic number of the skippable dictionary frame. It is followed by the dictionary length.
DICTIONARY_MAGIC = 0x184D2A5D
_SKIPPABLE_HEADER = "<II"
_SKIPPABLE_HEADER_BYTES = 8
_MIN_SAMPLES = 8
# Fixed segment and match lengths avoid a parameter search during training.
_TRAINING_PARAMS = {"k": 512, "d": 8}


def train_dictionary(records: list[bytes], size: int, level: int) -> bytes:
    """Train a dictionary of at most `size` bytes. Return empty bytes if there are too few records."""
    if len(records) < _MIN_SAMPLES:
        return b""
    return zstandard.train_dictionary(
        size, records, level=level, **_TRAINING_PARAMS
    ).as_bytes()


def write_records(
    file: BinaryIO, records: Iterable[bytes], dictionary: bytes, level: int
) -> int:
    """Write a complete archive and return the number of records written."""
    if dictionary:
        file.write(
            struct.pack(_SKIPPABLE_HEADER, DICTIONARY_MAGIC, len(dictionary))
            + dictionary
        )
    compressor = zstandard.ZstdCompressor(
        level, _load_zstd_dictionary(dictionary), write_checksum=True
    )
    count = 0
    for record in records:
        file.write(compressor.compress(record))
        count += 1
    return count


def read_records(file: BinaryIO) -> Iterator[tuple[str, bytes]]:
    """Yield the header and content block of each record in a seekable archive."""
    decompressor = zstandard.ZstdDecompressor(
        _load_zstd_dictionary(_read_dictionary(file))
    )
    reader = io.BufferedReader(
        decompressor.stream_reader(file, read_across_frames=True)
    )
    while reader.peek(1):
        header, length = _read_header(reader)
        block = reader.read(length)
        if reader.read(4) != b"\r\n\r\n":
            raise ValueError("A WARC record doesn't end where its Content-Length says")
        yield header, block


def _read_dictionary(file: BinaryIO) -> bytes:
    """Read the dictionary, if any, and leave the file positioned at the first record.

    Also handles compressed dictionaries, which other writers may produce.
    """
    magic, length = struct.unpack(
        _SKIPPABLE_HEADER,
        file.read(_SKIPPABLE_HEADER_BYTES).ljust(_SKIPPABLE_HEADER_BYTES),
    )
    if magic != DICTIONARY_MAGIC:
        file.seek(0)
        return b""
    dictionary = file.read(length)
    if dictionary.startswith(zstandard.FRAME_HEADER):
        return zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
    return dictionary


def _read_header(reader: BinaryIO) -> tuple[str, int]:
    lines, length = [], None
    while (line := reader.readline()) not in (b"\r\n", b""):
        lines.append(line)
        if line[:15].lower() == b"content-length:":
            length = int(line[15:])
    if length is None or not lines[0].startswith(b"WARC/"):
        raise ValueError("A WARC record lacks its version line or its Content-Length")
    return b"".join(lines).decode(errors="replace"), length


def _load_zstd_dictionary(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None
