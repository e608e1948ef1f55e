import base64
import hashlib
import io
import struct
from collections import Counter

import pytest
import zstandard
from pyspark import TaskContext
from pyspark.sql.functions import udf

from tests.llm.support import generate_text, records, table, with_conflicting_columns
from tests.support import LARGE_TABLE_CONF, rows, settings
from voltmart.llm.warc import read_warc, write_warc
from voltmart.llm.warc_format import read_records, train_dictionary, write_records

PAGE_SCHEMA = "page_id long, url string, html string"
PAGE_TEMPLATE = f"<html><nav>{generate_text(0, 150)}</nav><p>{{}}</p></html>"


def generate_site_pages(count):
    return [
        (
            page_id,
            f"https://example.org/{page_id}",
            PAGE_TEMPLATE.format(generate_text(page_id, 30)),
        )
        for page_id in range(count)
    ]


def test_archive_has_dictionary_frame_and_one_compressed_frame_per_record(
    spark, tmp_path
):
    write_warc(
        table(spark, generate_site_pages(200), PAGE_SCHEMA).coalesce(1),
        str(tmp_path / "a b%"),
        sample_records=50,
    )
    (archive,) = (path.read_bytes() for path in tmp_path.glob("*/*.warc.zst"))
    magic, dict_size = struct.unpack("<II", archive[:8])
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(archive[8 : 8 + dict_size])
    )
    remaining = archive[8 + dict_size :]
    warc_records = []
    while remaining:
        frame_decoder = decompressor.decompressobj()
        warc_records.append(frame_decoder.decompress(remaining))
        remaining = frame_decoder.unused_data

    assert magic == 0x184D2A5D
    for record, (_, url, html) in zip(
        warc_records, generate_site_pages(200), strict=True
    ):
        header, _, block = record.partition(b"\r\n\r\n")
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and f"WARC-Target-URI: {url}\r\n".encode() in header
        )
        assert header.endswith(b"Content-Length: %d" % (len(block) - 4))
        assert block.endswith(f"\r\n\r\n{html}\r\n\r\n".encode())
    assert (
        len(archive) - dict_size
        < sum(len(zstandard.compress(record)) for record in warc_records) / 2
    )


def test_edge_case_pages_round_trip_and_duplicates_refer_to_highest_id(spark, tmp_path):
    # The test data includes a synthetic payload and URL that mimic WARC syntax.
    warc_like_payload = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\né"
    pages = [
        (None, "u", "copy"),
        (1, "http://a/\r\nWARC-Type: revisit", warc_like_payload),
        (2, None, None),
        (3, "u", ""),
        (4, "u", "copy"),
        (9, "v", "copy"),
        (9, "v", "copy"),
        (10, "u", "😀" * 10**6),
    ]
    with settings(spark, LARGE_TABLE_CONF):
        write_warc(
            with_conflicting_columns(table(spark, pages, PAGE_SCHEMA)),
            str(tmp_path / "out"),
        )
    actual = sorted(
        records(read_warc(spark, str(tmp_path / "out"))),
        key=lambda row: row["page_id"] or 0,
    )

    assert [row["refers_to"] for row in actual] == [
        9,
        None,
        3,
        None,
        9,
        None,
        None,
        None,
    ]
    assert [row["url"] for row in actual[1:3]] == [
        "http://a/%0D%0AWARC-Type:%20revisit",
        "about:blank",
    ]
    record_ids = {row["page_id"]: row["record_id"] for row in actual}
    for row, (page_id, _, html) in zip(actual, pages, strict=True):
        payload = (html or "").encode()
        original_id = row["refers_to"]
        assert (row["page_id"], row["payload_bytes"]) == (page_id, len(payload))
        assert (
            row["payload_digest"]
            == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        )
        expected = (
            ("revisit", None, record_ids[original_id])
            if original_id
            else ("response", payload, None)
        )
        assert (row["record_type"], row["payload"], row["refers_to_record"]) == expected


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = table(
        spark,
        [(1, "u", "abc"), (2, "u", "abc"), (3, "u", "abé"), (4, "u", "abé")],
        PAGE_SCHEMA,
    )
    write_warc(pages_df, str(tmp_path / "out"), min_revisit_bytes=4)
    assert rows(
        read_warc(spark, str(tmp_path / "out")).where("record_type = 'revisit'"),
        "page_id",
    ) == [(3,)]


def test_task_retries_do_not_duplicate_records(spark, tmp_path):
    @udf("boolean", useArrow=False)
    def fail_on_first_attempt(page_id):
        if page_id % 50 == 49 and TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost by the test")
        return True

    write_warc(
        table(spark, generate_site_pages(150), PAGE_SCHEMA)
        .checkpoint()
        .where(fail_on_first_attempt("page_id")),
        str(tmp_path / "out"),
    )
    assert Counter(rows(read_warc(spark, str(tmp_path / "out")), "page_id")) == {
        (n,): 1 for n in range(150)
    }


def test_truncated_archive_raises(spark, tmp_path):
    write_warc(
        table(spark, generate_site_pages(20), PAGE_SCHEMA).coalesce(1),
        str(tmp_path / "out"),
    )
    (archive,) = tmp_path.glob("out/*.warc.zst")
    archive.write_bytes(archive.read_bytes()[:-40])
    with pytest.raises(Exception, match="19 records, but 20"):
        read_warc(spark, str(tmp_path / "out")).collect()


def test_reads_dictionary_compressed_by_another_writer():
    warc_records = [
        b"WARC/1.0\r\ncontent-length: 3\r\n\r\n%03d\r\n\r\n" % i for i in range(100)
    ]
    dictionary = train_dictionary(warc_records, 1024, 3)
    buffer = io.BytesIO()
    write_records(buffer, warc_records, dictionary, 3)
    compressed_dict = zstandard.compress(dictionary)
    archive = (
        struct.pack("<II", 0x184D2A5D, len(compressed_dict))
        + compressed_dict
        + buffer.getvalue()[8 + len(dictionary) :]
    )
    assert [block for _, block in read_records(io.BytesIO(archive))] == [
        b"%03d" % i for i in range(100)
    ]


def test_empty_input_writes_no_archive_and_existing_directory_raises(spark, tmp_path):
    assert write_warc(table(spark, [], PAGE_SCHEMA), str(tmp_path / "out")).isEmpty()
    assert read_warc(spark, str(tmp_path / "out")).isEmpty()
    with pytest.raises(FileExistsError):
        write_warc(table(spark, [], PAGE_SCHEMA), str(tmp_path))
