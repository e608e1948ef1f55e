"""Read and write web pages as dictionary-compressed WARC archives.

Records are serialized and parsed with column expressions; Python tasks only handle compression and streaming I/O.
Folders can be on any storage that both Hadoop and Arrow can access: a shared mount, HDFS, S3 or GCS.
"""

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, pmod, sha1, struct, substring, xxhash64

from voltmart.functions.expressions import alias_columns
from voltmart.functions.text import null_to_empty
from voltmart.llm.row_stream import map_rows
from voltmart.llm.warc_format import read_records, train_dictionary, write_records
from voltmart.llm.warc_records import parse_records, record_bytes
from voltmart.operators.lookup import lookup
from voltmart.sources.files import Location

# Parquet table inside the output folder that lists the completed archives.
MANIFEST = "manifest"
_MANIFEST_SCHEMA = "file_name string, records long, bytes long"
_SAMPLE_RECORD_BYTES = 32 * 1024
_BUFFER_BYTES = 1024 * 1024


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    dictionary_bytes: int = 112 * 1024,
    sample_records: int = 2000,
    level: int = 3,
) -> DataFrame:
    """Write one WARC record per page (integer page_id, url, html) to a new folder and return the manifest.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the highest ID is written as
    a response and the rest as revisits. The compression dictionary is trained on up to `sample_records` records,
    each truncated to 32 KiB, and is omitted with fewer than eight samples. Each task writes one archive to a
    temporary file and renames it on completion. The manifest is committed last, so failed or retried tasks don't
    produce duplicate records.

    Null html is written as an empty payload and a null url as about:blank. Null IDs rank lowest. Pages tied for
    the highest ID, such as duplicate rows, are all written as responses. Other columns are ignored, and empty
    input produces a folder with no archives.
    """
    target = Location(pages.sparkSession, folder)
    if target.exists():
        raise FileExistsError(folder)
    payload = null_to_empty("html").cast("binary")
    captures = pages.select(
        "page_id", "url", *alias_columns(payload=payload, sha1=sha1(payload))
    )
    resolved_df = lookup(
        captures, _find_original_captures(captures, min_revisit_bytes), ["sha1"], "left"
    )
    record = record_bytes(captured_at or datetime.now(UTC))
    sample = _sample_records(resolved_df, record, sample_records, pages.count())
    dictionary = train_dictionary(sample, dictionary_bytes, level)
    uri = target.uri()

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        if first_row := next(rows, None):
            yield _write_archive(
                uri,
                (record for (record,) in chain([first_row], rows)),
                dictionary,
                level,
            )

    archives = map_rows(
        resolved_df.select(record.alias("record")), write_partition, _MANIFEST_SCHEMA
    )
    archives.write.parquet(f"{uri}/{MANIFEST}")
    return _read_manifest(pages.sparkSession, uri)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records of all archives in a folder's manifest. A corrupt or truncated archive fails the job.

    Returns file_name, page_id, url, record_type, record_id, payload (null for revisits), payload_bytes,
    payload_digest (base32 SHA-1), and refers_to and refers_to_record (the original response's page and record IDs).
    """
    uri = Location(spark, folder).uri()

    def read_partition(archives: Iterator[tuple]) -> Iterator[tuple]:
        for file_name, record_count, _ in archives:
            yield from _read_archive(uri, file_name, record_count)

    manifest = _read_manifest(spark, uri)
    partitioned_df = manifest.repartitionByRange(max(manifest.count(), 1), "file_name")
    return parse_records(
        map_rows(
            partitioned_df,
            read_partition,
            "file_name string, header string, block binary",
        )
    )


def _find_original_captures(captures: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Select the page that stores each duplicated payload, without shuffling the payloads themselves."""
    eligible_df = captures.where(octet_length("payload") >= min_revisit_bytes)
    groups = eligible_df.groupBy("sha1").agg(
        *alias_columns(pages=F.count("*"), original=F.max(struct("page_id", "url")))
    )
    return (
        groups.where("pages > 1")
        .select("sha1", "original.*")
        .toDF("sha1", "original_id", "original_url")
    )


def _sample_records(
    df: DataFrame, record: Column, sample_size: int, page_count: int
) -> list[bytes]:
    """Collect a hash-based sample of up to `sample_size` records from the whole table."""
    sample_hash = xxhash64("page_id", "url", octet_length("payload"))
    sampled_df = df.where(pmod(sample_hash, max(page_count // sample_size, 1)) == 0)
    prefixes = sampled_df.select(
        *alias_columns(
            draw=sample_hash, record=substring(record, 1, _SAMPLE_RECORD_BYTES)
        )
    )
    return [
        bytes(row.record)
        for row in prefixes.orderBy("draw").limit(sample_size).collect()
    ]


def _read_manifest(spark: SparkSession, uri: str) -> DataFrame:
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{uri}/{MANIFEST}")


def _write_archive(
    uri: str, records: Iterator[bytes], dictionary: bytes, level: int
) -> tuple[str, int, int]:
    filesystem, folder = _file_system(uri)
    file_name = f"part-{TaskContext.get().partitionId():06d}.warc.zst"
    temp_path = f"{folder}/.{uuid.uuid4().hex}.pending"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as file:
        count = write_records(file, records, dictionary, level)
        size = file.tell()
    filesystem.move(temp_path, f"{folder}/{file_name}")
    return file_name, count, size


def _read_archive(
    uri: str, file_name: str, expected_count: int
) -> Iterator[tuple[str, str, bytes]]:
    filesystem, folder = _file_system(uri)
    actual_count = 0
    with filesystem.open_input_file(f"{folder}/{file_name}") as file:
        for header, block in read_records(file):
            actual_count += 1
            yield file_name, header, block
    if actual_count != expected_count:
        raise ValueError(
            f"{file_name} has {actual_count} records, but {expected_count} were written"
        )


def _file_system(hadoop_uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and path. Hadoop leaves paths unescaped and uses `s3a` for S3."""
    scheme, _, rest = hadoop_uri.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
