"""Column expressions for serializing and parsing WARC 1.1 response and revisit records."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    decode,
    isnotnull,
    length,
    lit,
    lpad,
    md5,
    octet_length,
    raise_error,
    regexp_extract,
    regexp_replace,
    replace,
    substring,
    substring_index,
    translate,
    when,
)

from voltmart.functions.expressions import ColumnOrName, alias_columns
from voltmart.functions.text import empty_to_null

RESPONSE, REVISIT = "response", "revisit"
# Custom header fields for the page ID and, in revisit records, the original page ID.
PAGE_FIELD = "Page-ID"
ORIGINAL_PAGE_FIELD = "Refers-To-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_LINE_END, _BLANK_LINE = "\r\n", "\r\n\r\n"
_MAX_HTTP_HEADER_BYTES = 256


def record_bytes(captured_at: datetime) -> Column:
    """Serialize a row of page_id, url, payload, sha1, original_id and original_url as a complete WARC record."""
    is_revisit = isnotnull("original_id") & ~col("original_id").eqNullSafe(
        col("page_id")
    )
    date = lit(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    http_fields = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": octet_length("payload"),
    }
    http_header = _build_header("HTTP/1.1 200 OK", http_fields)
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    revisit_fields = {
        "WARC-Profile": lit(_REVISIT_PROFILE),
        "WARC-Refers-To": _record_id("original_id", "original_url"),
        "WARC-Refers-To-Target-URI": _target_uri("original_url"),
        "WARC-Refers-To-Date": date,
        ORIGINAL_PAGE_FIELD: col("original_id"),
    }
    fields = {
        "WARC-Type": when(is_revisit, REVISIT).otherwise(RESPONSE),
        "WARC-Record-ID": _record_id("page_id", "url"),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri("url"),
        "WARC-Payload-Digest": concat(lit("sha1:"), _base32("sha1")),
        PAGE_FIELD: col("page_id"),
        **{name: when(is_revisit, value) for name, value in revisit_fields.items()},
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header) + octet_length(body),
    }
    return concat(
        _build_header("WARC/1.1", fields), http_header, body, lit(_BLANK_LINE.encode())
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Parse rows of file_name, header and block. Fail the job if a response payload doesn't match its digest."""
    block_prefix = decode(substring("block", 1, _MAX_HTTP_HEADER_BYTES), "ISO-8859-1")
    headers_df = records.withColumns(
        {
            "record_type": _extract_header_field("header", "WARC-Type"),
            "http": substring_index(block_prefix, _BLANK_LINE, 1),
        }
    )
    body = substring(
        "block", length("http") + len(_BLANK_LINE) + 1, octet_length("block")
    )
    payloads_df = headers_df.withColumn(
        "payload", when(col("record_type") == RESPONSE, body)
    )
    hashed_df = payloads_df.withColumns(
        {
            "sha1": F.sha1("payload"),
            "digest": substring(
                _extract_header_field("header", "WARC-Payload-Digest"), 6, 32
            ),
        }
    )
    digest_error = raise_error(
        concat(lit("A payload doesn't match its digest in "), "file_name")
    )
    columns = alias_columns(
        page_id=_extract_header_field("header", PAGE_FIELD).cast("long"),
        url=_extract_header_field("header", "WARC-Target-URI"),
        record_id=_extract_header_field("header", "WARC-Record-ID"),
        payload_bytes=coalesce(
            octet_length("payload"),
            _extract_header_field("http", "Content-Length").cast("long"),
        ),
        payload_digest=when(_base32("sha1") != col("digest"), digest_error).otherwise(
            col("digest")
        ),
        refers_to=_extract_header_field("header", ORIGINAL_PAGE_FIELD).cast("long"),
        refers_to_record=_extract_header_field("header", "WARC-Refers-To"),
    )
    return hashed_df.select("file_name", "record_type", "payload", *columns)


def _build_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Serialize a header to bytes, including the trailing blank line. Null fields are omitted."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat(concat_ws(_LINE_END, lit(first_line), *lines), lit(_BLANK_LINE)).cast(
        "binary"
    )


def _extract_header_field(header_col: str, name: str) -> Column:
    return empty_to_null(regexp_extract(header_col, f"\n{name}: ([^\r\n]*)", 1))


def _target_uri(url_col: str) -> Column:
    """Percent-encode whitespace in a URL to prevent header injection. Null or empty URLs become about:blank."""
    uri = coalesce(empty_to_null(url_col), lit("about:blank"))
    for character in "\r\n\t ":
        uri = replace(uri, lit(character), lit(f"%{ord(character):02X}"))
    return uri


def _record_id(page_id_col: str, url_col: str) -> Column:
    """Build a name-based UUID, so a revisit can derive the original response's record ID without a lookup."""
    digest = md5(concat_ws(" ", col(page_id_col).cast("string"), "sha1", url_col))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _base32(sha1: ColumnOrName) -> Column:
    """Convert a 40-digit hex digest to RFC 4648 base32, in chunks of ten digits."""
    chunks = (
        lpad(conv(substring(sha1, start, 10), 16, 32), 8, "0")
        for start in (1, 11, 21, 31)
    )
    return translate(concat(*chunks), _BASE32_DIGITS, _BASE32_ALPHABET)
