"""Column expressions for strict RFC 4180 CSV parsing and formatting.

Spark's CSV reader tolerates unclosed quotes. These expressions detect malformed lines so that
a load can quarantine them.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    when,
)

from voltmart.functions.expressions import ColumnOrName, as_column
from voltmart.functions.text import null_to_empty

# Possessive quantifiers keep matching linear and non-recursive regardless of field length.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_VALID_LINE_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
_RECORD_PATTERN = r'((?:"[^"]*+"|[^"\r\n]++)++)'
_BYTE_ORDER_MARK = "\ufeff"


def strip_carriage_return(line: ColumnOrName) -> Column:
    """Remove the single trailing carriage return left by a CRLF line ending."""
    line = as_column(line)
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def strip_byte_order_mark(line: ColumnOrName) -> Column:
    return regexp_replace(line, rf"\A{_BYTE_ORDER_MARK}", "")


def split_fields(line: ColumnOrName) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""
    line = as_column(line)
    raw_fields = regexp_extract_all(
        concat(lit(","), line), lit(f",({_FIELD_PATTERN})"), 1
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_VALID_LINE_PATTERN), transform(raw_fields, _unquote)
    )


def split_records(content: ColumnOrName) -> Column:
    """Split file content into records without line endings, preserving line breaks inside quotes."""
    return regexp_extract_all(strip_byte_order_mark(content), lit(_RECORD_PATTERN), 1)


def join_fields(values: Iterable[ColumnOrName]) -> Column:
    """Format a CSV record. Nulls become empty fields; only fields with a comma, quote or line break are quoted."""
    return concat_ws(
        ",",
        *(_quote(null_to_empty(as_column(value).cast("string"))) for value in values),
    )


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def _quote(text: Column) -> Column:
    quote = lit('"')
    quoted = concat(quote, replace(text, quote, lit('""')), quote)
    return when(text.rlike(r'[,"\r\n]'), quoted).otherwise(text)
