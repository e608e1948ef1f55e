"""Column expressions for string normalization and null handling."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    trim,
    upper,
    when,
)

from voltmart.domain import MISSING_TOKENS
from voltmart.functions.expressions import ColumnOrName, as_column

_MAX_TOKEN_BYTES = max(len(token.encode()) for token in MISSING_TOKENS)


def fold(text: ColumnOrName) -> Column:
    """Normalize text for comparison by trimming spaces and uppercasing. Accents and tabs are preserved."""
    return upper(trim(text))


def is_filled(text: ColumnOrName) -> Column:
    """Return whether the text contains a non-space character, or null for null input."""
    return trim(text) != ""


def empty_to_null(text: ColumnOrName) -> Column:
    return nullif(text, lit(""))


def null_to_empty(text: ColumnOrName) -> Column:
    return coalesce(text, lit(""))


def missing_to_null(cell: ColumnOrName) -> Column:
    """Replace empty strings and exact matches of a missing-value token, such as 'N/A', with null."""
    cell = as_column(cell)
    # Check the length first: most values are longer than any token, and this is cheaper than the membership test.
    return when(
        (octet_length(cell) > _MAX_TOKEN_BYTES) | ~cell.isin(_missing_token_literals()),
        cell,
    )


def strip_white_space(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace, including tabs and non-breaking spaces."""
    return regexp_extract(text, r"(?sU)\S(?:.*\S)?", 0)


@cache
def _missing_token_literals() -> list[Column]:
    return [lit(token) for token in MISSING_TOKENS]
