"""Column expressions shared by the corpus operators."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    lit,
    regexp_replace,
    replace,
    sha2,
    split,
    struct,
    substring,
    to_json,
    transform,
    unhex,
    when,
)

from voltmart.functions.expressions import ColumnOrName, as_column
from voltmart.functions.text import null_to_empty

PASSTHROUGH_COLUMN = "carried"


def split_words(text: ColumnOrName) -> Column:
    """Split text into words on ASCII whitespace. Null returns an empty array."""
    # Splitting on a single literal character bypasses the regex engine and takes half the time.
    return array_remove(
        split(replace(normalize_whitespace(text), lit("\n"), lit(" ")), " "), ""
    )


def normalize_whitespace(text: ColumnOrName) -> Column:
    """Replace each ASCII whitespace character except line feeds with a space. Null returns an empty string."""
    text = null_to_empty(text)
    whitespace_chars = "\t\v\f\r"
    needs_replacement = reduce(or_, map(text.contains, whitespace_chars))
    return when(
        needs_replacement, regexp_replace(text, f"[{whitespace_chars}]", " ")
    ).otherwise(text)


def has_word(text: Column) -> Column:
    return text.rlike(r"\S")


def text_digest(text: ColumnOrName) -> Column:
    """Return a 16-byte digest to use in place of the text in shuffles and joins. Null gets its own digest."""
    return coalesce(unhex(substring(sha2(text, 256), 1, 32)), lit(bytes(16)))


def group_key(*columns: ColumnOrName) -> Column:
    """Build a null-safe composite join key from the given columns."""
    return to_json(struct(*columns), {"ignoreNullFields": "false"})


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` references it in a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def pack_columns(rows: DataFrame, keep: Sequence[str] | None) -> Column:
    """Pack the `keep` columns (all by default) into a struct to avoid name collisions with an operator's columns."""
    return struct(*(_quoted_column(name) for name in keep or rows.columns)).alias(
        PASSTHROUGH_COLUMN
    )


def unpack_columns(
    rows: DataFrame, /, *names: str, **computed: ColumnOrName
) -> DataFrame:
    """Select the passthrough columns, then the result columns, which replace passthrough columns of the same name."""
    results = {name: name for name in names} | computed
    passthrough = (
        name
        for name in rows.schema[PASSTHROUGH_COLUMN].dataType.names
        if name.lower() not in results
    )
    projected = rows.select(
        PASSTHROUGH_COLUMN,
        *(as_column(value).alias(name) for name, value in results.items()),
    )
    return projected.select(
        *(col(PASSTHROUGH_COLUMN)[name].alias(name) for name in passthrough), *results
    )


def _quoted_column(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")
