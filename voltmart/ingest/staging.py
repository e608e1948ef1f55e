"""Validate and cast string records to the staging schema, and quarantine invalid records."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    size,
    struct,
    when,
)

from voltmart.functions.csv_text import join_fields
from voltmart.functions.expressions import evaluate_once, first_match, alias_columns
from voltmart.functions.numbers import is_integer
from voltmart.ingest.data_lines import (
    BROKEN_QUOTING,
    FIELD_COUNT,
    LINE_COLUMNS,
    is_data_line,
    with_fields,
)
from voltmart.schema import STAGING_COLUMNS, STAGING_FIELDS, Field

BAD_NUMBER = "bad_number"
TOO_LONG = "too_long"


@dataclass(frozen=True)
class ValidatedRecords:
    """Records of 15 string columns, with their source location and first validation error (`fault`), if any."""

    records: DataFrame

    @property
    def typed(self) -> DataFrame:
        """All records cast to the staging column types. Empty strings and invalid numbers become null."""
        casts = {
            field.name: f"try_cast(nullif({field.name}, '') AS {field.type})"
            for field in STAGING_FIELDS
        }
        return self.records.withColumns(
            {name: expr(cast) for name, cast in casts.items()}
        )

    @property
    def staged(self) -> DataFrame:
        """The valid records, in the staging schema."""
        return self.typed.where("fault IS NULL").select(*STAGING_COLUMNS)

    @property
    def quarantine(self) -> DataFrame:
        """The invalid records, with the `reason` and the failing `column_name`."""
        return self.records.where("fault IS NOT NULL").select(*LINE_COLUMNS, "fault.*")

    def for_storage(self) -> DataFrame:
        """Return the typed records, keeping the raw line text only for invalid ones."""
        invalid_line_text = when(isnotnull("fault"), col("line_text"))
        return ValidatedRecords(
            self.records.withColumn("line_text", invalid_line_text).drop("fields")
        ).typed


def validate_lines(lines: DataFrame) -> ValidatedRecords:
    """Validate the numbered lines of 15-field CSV files, skipping headers and empty lines."""
    return validate_fields(with_fields(lines.where(is_data_line())))


def validate_fields(lines: DataFrame) -> ValidatedRecords:
    """Validate lines that have been parsed into a `fields` array."""
    column_exprs = [
        f"get(fields, {index}) AS {name}" for index, name in enumerate(STAGING_COLUMNS)
    ]
    line_checks = [
        (isnull("fields"), _make_error_struct(BROKEN_QUOTING)),
        (size("fields") != len(STAGING_COLUMNS), _make_error_struct(FIELD_COUNT)),
    ]
    return ValidatedRecords(
        _with_validation_error(lines.selectExpr("*", *column_exprs), line_checks)
    )


def validate_cells(records: DataFrame, source: str) -> ValidatedRecords:
    """Validate records that are already split into the 15 string columns and so have no line numbers."""
    source_columns = alias_columns(
        file_name=lit(source),
        line_no=lit(None).cast("bigint"),
        line_text=join_fields(STAGING_COLUMNS),
    )
    return ValidatedRecords(
        _with_validation_error(records).select("*", *source_columns)
    )


def violates_field_type(field: Field) -> Column:
    """Check whether a text value exceeds the field's width, or a non-empty numeric value is invalid for its type."""
    if field.is_text:
        return length(field.name) > field.width
    return (col(field.name) != "") & ~is_integer(field.name, field.type)


def _with_validation_error(
    records: DataFrame, line_checks: Sequence[tuple[Column, Column]] = ()
) -> DataFrame:
    return records.withColumn(
        "fault", evaluate_once(first_match([*line_checks, *_build_cell_checks()]))
    )


@cache
def _build_cell_checks() -> tuple[tuple[Column, Column], ...]:
    """Build (condition, error) pairs for numeric fields first and then text fields, each in column order."""
    numeric_first = sorted(STAGING_FIELDS, key=lambda field: field.is_text)
    return tuple(
        (
            violates_field_type(field),
            _make_error_struct(TOO_LONG if field.is_text else BAD_NUMBER, field.name),
        )
        for field in numeric_first
    )


def _make_error_struct(reason: str, column_name: str | None = None) -> Column:
    return struct(
        *alias_columns(reason=lit(reason), column_name=lit(column_name).cast("string"))
    )
