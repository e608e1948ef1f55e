"""Preprocess a raw extract into the 15 string columns that the staging load expects."""

from pyspark.sql import DataFrame

from voltmart.functions.expressions import alias_columns
from voltmart.functions.numbers import whole_number_text
from voltmart.functions.registration import first_provider
from voltmart.functions.text import missing_to_null, null_to_empty
from voltmart.schema import STAGING_COLUMNS, UNLOADED_COLUMNS

_EMPTY_WHEN_MISSING = (
    "county",
    "city",
    "state",
    "make",
    "model",
    "legislative_district",
    "electric_utility",
)


class LayoutError(ValueError):
    """Raised when an extract's columns don't match the registration schema."""


def preprocess(extract: DataFrame) -> DataFrame:
    """Rename the columns, clear missing-value tokens, keep the first utility and normalize the district.

    No rows are dropped or shuffled. Numeric columns remain strings and are validated by the staging load.
    """
    with_nulls = rename_columns_by_position(extract).select(
        *alias_columns(**{c: missing_to_null(c) for c in STAGING_COLUMNS})
    )
    normalized = with_nulls.withColumns(
        {
            "electric_utility": first_provider("electric_utility"),
            "legislative_district": whole_number_text("legislative_district"),
        }
    )
    return normalized.withColumns(
        {name: null_to_empty(name) for name in _EMPTY_WHEN_MISSING}
    )


def rename_columns_by_position(extract: DataFrame) -> DataFrame:
    """Drop the location and census tract columns, if present, and rename the rest to match the staging schema.

    Header spelling varies between publishers, but column order does not.
    """
    projected = extract.drop(*UNLOADED_COLUMNS, *UNLOADED_COLUMNS.values())
    if len(projected.columns) != len(STAGING_COLUMNS):
        raise LayoutError(
            f"Expected {len(STAGING_COLUMNS)} columns to load, found {projected.columns}"
        )
    return projected.toDF(*STAGING_COLUMNS)
