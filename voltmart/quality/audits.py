"""Per-column audits of preprocessed records and the staging table."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    length,
    lit,
    struct,
    when,
)

from voltmart.functions.expressions import alias_columns
from voltmart.functions.measures import sum_if
from voltmart.functions.text import is_filled
from voltmart.ingest.staging import violates_field_type
from voltmart.schema import (
    CLEAN_UTILITY_WIDTH,
    NUMERIC_COLUMNS,
    STAGING_FIELDS,
    TEXT_COLUMNS,
)
from voltmart.sources.tables import create_literal_table

log = logging.getLogger(__name__)


def observe_commas(records: DataFrame, observation: Observation) -> DataFrame:
    """Return `records` unchanged, with `observation` counting values that contain a comma when an action runs."""
    # Observed metrics are interpreted row by row, so precompute the flags in a projection that uses codegen.
    flags = {f"_comma_in_{name}": _comma_flag(name) for name in TEXT_COLUMNS}
    metrics = (
        count(flag).alias(name) for flag, name in zip(flags, TEXT_COLUMNS, strict=True)
    )
    return records.withColumns(flags).observe(observation, *metrics).drop(*flags)


def warn_about_commas(counts: Mapping[str, int]) -> None:
    for name, row_count in counts.items():
        if row_count:
            log.warning("%s values of %s hold a comma", row_count, name)


def count_commas(records: DataFrame) -> DataFrame:
    """Count the values that contain a comma in each text column.

    Such values break loaders that ignore CSV quoting. They log a warning but never fail the check.
    """
    counts = (
        records.agg(*(count(_comma_flag(name)).alias(name) for name in TEXT_COLUMNS))
        .first()
        .asDict()
    )
    warn_about_commas(counts)
    return create_literal_table(
        records.sparkSession, counts.items(), "column_name string, comma_rows bigint"
    )


def count_schema_violations(records: DataFrame) -> DataFrame:
    """Count each column's non-empty values and those that violate its type or width in the staging or clean table."""
    fields = [
        (
            field._replace(width=CLEAN_UTILITY_WIDTH)
            if field.name == "electric_utility"
            else field
        )
        for field in STAGING_FIELDS
    ]
    normalized = records.selectExpr(
        *(f"nullif({field.name}, '') AS {field.name}" for field in fields)
    )
    column_stats = (
        struct(
            *alias_columns(
                column_name=lit(field.name),
                present_rows=count(field.name),
                violations=count_if(violates_field_type(field)),
            )
        )
        for field in fields
    )
    return normalized.agg(array(*column_stats).alias("findings")).select(
        inline("findings")
    )


def profile_columns(staging: DataFrame) -> DataFrame:
    """Profile the staging columns: null, blank, zero and exact distinct counts, min/max values and max length."""
    value = col("value")
    text_profile = _profile(
        staging,
        TEXT_COLUMNS,
        blank_rows=sum_if(~is_filled(value), "count"),
        max_length=F.max(length(value)),
    )
    numeric_profile = _profile(
        staging,
        NUMERIC_COLUMNS,
        zero_rows=sum_if(value == 0, "count"),
        min_value=F.min(value),
        max_value=F.max(value),
    )
    return text_profile.unionByName(numeric_profile, allowMissingColumns=True)


def _comma_flag(name: str) -> Column:
    return when(col(name).contains(","), True)


def _profile(df: DataFrame, columns: Sequence[str], **statistics: Column) -> DataFrame:
    """Compute column statistics from value counts, so each distinct value is evaluated only once."""
    value_counts = (
        df.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # Ensure every column gets an output row, even when the table is empty.
    zero_counts = create_literal_table(
        df.sparkSession,
        [(name, 0) for name in columns],
        "column_name string, count bigint",
    )
    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            *alias_columns(
                row_count=F.sum("count"),
                null_rows=sum_if(isnull("value"), "count"),
                distinct_values=count("value"),
                **statistics,
            )
        )
    )
