"""Distribution drift between the current facts and those of a new extract."""

from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    grouping,
    lit,
    lower,
    try_divide,
    zeroifnull,
)

from voltmart.functions.expressions import first_match, alias_columns
from voltmart.functions.measures import sum_if
from voltmart.operators.materialize import materialize_with_aggregates
from voltmart.operators.tally import aggregate_registrations
from voltmart.sources.tables import create_literal_table
from voltmart.warehouse.dimensions import LOCATION, UTILITY, VEHICLE

# The fact row columns that identify a member of each dimension.
_DIMENSION_ATTRIBUTES = {
    "vehicle": VEHICLE.attributes,
    "location": LOCATION.attributes,
    "utility": UTILITY.attributes,
    "date": ("model_year",),
    "ev_type": ("ev_type_key",),
    "cafv": ("cafv_key",),
}
_ROW_COUNT_COLUMNS = ("current_rows", "new_rows")


def member_drift(current_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compare two sets of fact rows along each of the six dimensions, in a single pass over both.

    `added_members` counts members found only in `new_df`, and `lost_members` those found only in `current_df`.
    `share_distance` is the total variation distance between the member distributions: 0 if they are identical,
    1 if they are disjoint, and null if either input is empty.
    """
    is_ev_type_dimension = col("dimension_name") == "ev_type"
    member_counts, totals = materialize_with_aggregates(
        _rows_per_member(current_df, new_df),
        **{
            column: sum_if(is_ev_type_dimension, column)
            for column in _ROW_COUNT_COLUMNS
        },
    )
    current_share, new_share = (
        try_divide(column, lit(totals[column])) for column in _ROW_COUNT_COLUMNS
    )
    measures = alias_columns(
        **{column: zeroifnull(F.sum(column)) for column in _ROW_COUNT_COLUMNS},
        added_members=count_if(col("current_rows") == 0),
        lost_members=count_if(col("new_rows") == 0),
        share_distance=F.sum(F.abs(current_share - new_share)) / 2,
    )
    dimensions = create_literal_table(
        current_df.sparkSession,
        [(name,) for name in _DIMENSION_ATTRIBUTES],
        "dimension_name string",
    )
    return (
        member_counts.unionByName(dimensions, allowMissingColumns=True)
        .groupBy("dimension_name")
        .agg(*measures)
    )


def _rows_per_member(current_df: DataFrame, new_df: DataFrame) -> DataFrame:
    columns = list(chain(*_DIMENSION_ATTRIBUTES.values()))
    combined = current_df.select(*columns, lit(False).alias("is_new")).union(
        new_df.select(*columns, lit(True))
    )
    dimension = first_match(
        (grouping(attributes[0]) == 0, name)
        for name, attributes in _DIMENSION_ATTRIBUTES.items()
    )
    by_raw_value = combined.groupingSets(
        list(map(list, _DIMENSION_ATTRIBUTES.values())), *columns
    ).agg(
        *alias_columns(
            dimension_name=dimension,
            current_rows=count_if(~col("is_new")),
            new_rows=count_if("is_new"),
        )
    )
    by_member = aggregate_registrations(
        by_raw_value,
        ["dimension_name", *columns],
        **{column: F.sum(column) for column in _ROW_COUNT_COLUMNS},
    )
    return by_member.select(
        lower("dimension_name").alias("dimension_name"), *_ROW_COUNT_COLUMNS
    )
