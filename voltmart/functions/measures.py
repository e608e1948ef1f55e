"""Shared report measures, aggregated in two stages.

`fleet_totals` are additive, so they can be computed at a fine grain and rolled up to any coarser one.
`fleet_measures` derive the final report metrics from those totals.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bround,
    call_function,
    coalesce,
    col,
    count_if,
    get,
    grouping_id,
    lit,
    nullifzero,
    when,
)

from voltmart.domain import BEV, PHEV
from voltmart.functions.expressions import ColumnOrName, as_column


def sum_columns(*names: str) -> list[Column]:
    """Sum each column, keeping its original name."""
    return [F.sum(name).alias(name) for name in names]


def sum_if(condition: Column, value: ColumnOrName) -> Column:
    """Sum `value` over rows matching `condition`, returning 0 instead of null if none match."""
    return coalesce(F.sum(when(condition, as_column(value))), lit(0))


def weighted_sum(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Sum `value * weight` as a double to avoid integer overflow."""
    return F.sum(as_column(value).cast("double") * as_column(weight))


def truncated_mean(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Return `total / count` truncated toward zero, or null if `count` is 0."""
    return call_function("div", as_column(total), nullifzero(count))


def mean_of_means(averages: ColumnOrName) -> Column:
    """Aggregate group averages into an unweighted mean, rounded half-to-even to an integer."""
    return bround(avg(averages)).cast("bigint")


def rollup_level(rollup_columns: Sequence[str]) -> Column:
    """Return the name of a rollup row's finest grouping column, or 'all' for the grand total."""
    return get(lit([*reversed(rollup_columns), "all"]), bit_count(grouping_id()))


def fleet_totals(*names: str) -> dict[str, Column]:
    """Return the named additive aggregates (all by default) over rows with `ev_type_key` and `electric_range`."""
    return {
        name: _build_fleet_totals()[name] for name in names or _build_fleet_totals()
    }


def fleet_measures(*names: str) -> list[Column]:
    """Return the named report measures as aggregates over `fleet_totals` rows.

    A range of 0 means "not researched", but the standard average still includes it.
    """
    return [_build_fleet_measures()[name].alias(name) for name in names]


@cache
def _build_fleet_totals() -> dict[str, Column]:
    return {
        "registrations": F.count("*"),
        "bev_count": count_if(col("ev_type_key") == BEV.key),
        "phev_count": count_if(col("ev_type_key") == PHEV.key),
        "range_sum": F.sum("electric_range"),
        "range_count": F.count("electric_range"),
    }


@cache
def _build_fleet_measures() -> dict[str, Column]:
    return {
        "registrations": F.sum("registrations"),
        "bev_count": F.sum("bev_count"),
        "phev_count": F.sum("phev_count"),
        "avg_electric_range": truncated_mean(F.sum("range_sum"), F.sum("range_count")),
    }
