"""Build validity periods from a history of values.

A window partitioned only by key would put a very long history into one task. To avoid this skew, long histories
are split into time slices that are processed in parallel, with only one summary row per slice passed between them.
A slice covers an hour, or less during a burst. A history of normal length is a single slice with a null start.
"""

from pyspark.sql import DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lag,
    lead,
    max_by,
    row_number,
    unix_micros,
    when,
    zeroifnull,
)

from voltmart.functions.dates import MICROS_PER_HOUR, period_number
from voltmart.operators.lookup import lookup
from voltmart.operators.materialize import materialize

MAX_EVENTS_PER_SLICE = 100_000
_SLICE_KEYS = ["key", "slice_start"]


def validity_periods(
    events: DataFrame,
    key_col: str,
    time_col: str,
    value_col: str,
    max_slice_size: int = MAX_EVENTS_PER_SLICE,
) -> DataFrame:
    """Return one row per run of equal, non-null values: key, period_no, value, valid_from and valid_to.

    `events` must have one row per key and time. A null value ends a period without starting another. Only keys
    with more than `max_slice_size` events are sliced.
    """
    events = materialize(
        events.select(key_col, time_col, value_col).toDF("key", "time", "value")
    )
    sliced = with_slices(events, max_slice_size)
    return _build_periods(_detect_changes(sliced)).toDF(
        key_col, "period_no", value_col, "valid_from", "valid_to"
    )


def with_slices(events: DataFrame, max_slice_size: int) -> DataFrame:
    """Add `slice_start`, in microseconds, so that no slice has more than `max_slice_size` events.

    A key has at most one event per microsecond, so bursts are split into slices of `max_slice_size` microseconds.
    """
    hourly = events.withColumn("hour", period_number("time", MICROS_PER_HOUR))
    hot_keys = events.groupBy("key").count().where(col("count") > max_slice_size)
    hourly_counts = (
        lookup(hourly, hot_keys, ["key"], "left_semi").groupBy("key", "hour").count()
    )
    offset = unix_micros("time") - col("hour") * MICROS_PER_HOUR
    slice_offset = when(
        col("count") > max_slice_size, offset - offset % max(max_slice_size, 1)
    ).otherwise(0)
    start = when(isnotnull("count"), col("hour") * MICROS_PER_HOUR + slice_offset)
    return lookup(hourly, hourly_counts, ["key", "hour"], "left").select(
        *events.columns, start.alias("slice_start")
    )


def _detect_changes(events: DataFrame) -> DataFrame:
    """Return events whose value differs from that of the previous event, which may be in an earlier slice."""
    last_values = _group_by_slice(events).agg(max_by("value", "time").alias("last"))
    inherited = last_values.select(
        *_SLICE_KEYS, lag("last").over(_across_slices_window()).alias("inherited")
    )
    is_first = row_number().over(_within_slice_window()) == 1
    previous = when(is_first, col("inherited")).otherwise(
        lag("value").over(_within_slice_window())
    )
    return (
        lookup(events, inherited, _SLICE_KEYS, "left")
        .withColumn("previous", previous)
        .where("NOT value <=> previous")
    )


def _build_periods(changes: DataFrame) -> DataFrame:
    """Number the changes that start a period and end each period at the next change, across slice boundaries."""
    slice_stats = _group_by_slice(changes).agg(
        F.min("time").alias("first_change"), count("value").alias("opened")
    )
    slice_context = slice_stats.select(
        *_SLICE_KEYS,
        lead("first_change").over(_across_slices_window()).alias("next_change"),
        (F.sum("opened").over(_across_slices_window()) - col("opened")).alias(
            "opened_before"
        ),
    )
    period_no = zeroifnull("opened_before") + count("value").over(
        _within_slice_window()
    )
    valid_to = coalesce(lead("time").over(_within_slice_window()), "next_change")
    joined = lookup(changes, slice_context, _SLICE_KEYS, "left")
    return joined.select("key", period_no.cast("int"), "value", "time", valid_to).where(
        "value IS NOT NULL"
    )


def _group_by_slice(events: DataFrame) -> GroupedData:
    return events.where("slice_start IS NOT NULL").groupBy(*_SLICE_KEYS)


def _within_slice_window() -> WindowSpec:
    return Window.partitionBy(*_SLICE_KEYS).orderBy("time")


def _across_slices_window() -> WindowSpec:
    return Window.partitionBy("key").orderBy("slice_start")
