"""Derive UTC dates and periods from timestamps, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    trunc,
    unix_micros,
)

from voltmart.functions.expressions import ColumnOrName

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def period_number(timestamp: ColumnOrName, period_micros: int) -> Column:
    """Return the number of periods since the Unix epoch, rounded down; negative for earlier timestamps."""
    epoch_micros = unix_micros(timestamp)
    period_length = lit(period_micros)
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, period_length), period_length
    )


def utc_date(timestamp: ColumnOrName) -> Column:
    return date_from_unix_date(period_number(timestamp, MICROS_PER_DAY).cast("int"))


def utc_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month in UTC."""
    return trunc(utc_date(timestamp), "month")
