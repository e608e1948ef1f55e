"""Exact quantiles from a histogram.

Ranges and list prices are low-cardinality integers. Pre-aggregating row counts per value makes exact
quantiles cheaper than a sketch and limits each window partition to the group's number of distinct values.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, isnotnull, when

_THROUGH = "_rows_through_value"
_TOTAL = "_rows_with_value"


@dataclass(frozen=True)
class Histogram:
    """A frequency table with a `value` column and a `weight` column of counts. Null values are ignored."""

    rows: DataFrame
    value: str
    weight: str

    def grouped(self, keys: Sequence[str]) -> GroupedData:
        """Add the cumulative and total counts that the quantiles need, then group by `keys` for aggregation."""
        weight = when(isnotnull(self.value), col(self.weight))
        window = Window.partitionBy(*keys)
        counts = {
            _THROUGH: F.sum(weight).over(window.orderBy(self.value)),
            _TOTAL: F.sum(weight).over(window),
        }
        return self.rows.withColumns(counts).groupBy(*keys)

    def interpolated(self, quantile: float) -> Column:
        """Return the value at position `quantile * (n - 1)`, linearly interpolated between adjacent values."""
        position = (col(_TOTAL) - 1) * quantile
        lower = self._at(floor(position)).cast("double")
        upper = self._at(ceil(position))
        return lower + (upper - lower) * F.max(position - floor(position))

    def observed(self, quantile: float) -> Column:
        """Return the discrete quantile: the smallest value whose cumulative share is at least `quantile`."""
        return F.min(when(col(_THROUGH) / col(_TOTAL) >= quantile, col(self.value)))

    def _at(self, position: Column) -> Column:
        return F.min(when(col(_THROUGH) > position, col(self.value)))
