"""Consecutive row IDs without moving all rows to a single partition.

Each task tags its rows with a monotonically increasing counter. A row's ID is its tag plus a per-partition
offset, so only the offsets need a global order. Computing and applying the offsets takes two passes, which
must see the same tags. Either the tagged rows are persisted between the passes, or the second pass
validates every tag.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    raise_error,
    spark_partition_id,
    when,
)

from voltmart.functions.expressions import alias_columns
from voltmart.operators.lookup import lookup
from voltmart.operators.materialize import materialize_with_aggregates
from voltmart.sources.scratch import temporary_copy

log = logging.getLogger(__name__)

Result = TypeVar("Result")

_TAG, _TASK = "_tag", "_task"
_PARTITION_MISMATCH_MESSAGE = (
    "The rows were split into tasks differently when they were counted"
)


@dataclass(frozen=True)
class RowIds:
    """Prepends a column `name` of consecutive IDs that start at `first` for each `within` group.

    IDs follow input partition order. The rows of each `within` group must be contiguous in each partition.
    """

    name: str
    first: int = 1
    within: Sequence[str] = ()

    def write(self, df: DataFrame, writer: Callable[[DataFrame], Result]) -> Result:
        """Assign IDs and pass the result to `writer`, without shuffling the rows and normally without a copy.

        A retried task sees the same number of rows and so assigns the same IDs. However, Spark may partition
        the input differently between passes, for example after the cluster scales down. The write then
        fails before an incorrect ID is stored, and is retried on a temporary copy.
        """
        try:
            return writer(self._numbered(_with_partition_and_row_ids(df), df.columns))
        except (PySparkException, Py4JJavaError) as error:
            if _PARTITION_MISMATCH_MESSAGE not in str(error):
                raise
        log.warning("%s; numbering a stored copy instead", _PARTITION_MISMATCH_MESSAGE)
        with self.stored(df) as numbered_df:
            return writer(numbered_df)

    @contextmanager
    def stored(self, df: DataFrame) -> Iterator[DataFrame]:
        """Yield a temporary copy with IDs, valid inside the `with` block. Use when `df` is expensive to recompute."""
        with temporary_copy(_with_partition_and_row_ids(df)) as tagged_df:
            yield self._numbered(tagged_df, df.columns)

    def in_order(self, df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
        """Sort, checkpoint and number the rows, so their IDs don't depend on the input partitioning."""
        gap_count = F.max(_TAG) - F.min(_TAG) + 1 - count("*")
        tagged_df, tag_stats = materialize_with_aggregates(
            _with_partition_and_row_ids(df.orderBy(*order_by)),
            lowest=F.min(_TAG),
            gaps=gap_count,
        )
        if tag_stats["gaps"] or self.within:
            return self._numbered(tagged_df, df.columns)
        return tagged_df.select(
            (col(_TAG) + self.first - (tag_stats["lowest"] or 0)).alias(self.name),
            *df.columns,
        )

    def _numbered(self, tagged_df: DataFrame, columns: Sequence[str]) -> DataFrame:
        group_keys = [*self.within, _TASK]
        tag_ranges = tagged_df.groupBy(*group_keys).agg(
            *alias_columns(_rows=count("*"), _lowest=F.min(_TAG), _highest=F.max(_TAG))
        )
        if not self.within:
            tag_ranges = tag_ranges.coalesce(1)
        cumulative_count = F.sum("_rows").over(
            Window.partitionBy(*self.within).orderBy(_TASK)
        )
        offsets = tag_ranges.withColumn(
            "_offset", self.first + cumulative_count - 1 - col("_highest")
        )
        tag_in_range = expr(f"{_TAG} BETWEEN _lowest AND _highest")
        row_id = when(tag_in_range, expr(f"{_TAG} + _offset")).otherwise(
            raise_error(_PARTITION_MISMATCH_MESSAGE)
        )
        return lookup(tagged_df, offsets, group_keys, "left").select(
            row_id.alias(self.name), *columns
        )


def _with_partition_and_row_ids(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {_TASK: spark_partition_id(), _TAG: monotonically_increasing_id()}
    )
