"""Many-to-one joins that handle skewed keys and lookup tables of any size."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from voltmart.operators.sizing import broadcast_limit, materialize_with_size
from voltmart.operators.skew_join import skew_join


@dataclass(frozen=True)
class LookupTable:
    """A materialized lookup table with its join keys and whether it is small enough to broadcast."""

    table: DataFrame
    on: list[str]
    fits_broadcast: bool

    @classmethod
    def of(cls, table: DataFrame, on: Sequence[str]) -> "LookupTable":
        table, size = materialize_with_size(table)
        return cls(table, list(on), size <= broadcast_limit(table.sparkSession))

    def join_to(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Use a broadcast join if the table fits, to avoid shuffling `df`. Otherwise shuffle and split hot keys."""
        if self.fits_broadcast:
            return df.join(broadcast(self.table), self.on, how)
        return skew_join(df, self.table, self.on, how)


def lookup(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join `df` to `table`; `how` is inner, left, left_semi or left_anti.

    Measuring the size of `table` requires a checkpoint. If it is as large as `df`, use `skew_join` directly.
    """
    return LookupTable.of(table, on).join_to(df, how)
