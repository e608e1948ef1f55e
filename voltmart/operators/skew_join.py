"""Join two large tables with any number of skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

_ROUTE = "_route"


def skew_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can split skewed partitions.

    AQE only splits a join that has its own shuffle on both sides and whose output partitioning is not reused
    downstream. An adjacent aggregation on the same key breaks these conditions, leaving a hot key in one task.
    A temporary join key derived from the others stops the join from sharing partitioning with adjacent operators.
    """
    key_hash = F.hash(*(col(key).try_cast(left.schema[key].dataType) for key in on))
    return (
        left.withColumn(_ROUTE, key_hash)
        .join(right.withColumn(_ROUTE, key_hash), [*on, _ROUTE], how)
        .drop(_ROUTE)
    )
