"""Measure a DataFrame while checkpointing it, so that planning decisions can use its actual size."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, to_json, zeroifnull
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField, StructType

from voltmart.operators.materialize import materialize_with_aggregates

BROADCAST_LIMIT_SETTING = "spark.voltmart.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
# Up to this fraction of the broadcast limit, running a single task costs less than starting a shuffle.
_SINGLE_PARTITION_FRACTION = 1 / 8


def broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def materialize_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint `df` and return it with its estimated in-memory size in bytes."""
    df, stats = materialize_with_aggregates(
        df, bytes=F.sum(_estimate_row_bytes(df.schema))
    )
    return df, stats["bytes"] or 0


def materialize_and_coalesce(df: DataFrame) -> DataFrame:
    """Checkpoint `df` and, if it is small, coalesce it to one partition so grouping and sorting need no shuffle."""
    df, size_bytes = materialize_with_size(df)
    return (
        df.coalesce(1)
        if size_bytes <= _SINGLE_PARTITION_FRACTION * broadcast_limit(df.sparkSession)
        else df
    )


def _estimate_row_bytes(schema: StructType) -> Column:
    """Estimate row size in a broadcast hash table: 8 bytes per field, 16 of overhead, plus variable-length data."""
    variable_sizes = [size for size in map(_variable_bytes, schema) if size is not None]
    return reduce(add, map(zeroifnull, variable_sizes), lit(8 * (len(schema) + 2)))


def _variable_bytes(field: StructField) -> Column | None:
    if isinstance(field.dataType, StringType | BinaryType):
        return octet_length(field.name)
    if isinstance(field.dataType, ArrayType | StructType):
        return 2 * octet_length(to_json(field.name))
    return None
