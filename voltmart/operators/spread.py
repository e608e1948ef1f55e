"""Repartition inputs that have too few splits to use all cores."""

from pyspark.sql import DataFrame

from voltmart.sources.files import Location

# Below this size, the overhead of repartitioning outweighs the gain in parallelism.
_MIN_REPARTITION_BYTES = 1024 * 1024


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a file scan that would leave most cores idle. Large or very small inputs are returned unchanged."""
    spark = df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() >= parallelism:
        return df
    input_bytes = sum(Location.from_uri(spark, file).size() for file in df.inputFiles())
    return df.repartition(parallelism) if input_bytes >= _MIN_REPARTITION_BYTES else df
