"""Materialize intermediate tables as Parquet in the cluster's shared checkpoint folder.

These tables survive executor loss like checkpoints do, but also support column pruning.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from voltmart.sources.scratch import scratch_folder, temporary_folder

Store = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_RESULTS_FOLDER: ContextVar[str | None] = ContextVar("results_folder", default=None)


def stored(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame that backs an operator's result. By default it is kept until the application ends."""
    return _materialize_to_parquet(
        df, _RESULTS_FOLDER.get() or scratch_folder(df.sparkSession)
    )


@contextmanager
def short_lived_results(spark: SparkSession) -> Iterator[None]:
    """Store operator results in a folder that is deleted on exit. Results must be written out within the block."""
    with temporary_folder(spark) as folder:
        reset_token = _RESULTS_FOLDER.set(folder)
        try:
            yield
        finally:
            _RESULTS_FOLDER.reset(reset_token)


@contextmanager
def workspace(spark: SparkSession, dictionaries: bool = True) -> Iterator[Store]:
    """Yield a function like `stored` whose tables are deleted when the block exits.

    Disable `dictionaries` to write tables of hashes faster, as Parquet would try dictionary encoding and fall back.
    """
    with temporary_folder(spark) as folder:
        yield lambda df: _materialize_to_parquet(df, folder, dictionaries)


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a Spark session config value for the duration of the block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value != value:
            spark.conf.set(name, previous_value)


def _materialize_to_parquet(
    df: DataFrame, folder: str, dictionaries: bool = True
) -> DataFrame:
    spark = df.sparkSession
    path = f"{folder}/{uuid.uuid4().hex}"
    # Shuffle files aren't read again once the table is written, so Spark can delete them immediately.
    with session_setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
        df.write.option("parquet.enable.dictionary", dictionaries).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
