"""Temporary storage in the cluster's shared checkpoint folder, where data survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from voltmart.sources.files import Location, ScratchFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder (`spark.checkpoint.dir`). Only local sessions fall back to a temporary folder."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="voltmart-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder that is deleted when the application exits."""
    return _create_scratch_folder(spark).path


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new, empty folder that is deleted when the block exits."""
    folder = _create_scratch_folder(spark)
    try:
        yield folder.path
    finally:
        folder.remove()


@contextmanager
def temporary_copy(rows: DataFrame, *partition_by: str) -> Iterator[DataFrame]:
    """Yield a Parquet-backed copy of `rows` that is deleted when the block exits."""
    with temporary_folder(rows.sparkSession) as folder:
        rows.write.partitionBy(*partition_by).parquet(f"{folder}/copy")
        yield rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/copy")


def _create_scratch_folder(spark: SparkSession) -> ScratchFolder:
    return Location(
        spark, f"{get_shared_folder(spark)}/voltmart-{uuid.uuid4().hex}"
    ).make_scratch_folder()
