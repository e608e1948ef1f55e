"""Reliable checkpointing, so intermediate results are computed once and survive executor loss."""

from typing import Any

from pyspark.sql import Column, DataFrame, Observation

from voltmart.functions.expressions import alias_columns
from voltmart.sources.files import ScratchFolder
from voltmart.sources.scratch import get_shared_folder


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared folder, truncating lineage. The files are removed on application exit."""
    get_shared_folder(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    checkpoint_path = (
        checkpointed_df._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
    )
    ScratchFolder(rows.sparkSession, checkpoint_path).remove_on_exit()
    return checkpointed_df


def materialize_with_aggregates(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and compute global aggregates in the same pass."""
    observation = Observation()
    return (
        materialize(rows.observe(observation, *alias_columns(**aggregates))),
        observation.get,
    )
