"""Merge the change feed into the staging table."""

from datetime import timedelta

from pyspark.sql import DataFrame

from voltmart.incremental.revised import REGISTER
from voltmart.sources.store import Snapshot, TableStore


def merge_changes(
    store: TableStore, feed: DataFrame, window: timedelta = timedelta(days=1)
) -> int:
    """Merge the feed into the store's staging table, batch by batch, and return the number of batches applied.

    A vehicle's latest change replaces all its rows, or deletes them if it is a cancellation. Each batch is
    committed separately and is immediately visible through `current_register`. The staging files are far larger
    than any batch, so they are rewritten only when uncompacted changes exceed a threshold fraction of their rows.
    """
    return REGISTER.catch_up(store, feed, window)


def current_register(snapshot: Snapshot) -> DataFrame:
    """Read the staging table with all batches committed so far, even while a merge is in progress."""
    return REGISTER.read(snapshot)
