"""Deduplicate change feed messages, regardless of how late or how often they are delivered.

A watermark would drop messages that arrive too late, and without one the streaming state grows unbounded.
Processed ids are therefore persisted in a ledger table, which can grow like any other table.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set

from voltmart.functions.dates import utc_date
from voltmart.incremental.upserts import UpsertTable
from voltmart.operators.lookup import lookup
from voltmart.operators.materialize import materialize_with_aggregates
from voltmart.sources.store import Transaction, Snapshot


def deduplicate_with_ledger(
    batch: DataFrame, txn: Transaction, ledger: str
) -> DataFrame:
    """Return the distinct messages (change_id, changed_at, ...) not yet in the `ledger` table, and record their ids."""
    change_date = utc_date("changed_at").alias("change_date")
    messages, stats = materialize_with_aggregates(
        batch.distinct(), days=collect_set(change_date)
    )
    if ledger in txn:
        # Match the ledger against the batch first to avoid shuffling it; only actual duplicates enter the anti-join.
        duplicates = lookup(
            read_ledger_entries_for_days(txn, ledger, stats["days"]),
            messages.select("change_id"),
            ["change_id"],
        )
        messages = lookup(
            messages, duplicates.select("change_id"), ["change_id"], "left_anti"
        )
    UpsertTable(ledger, _cluster_by_day).upsert(
        txn, messages.select("change_id", change_date)
    )
    return messages


def read_ledger_entries_for_days(
    snapshot: Snapshot, ledger: str, days: Sequence[date]
) -> DataFrame:
    """Read the ledger entries for the given event dates.

    Duplicates share an event date, so redelivering an old message adds one day to the scan rather than a range.
    """
    return snapshot.read(ledger).where(col("change_date").isin(*days))


def _cluster_by_day(entries: DataFrame) -> DataFrame:
    """Cluster entries by date to enable Parquet data skipping. Ids are unique, so no rows need merging."""
    return entries.hint("rebalance", "change_date").sortWithinPartitions(
        "change_date", "change_id"
    )
