"""Merge-on-read tables that support upserts and deletes by vehicle ID without a full rewrite per batch."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from voltmart.incremental.feed import is_cancel, latest_changes, get_pending_batches
from voltmart.incremental.upserts import UpsertTable
from voltmart.operators.lookup import lookup
from voltmart.schema import FACT, PRIMARY_KEYS, STAGING, VEHICLE_ID
from voltmart.sources.store import Transaction, Snapshot, TableStore

log = logging.getLogger(__name__)

# Rewrite a table's base files once the uncompacted changes exceed this fraction of their row count.
REWRITE_THRESHOLD = 0.1


@dataclass(frozen=True)
class MergeOnReadTable:
    """A base table paired with a change table that holds the latest change for each changed vehicle.

    Cancellations are kept as tombstones so that a late-arriving older change cannot restore a deleted vehicle.
    The changes are discarded when another job replaces the base table.
    """

    name: str
    changes: UpsertTable

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Read the table with all applied batches, including those not yet compacted into the base files."""
        return (
            self.read_with(snapshot)
            if self._progress(snapshot)["lag"]
            else snapshot.read(self.name)
        )

    def read_with(self, snapshot: Snapshot, *change_columns: str) -> DataFrame:
        """Like `read`, but add `change_columns` from the change that produced each row (null for unchanged rows)."""
        base_rows = snapshot.read(self.name)
        if not self.has_changes(snapshot):
            return base_rows.withColumns({name: lit(None) for name in change_columns})
        changed_ids = snapshot.read(self.changes.name).select(VEHICLE_ID)
        upserted_rows = (
            self.changes.read(snapshot)
            .where(~is_cancel())
            .select(*base_rows.columns, *change_columns)
        )
        unchanged_rows = lookup(
            base_rows, changed_ids, [VEHICLE_ID], "left_anti"
        ).select(*base_rows.columns)
        return unchanged_rows.unionByName(upserted_rows, allowMissingColumns=True)

    def has_changes(self, snapshot: Snapshot) -> bool:
        return bool(self._progress(snapshot)["batches"])

    def catch_up(
        self,
        store: TableStore,
        feed: DataFrame,
        window: timedelta,
        prepare_batch: Callable[
            [Transaction, DataFrame], DataFrame
        ] = lambda txn, changes: changes,
    ) -> int:
        """Apply and commit each pending batch of the feed, and return the number of batches applied.

        `prepare_batch` maps a batch's changes to the table's columns. Applying a batch is idempotent.
        """
        progress = self._progress(store.current())
        pending_batches = get_pending_batches(feed, window, progress["batches"])
        for batch in pending_batches:
            with store.update() as txn:
                if not progress["batches"]:
                    txn.forget(self.changes.name)
                self.changes.upsert(txn, prepare_batch(txn, batch.changes))
                progress["batches"][batch.window] = batch.fingerprint
                progress["lag"] += batch.size
                txn.set_note(self.changes.name, progress)
        if progress["lag"] > REWRITE_THRESHOLD * store.current().row_count(self.name):
            with store.update() as txn:
                self.compact(txn)
        log.info("Applied %s batches of changes to %s", len(pending_batches), self.name)
        return len(pending_batches)

    def compact(self, txn: Transaction) -> None:
        """Merge outstanding changes into the base files, for tools that read the files directly."""
        if self._progress(txn)["lag"]:
            self._replace(txn, self.read(txn))

    def rewrite(
        self, txn: Transaction, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply a row-level transform to the base and change tables, preserving tombstones and batch progress."""
        self._replace(txn, transform(self.read(txn)))
        if self.has_changes(txn):
            txn.replace(self.changes.name, transform(self.changes.read(txn)))

    def _replace(self, txn: Transaction, rows: DataFrame) -> None:
        progress = self._progress(txn)
        txn.replace(self.name, rows)
        txn.set_note(
            self.changes.name, progress | {"origin": txn.origin(self.name), "lag": 0}
        )

    def _progress(self, snapshot: Snapshot) -> dict:
        """Return the applied batches and the number of changes not yet compacted into the base files."""
        progress = snapshot.note(self.changes.name)
        if progress and progress["origin"] == snapshot.origin(self.name):
            return progress
        return {"origin": snapshot.origin(self.name), "batches": {}, "lag": 0}


def _get_latest_fact_changes(changes: DataFrame) -> DataFrame:
    """A change that was applied twice keeps the fact key that it got first."""
    return latest_changes(changes, tie_break=-col(PRIMARY_KEYS[FACT]))


REGISTER = MergeOnReadTable(STAGING, UpsertTable("merged_changes", latest_changes))
FACTS = MergeOnReadTable(FACT, UpsertTable("fact_changes", _get_latest_fact_changes))
