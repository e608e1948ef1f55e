"""Incrementally maintain the per-make summary using only the change feed.

A maximum does not support retraction, so the stored state is the registration count per make and electric range.
Each change subtracts its vehicle's previous contribution from those counts and adds the new one.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    timestamp_micros,
    when,
)

from voltmart.functions.expressions import alias_columns
from voltmart.functions.measures import sum_if, sum_columns, truncated_mean
from voltmart.incremental.feed import (
    is_cancel,
    latest_changes,
    get_pending_batches,
    version,
    window_start,
)
from voltmart.incremental.upserts import UpsertTable
from voltmart.operators.lookup import lookup
from voltmart.operators.sizing import materialize_and_coalesce
from voltmart.operators.tally import aggregate_registrations
from voltmart.schema import VEHICLE_ID
from voltmart.sources.scratch import temporary_copy
from voltmart.sources.store import Transaction, Snapshot, TableStore
from voltmart.warehouse.cleaning import is_valid_fact
from voltmart.warehouse.eras import get_warehouse_eras

MAKE_SUMMARY = "make_summary"
STAGED_CONTRIBUTIONS = "staged_contributions"
_RANGE_COUNTS = "make_range_counts"
# Vehicles that are cancelled or fail cleaning have a null make and do not contribute to the counts.
_CHANGED_CONTRIBUTIONS = UpsertTable("changed_contributions", latest_changes)
_CONTRIBUTION_COLUMNS = ["make", "electric_range"]
_CHANGE_COLUMNS = [VEHICLE_ID, "changed_at", "change_id", *_CONTRIBUTION_COLUMNS]


def initialize_summary(store: TableStore, staging: DataFrame) -> None:
    """Write the summary of `staging` and clear the state left by previously applied changes."""
    with store.update() as txn:
        contributions = staging.where(is_valid_fact(get_warehouse_eras(txn))).select(
            VEHICLE_ID, *_CONTRIBUTION_COLUMNS
        )
        txn.forget(_CHANGED_CONTRIBUTIONS.name)
        txn.set_note(MAKE_SUMMARY, {})
        _write_counts(
            txn,
            txn.replace(STAGED_CONTRIBUTIONS, contributions).withColumn(
                "registrations", lit(1)
            ),
        )


def update_summary(
    store: TableStore, feed: DataFrame, window: timedelta = timedelta(days=1)
) -> None:
    """Apply the feed's pending batches, committing an updated summary after each one.

    Deltas for all pending batches are computed together, so the register is scanned only once. A change takes
    effect only if it is newer than its vehicle's last known change, which makes replays idempotent.
    """
    snapshot = store.current()
    applied_fingerprints = snapshot.note(MAKE_SUMMARY, {})
    if not (pending_batches := get_pending_batches(feed, window, applied_fingerprints)):
        return
    recent_changes = feed.where(
        col("published_at") >= timestamp_micros(lit(pending_batches[0].start))
    )
    pending_changes = recent_changes.withColumn("batch", window_start(window)).where(
        col("batch").isin([b.start for b in pending_batches])
    )
    with temporary_copy(
        _get_effective_changes(snapshot, pending_changes), "batch"
    ) as effective_changes:
        deltas = materialize_and_coalesce(
            _compute_count_deltas(snapshot, effective_changes)
        )
        for batch in pending_batches:
            applied_fingerprints[batch.window] = batch.fingerprint
            is_in_batch = col("batch") == batch.start
            with store.update() as txn:
                _CHANGED_CONTRIBUTIONS.upsert(
                    txn, effective_changes.where(is_in_batch).select(*_CHANGE_COLUMNS)
                )
                _write_counts(
                    txn,
                    txn.read(_RANGE_COUNTS).unionByName(
                        deltas.where(is_in_batch).drop("batch")
                    ),
                )
                txn.set_note(MAKE_SUMMARY, applied_fingerprints)


def _get_effective_changes(snapshot: Snapshot, changes: DataFrame) -> DataFrame:
    """Return the latest change per vehicle and batch, dropping stale ones. `follows` holds the superseded change.

    Each window partition has at most one row per batch, no matter how often the vehicle changes.
    """
    is_counted = ~is_cancel() & is_valid_fact(get_warehouse_eras(snapshot))
    incoming = changes.withColumn("make", when(is_counted, col("make")))
    history = latest_changes(incoming.select(*_CHANGE_COLUMNS, "batch"), "batch")
    if _CHANGED_CONTRIBUTIONS.name in snapshot:
        applied_changes = lookup(
            snapshot.read(_CHANGED_CONTRIBUTIONS.name),
            changes.select(VEHICLE_ID).distinct(),
            [VEHICLE_ID],
            "left_semi",
        )
        history = history.unionByName(applied_changes, allowMissingColumns=True)
    vehicle_window = Window.partitionBy(VEHICLE_ID).orderBy(asc_nulls_first("batch"))
    preceding_window = vehicle_window.rowsBetween(Window.unboundedPreceding, -1)
    with_previous = history.withColumn(
        "follows",
        F.max(struct(version().alias("version"), *_CONTRIBUTION_COLUMNS)).over(
            preceding_window
        ),
    )
    return with_previous.where(
        isnotnull("batch") & (isnull("follows") | (version() > col("follows.version")))
    )


def _compute_count_deltas(
    snapshot: Snapshot, effective_changes: DataFrame
) -> DataFrame:
    """Compute the net change in registration count per batch, make and electric range."""
    first_changes = effective_changes.where("follows IS NULL").select(
        VEHICLE_ID, "batch"
    )
    signed_counts = (
        _to_signed_counts(effective_changes, +1)
        .union(_to_signed_counts(effective_changes.select("batch", "follows.*"), -1))
        .union(
            _to_signed_counts(
                lookup(
                    snapshot.read(STAGED_CONTRIBUTIONS), first_changes, [VEHICLE_ID]
                ),
                -1,
            )
        )
    )
    return signed_counts.groupBy("batch", *_CONTRIBUTION_COLUMNS).agg(
        *sum_columns("registrations")
    )


def _to_signed_counts(contributions: DataFrame, sign: int) -> DataFrame:
    return contributions.where("make IS NOT NULL").select(
        "batch", *_CONTRIBUTION_COLUMNS, lit(sign).alias("registrations")
    )


def _write_counts(txn: Transaction, counts: DataFrame) -> None:
    nonzero_counts = aggregate_registrations(
        counts, _CONTRIBUTION_COLUMNS, registrations=F.sum("registrations")
    ).where("registrations <> 0")
    total_range = expr("sum(electric_range * registrations)")
    summary = (
        txn.replace(_RANGE_COUNTS, nonzero_counts)
        .groupBy("make")
        .agg(
            *sum_columns("registrations"),
            *alias_columns(
                avg_electric_range=truncated_mean(
                    total_range, sum_if(isnotnull("electric_range"), "registrations")
                ),
                max_electric_range=F.max("electric_range"),
            ),
        )
    )
    txn.replace(MAKE_SUMMARY, summary)
