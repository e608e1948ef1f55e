"""Apply the change feed to a stored star schema."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, when

from voltmart.domain import CANCEL
from voltmart.incremental.feed import is_cancel, latest_changes
from voltmart.incremental.members import add_members, get_max_keys, count_new_members
from voltmart.incremental.revised import FACTS
from voltmart.operators.numbering import RowIds
from voltmart.operators.sizing import materialize_and_coalesce
from voltmart.schema import FACT, PRIMARY_KEYS, VEHICLE_ID
from voltmart.sources.store import Transaction, TableStore
from voltmart.warehouse.cleaning import fact_rows, is_valid_fact
from voltmart.warehouse.dimensions import KEYED_DIMENSIONS
from voltmart.warehouse.eras import get_warehouse_eras

_CHANGE_METADATA_COLUMNS = ("change_id", "changed_at", "change_kind")
_INITIAL_MAX_KEYS = "keys_before_fact_changes"


def update_star(
    store: TableStore, feed: DataFrame, window: timedelta = timedelta(days=1)
) -> DataFrame:
    """Apply the feed's pending batches to the star schema and return the resulting facts.

    A vehicle's latest change deletes all its facts and inserts one with a new key, unless the change is a cancellation
    or fails cleaning. Missing dimension members are added first and committed atomically with their batch.

    Each returned fact includes the `change_id` that produced it and `new_members`, the number of its dimension members
    that did not exist before the first change was applied to the star schema. Both are null for unchanged facts.
    """
    max_keys = get_max_keys(store.current(), [FACT, *KEYED_DIMENSIONS])
    initial_max_keys = (
        store.current().note(_INITIAL_MAX_KEYS)
        if FACTS.has_changes(store.current())
        else max_keys
    )
    next_key = max_keys[FACT] + 1

    def prepare_fact_changes(txn: Transaction, changes: DataFrame) -> DataFrame:
        nonlocal next_key
        txn.set_note(_INITIAL_MAX_KEYS, initial_max_keys)
        eras, latest = get_warehouse_eras(txn), materialize_and_coalesce(
            latest_changes(changes)
        )
        is_upsert = (~is_cancel() & is_valid_fact(eras)).eqNullSafe(True)
        rows = fact_rows(latest.where(is_upsert), _CHANGE_METADATA_COLUMNS, eras)
        rows_with_ids = RowIds(PRIMARY_KEYS[FACT], next_key).in_order(
            rows, [VEHICLE_ID]
        )
        next_key += rows_with_ids.count()
        facts = (
            add_members(txn, rows_with_ids)
            .with_keys(rows_with_ids)
            .select(*txn.schema(FACT).names, *_CHANGE_METADATA_COLUMNS)
        )
        tombstones = (
            latest.where(~is_upsert)
            .withColumn("change_kind", lit(CANCEL))
            .select(VEHICLE_ID, *_CHANGE_METADATA_COLUMNS)
        )
        return facts.unionByName(tombstones, allowMissingColumns=True)

    FACTS.catch_up(store, feed, window, prepare_fact_changes)
    snapshot = store.current()
    return FACTS.read_with(snapshot, "change_id").select(
        *snapshot.schema(FACT).names,
        when(isnotnull("change_id"), count_new_members(initial_max_keys)).alias(
            "new_members"
        ),
        col("change_id").cast("bigint"),
    )
