"""Look up surrogate keys in the stored dimensions for incoming registrations."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, expr, isnull, lit, when

from voltmart.domain import ERAS, Eras
from voltmart.functions.expressions import alias_columns
from voltmart.incremental.feed import is_cancel
from voltmart.schema import VEHICLE_ID
from voltmart.sources.store import Transaction, Snapshot, TableStore
from voltmart.streaming.job import StreamJob
from voltmart.streaming.ledger import deduplicate_with_ledger
from voltmart.warehouse.cleaning import fact_rows
from voltmart.warehouse.dimensions import (
    KEYED_DIMENSIONS,
    MEMBER_ATTRIBUTES,
    get_distinct_dimension_values,
    with_keys,
)

RESOLVED_FACTS = "resolved_facts"
PARKED_FACTS = "parked_facts"

_LOOKUP_KEYS = ("vehicle_key", "location_key", "utility_key")
_FACT_COLUMNS = ("change_id", VEHICLE_ID, *_LOOKUP_KEYS, "ev_type_key", "date_key")


def build_fact_resolution_job(
    feed: DataFrame, dimensions: Mapping[str, DataFrame], eras: Eras = ERAS
) -> StreamJob:
    """Build a job that appends complete registrations to the resolved facts, or parks them if a key lookup fails."""
    incoming_facts = fact_rows(
        feed.where(~is_cancel()), ["change_id", "changed_at"], eras
    ).select(
        "change_id",
        "changed_at",
        VEHICLE_ID,
        "ev_type_key",
        "date_key",
        *MEMBER_ATTRIBUTES,
    )

    def resolve_batch(txn: Transaction, batch: DataFrame) -> None:
        txn.append_all(
            _resolve_and_route(
                deduplicate_with_ledger(batch, txn, "looked_up_changes"), dimensions
            )
        )

    return StreamJob(
        "fact_lookup",
        incoming_facts,
        resolve_batch,
        appends_to=(RESOLVED_FACTS, PARKED_FACTS),
    )


def reprocess_parked_facts(
    store: TableStore, dimensions: Mapping[str, DataFrame]
) -> int:
    """Retry the key lookups for parked facts against `dimensions` and return the number of rows resolved."""
    with store.update() as txn:
        initial_parked_count = txn.row_count(PARKED_FACTS)
        retried = _resolve_and_route(
            txn.read(PARKED_FACTS).drop(*_LOOKUP_KEYS), dimensions
        )
        txn.append(RESOLVED_FACTS, retried[RESOLVED_FACTS])
        txn.replace(PARKED_FACTS, retried[PARKED_FACTS])
    return initial_parked_count - txn.row_count(PARKED_FACTS)


def union_resolved_and_parked(snapshot: Snapshot) -> DataFrame:
    """Union the resolved and parked facts, adding a `parked` flag."""
    resolved, parked = (
        snapshot.read(name).select(
            *_FACT_COLUMNS, lit(name == PARKED_FACTS).alias("parked")
        )
        for name in (RESOLVED_FACTS, PARKED_FACTS)
    )
    return resolved.union(parked)


def build_reprocessing_report(before: Snapshot, after: Snapshot) -> DataFrame:
    """Report each row parked in `before` with its current keys and its unmatched dimensions in both snapshots."""
    missing = concat_ws(
        ",", *(when(isnull(key), key.removesuffix("_key")) for key in _LOOKUP_KEYS)
    )
    parked_before = before.read(PARKED_FACTS).select(
        "change_id", missing.alias("waited_for")
    )
    outcomes = alias_columns(still_missing=missing, released=~col("parked"))
    return (
        union_resolved_and_parked(after)
        .join(parked_before, "change_id")
        .select(*_FACT_COLUMNS, "waited_for", *outcomes)
    )


def _resolve_and_route(
    facts: DataFrame, dimensions: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Look up dimension keys and split facts by target table. Parked rows keep their natural keys for a retry."""
    key_maps = {
        table: dimension.lowest_key_map(dimensions[table])
        for table, dimension in KEYED_DIMENSIONS.items()
    }
    keyed_facts = with_keys(
        facts, get_distinct_dimension_values(facts, key_maps), key_maps, "left"
    )
    is_parked = expr(" OR ".join(f"{key} IS NULL" for key in _LOOKUP_KEYS))
    return {
        RESOLVED_FACTS: keyed_facts.where(~is_parked).select(*_FACT_COLUMNS),
        PARKED_FACTS: keyed_facts.where(is_parked).select(
            *_FACT_COLUMNS, *MEMBER_ATTRIBUTES
        ),
    }
