"""Incrementally load a stored star schema while preserving the surrogate keys that facts reference."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, isnotnull, lit, trim

from voltmart.functions.expressions import first_match, alias_columns
from voltmart.functions.measures import sum_columns
from voltmart.incremental.members import add_members, get_max_keys, count_new_members
from voltmart.incremental.revised import FACTS
from voltmart.operators.numbering import RowIds
from voltmart.operators.skew_join import skew_join
from voltmart.schema import (
    DIMENSION_KEYS,
    FACT,
    FACT_MEASURES,
    PRIMARY_KEYS,
    VEHICLE_ID,
)
from voltmart.sources.store import Snapshot, TableStore
from voltmart.warehouse.cleaning import fact_rows
from voltmart.warehouse.dimensions import KEYED_DIMENSIONS, MEMBER_ATTRIBUTES
from voltmart.warehouse.eras import get_warehouse_eras

log = logging.getLogger(__name__)


def append_facts(store: TableStore, staging: DataFrame) -> DataFrame:
    """Append and return facts for staged vehicles that are not yet in the fact table.

    Missing dimension members are added first; `new_members` counts how many of them each fact references. Members
    and facts are committed atomically, so reruns and restarts are idempotent. Vehicles already processed by the
    change feed are skipped, even if they were cancelled.
    """
    with store.update() as txn:
        max_keys = get_max_keys(txn, [FACT, *KEYED_DIMENSIONS])
        with RowIds(PRIMARY_KEYS[FACT], first=max_keys[FACT] + 1).stored(
            _get_unloaded_rows(staging, txn)
        ) as rows:
            appended_facts = txn.append(FACT, add_members(txn, rows).with_keys(rows))
    log.info("The fact table now has %s rows", txn.row_count(FACT))
    new_member_count = count_new_members(max_keys).alias("new_members")
    return appended_facts.select(
        PRIMARY_KEYS[FACT], *DIMENSION_KEYS.values(), new_member_count, *FACT_MEASURES
    )


def compute_load_delta(incoming_facts: DataFrame, stored_facts: DataFrame) -> DataFrame:
    """Return the vehicles that were added, removed or changed between two sets of facts.

    Surrogate keys differ between loads, so vehicles are compared by year, type and measures. Duplicate rows
    do not count as a change.
    """

    def select_comparison_columns(facts: DataFrame, is_stored: bool) -> DataFrame:
        return facts.where(isnotnull(VEHICLE_ID)).select(
            VEHICLE_ID,
            "date_key",
            "ev_type_key",
            "electric_range",
            "base_msrp",
            *alias_columns(
                district=trim("legislative_district"), is_stored=lit(is_stored)
            ),
        )

    combined = select_comparison_columns(stored_facts, True).union(
        select_comparison_columns(incoming_facts, False)
    )
    version_counts = combined.groupBy(*combined.columns[:-1]).agg(
        *alias_columns(
            stored_rows=count_if("is_stored"), fresh_rows=count_if(~col("is_stored"))
        )
    )
    vehicle_counts = version_counts.groupBy(VEHICLE_ID).agg(
        *sum_columns("stored_rows", "fresh_rows"),
        expr("any(stored_rows = 0 OR fresh_rows = 0) AS differs"),
    )
    change_type = first_match(
        [(expr("stored_rows = 0"), "added"), (expr("fresh_rows = 0"), "removed")]
    )
    return vehicle_counts.where("differs").select(
        VEHICLE_ID,
        change_type.otherwise("changed").alias("difference"),
        "stored_rows",
        "fresh_rows",
    )


def _get_unloaded_rows(staging: DataFrame, snapshot: Snapshot) -> DataFrame:
    rows = fact_rows(
        staging.where(isnotnull(VEHICLE_ID)), eras=get_warehouse_eras(snapshot)
    ).select(
        *MEMBER_ATTRIBUTES,
        "model_year",
        "ev_type_key",
        "cafv_key",
        "date_key",
        *FACT_MEASURES,
    )
    existing_ids = snapshot.read(FACT).select(VEHICLE_ID)
    if FACTS.has_changes(snapshot):
        existing_ids = existing_ids.union(
            snapshot.read(FACTS.changes.name).select(VEHICLE_ID)
        )
    return skew_join(rows, existing_ids.distinct(), [VEHICLE_ID], "left_anti")
