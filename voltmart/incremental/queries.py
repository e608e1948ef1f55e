"""Incremental jobs that run on the staged register, change feed and stored star schema in a data directory."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from voltmart.incremental.backfill import backfill
from voltmart.incremental.history import (
    build_address_history,
    compute_month_end_fleet,
    count_moves_between_counties,
)
from voltmart.incremental.make_summary import (
    MAKE_SUMMARY,
    initialize_summary,
    update_summary,
)
from voltmart.incremental.members import extend_dimension
from voltmart.incremental.register import current_register, merge_changes
from voltmart.incremental.star_changes import update_star
from voltmart.incremental.star_load import append_facts, compute_load_delta
from voltmart.incremental.star_repair import repair_star
from voltmart.plans.rebuild import write_star
from voltmart.schema import DIM_LOCATION, STAGING
from voltmart.sources.store import TableStore
from voltmart.sources.tables import (
    LATER_STAR,
    REGISTRATION_CHANGES,
    STAGED_REGISTRATIONS,
    STORED_FACTS,
    STORED_LOCATIONS,
    STORED_STAR,
    read_staged,
    read_table,
    table_path,
)
from voltmart.warehouse.cleaning import clean_rows, read_fact_rows
from voltmart.warehouse.dimensions import LOCATION
from voltmart.warehouse.eras import parse_eras

ADDRESS_HISTORY = "address_history"
# Use large batch windows to catch up on an archived feed; a live feed is merged in daily batches.
CATCH_UP_WINDOW = timedelta(days=180)
# The standard eras, extended by two model years at the start and one at the end.
EXTENDED_ERAS = parse_eras(
    [
        "Early Adoption (1998-2010)",
        "Growth Phase (2011-2015)",
        "Mainstream Entry (2016-2019)",
        "Mass Market (2020-2024)",
    ]
)


def merge_registration_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the full change feed into the staging table and return the result."""
    store = TableStore.temporary(spark)
    with store.update() as txn:
        txn.adopt(STAGING, table_path(data_dir, STAGED_REGISTRATIONS))
    merge_changes(
        store, read_table(spark, data_dir, REGISTRATION_CHANGES), CATCH_UP_WINDOW
    )
    return current_register(store.current())


def maintain_make_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-make summary after applying every batch of the change feed."""
    store = TableStore.temporary(spark)
    initialize_summary(store, read_staged(spark, data_dir))
    update_summary(
        store, read_table(spark, data_dir, REGISTRATION_CHANGES), CATCH_UP_WINDOW
    )
    return store.read(MAKE_SUMMARY)


def extend_dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored location dimension with new locations added under new surrogate keys."""
    stored_locations = read_table(spark, data_dir, STORED_LOCATIONS)
    cleaned_rows = clean_rows(read_staged(spark, data_dir))
    return TableStore.temporary(spark).replace(
        DIM_LOCATION, extend_dimension(LOCATION, stored_locations, cleaned_rows)
    )


def append_new_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an incremental load on a copy of the stored star schema and return the appended facts."""
    return append_facts(
        _copy_star_schema(spark, data_dir), read_staged(spark, data_dir)
    )


def apply_changes_to_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the full change feed to a copy of the stored star schema and return the resulting facts."""
    feed = read_table(spark, data_dir, REGISTRATION_CHANGES)
    return update_star(_copy_star_schema(spark, data_dir), feed, CATCH_UP_WINDOW)


def repair_stored_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts from the stored and later loads after merging duplicate dimension members."""
    store = _copy_star_schema(spark, data_dir)
    with store.update() as txn:
        txn.append_all(
            {
                table: read_table(spark, data_dir, name)
                for table, name in LATER_STAR.items()
            }
        )
    return repair_star(store)


def backfill_model_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse, extend its eras to 1998-2024 and return the backfill report for each model year."""
    store = TableStore.temporary(spark)
    with store.update() as txn:
        txn.adopt(STAGING, table_path(data_dir, STAGED_REGISTRATIONS))
        write_star(txn)
    return backfill(store, EXTENDED_ERAS)


def delta_since_stored_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicles that were added, removed or changed since the stored load."""
    return compute_load_delta(
        read_fact_rows(spark, data_dir), read_table(spark, data_dir, STORED_FACTS)
    )


def address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's addresses with their validity periods."""
    periods = build_address_history(read_table(spark, data_dir, REGISTRATION_CHANGES))
    return TableStore.temporary(spark).replace(ADDRESS_HISTORY, periods)


def county_move_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vehicle moves between each pair of counties, to distinguish migration from new adoption."""
    return count_moves_between_counties(
        build_address_history(read_table(spark, data_dir, REGISTRATION_CHANGES))
    )


def fleet_at_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active registrations per state at the end of every month."""
    return compute_month_end_fleet(
        read_staged(spark, data_dir), read_table(spark, data_dir, REGISTRATION_CHANGES)
    )


def _copy_star_schema(spark: SparkSession, data_dir: str) -> TableStore:
    store = TableStore.temporary(spark)
    with store.update() as txn:
        txn.replace_all(
            {
                table: read_table(spark, data_dir, name)
                for table, name in STORED_STAR.items()
            }
        )
    return store
