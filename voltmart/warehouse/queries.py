"""Queries that run the warehouse build, or its individual steps, on the staged registrations in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from voltmart.plans.rebuild import (
    rebuild,
    write_clean,
    write_dimensions,
    write_dimensions_and_fact,
)
from voltmart.quality.keys import validate_keys
from voltmart.schema import (
    DIM_CAFV,
    DIM_DATE,
    DIM_EV_TYPE,
    DIM_LOCATION,
    DIM_UTILITY,
    DIM_VEHICLE,
    FACT,
)
from voltmart.sources.store import Snapshot, TableStore
from voltmart.sources.tables import create_literal_table, read_staged
from voltmart.warehouse.cleaning import clean_rows, read_fact_rows
from voltmart.warehouse.dimensions import count_facts_by_fixed_member
from voltmart.warehouse.star import Star


def clean_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean table: valid rows, trimmed and standardised, with a date key and a row ID."""
    with TableStore.temporary(spark).update() as txn:
        return write_clean(txn, read_staged(spark, data_dir))


def build_dim_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vehicle dimension: one row per make and model."""
    return _materialize_dimensions(spark, data_dir, DIM_VEHICLE).read(DIM_VEHICLE)


def build_dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location dimension: one row per city, county, state and postal code."""
    return _materialize_dimensions(spark, data_dir, DIM_LOCATION).read(DIM_LOCATION)


def build_dim_utility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the utility dimension: one row per electric utility, plus an unknown member for addresses without one."""
    return _materialize_dimensions(spark, data_dir, DIM_UTILITY).read(DIM_UTILITY)


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension: one row per distinct model year, with its decade and era."""
    return _materialize_dimensions(spark, data_dir, DIM_DATE).read(DIM_DATE)


def build_fixed_dims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the EV type and eligibility dimensions and return each member with its fact row count."""
    snapshot = _materialize_dimensions(spark, data_dir, DIM_EV_TYPE, DIM_CAFV)
    fact_df = read_fact_rows(spark, data_dir)
    return count_facts_by_fixed_member(
        snapshot.read(DIM_EV_TYPE), snapshot.read(DIM_CAFV), fact_df
    )


def load_fact_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table: one row per registration, with six validated dimension keys and its measures."""
    return _materialize_star(spark, data_dir, verify=True).read(FACT)


def star_join_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the fact table to all six dimensions and return one denormalised row per fact."""
    return Star.stored(_materialize_star(spark, data_dir, verify=False)).wide_rows()


def rebuild_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full, validated rebuild and return the row count of each of the nine tables."""
    report = rebuild(TableStore.temporary(spark), read_staged(spark, data_dir))
    return create_literal_table(
        spark, report.row_counts.items(), "table_name string, row_count bigint"
    )


def _materialize_dimensions(
    spark: SparkSession, data_dir: str, *tables: str
) -> Snapshot:
    store = TableStore.temporary(spark)
    with store.update() as txn:
        write_dimensions(txn, clean_rows(read_staged(spark, data_dir)), tables)
    return store.current()


def _materialize_star(spark: SparkSession, data_dir: str, verify: bool) -> Snapshot:
    store = TableStore.temporary(spark)
    with store.update() as txn:
        write_dimensions_and_fact(txn, clean_rows(read_staged(spark, data_dir)))
        if verify:
            validate_keys(txn)
    return store.current()
