"""Build the star schema from staging, either step by step or as one atomic job."""

import logging
from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row

from voltmart.concurrency import map_concurrently
from voltmart.domain import Eras
from voltmart.incremental.revised import REGISTER
from voltmart.operators.numbering import RowIds
from voltmart.operators.spread import repartition_small_scan
from voltmart.quality.keys import validate_keys
from voltmart.schema import CLEAN, DIM_DATE, DIMENSION_KEYS, FACT, PRIMARY_KEYS, STAGING
from voltmart.sources.store import Transaction, Snapshot, TableStore
from voltmart.warehouse.cleaning import clean_rows, has_location, with_lookup_values
from voltmart.warehouse.dimensions import (
    KEYED_DIMENSIONS,
    build_dimensions,
    get_distinct_dimension_values,
)
from voltmart.warehouse.eras import set_warehouse_eras, get_warehouse_eras
from voltmart.warehouse.star import Star, resolve_facts

log = logging.getLogger(__name__)

WAREHOUSE_TABLES = (STAGING, *PRIMARY_KEYS)
STAR_JOIN = "star_join"
TABLE_PREVIEW_ROWS = 10
STAR_PREVIEW_ROWS = 20


@dataclass(frozen=True)
class BuildReport:
    """Row counts and preview rows for each table in a completed build."""

    row_counts: dict[str, int]
    previews: dict[str, list[Row]]


def rebuild(
    store: TableStore, staging: DataFrame | None = None, eras: Eras | None = None
) -> BuildReport:
    """Rebuild the warehouse from `staging`, or by default from the stored staging table and merged changes.

    The new tables are committed atomically, and only if key validation passes. Until then readers see the
    previous snapshot, so an interrupted job is safe to rerun. If `eras` is omitted, the warehouse keeps
    its current eras.
    """
    with store.update() as txn:
        if staging is not None:
            txn.replace(STAGING, repartition_small_scan(staging))
        REGISTER.compact(txn)
        set_warehouse_eras(txn, eras or get_warehouse_eras(txn))
        write_star(txn)
    snapshot = store.current()
    report = BuildReport(
        {name: snapshot.row_count(name) for name in WAREHOUSE_TABLES},
        previews(snapshot),
    )
    log.info("Rebuilt the warehouse: %s", report.row_counts)
    return report


def write_star(txn: Transaction) -> None:
    """Write the clean, dimension and fact tables from the transaction's staging table, and validate their keys."""
    write_dimensions_and_fact(txn, write_clean(txn, txn.read(STAGING)))
    validate_keys(txn)


def write_clean(txn: Transaction, staging: DataFrame) -> DataFrame:
    """Write the clean table with row ids and return the stored rows."""
    df = repartition_small_scan(clean_rows(staging, eras=get_warehouse_eras(txn)))
    clean_df = RowIds(PRIMARY_KEYS[CLEAN]).write(df, partial(txn.replace, CLEAN))
    log.info("The clean table has %s rows", txn.row_count(CLEAN))
    return clean_df


def write_dimensions(
    txn: Transaction,
    clean_df: DataFrame,
    tables: Collection[str] = tuple(DIMENSION_KEYS),
) -> dict[str, DataFrame]:
    """Write the given dimension tables and return the distinct source values they were built from."""
    distinct_values = get_distinct_dimension_values(
        with_lookup_values(clean_df), tables
    )
    dimensions = build_dimensions(
        txn.spark, distinct_values, tables, get_warehouse_eras(txn)
    )
    # The type, status and year dimensions have only a few rows, so write each as a single file.
    txn.replace_all(
        {
            table: df if table in KEYED_DIMENSIONS else df.coalesce(1)
            for table, df in dimensions.items()
        }
    )
    return distinct_values


def write_dimensions_and_fact(txn: Transaction, clean_df: DataFrame) -> None:
    """Write all six dimensions, and a fact row with foreign keys for every clean row that has a postal code."""
    distinct_values = write_dimensions(txn, clean_df)
    dimensions = {table: txn.read(table) for table in (*KEYED_DIMENSIONS, DIM_DATE)}
    row_ids = RowIds(PRIMARY_KEYS[FACT])
    # The dimensions are built from these same rows, so lookups drop no rows and ids can be assigned before the joins.
    row_ids.write(
        repartition_small_scan(with_lookup_values(clean_df.where(has_location()))),
        lambda df: txn.replace(
            FACT, resolve_facts(df, distinct_values, dimensions, keep=[row_ids.name])
        ),
    )
    log.info("The fact table has %s rows", txn.row_count(FACT))


def previews(snapshot: Snapshot) -> dict[str, list[Row]]:
    """Collect a few rows from every warehouse table and the full star join for manual inspection."""

    def collect_preview(name: str) -> list[Row]:
        if name == STAR_JOIN:
            return preview_star_join(snapshot).collect()
        return snapshot.read(name).take(TABLE_PREVIEW_ROWS)

    return map_concurrently(
        snapshot.spark, collect_preview, (*WAREHOUSE_TABLES, STAR_JOIN)
    )


def preview_star_join(snapshot: Snapshot, limit: int = STAR_PREVIEW_ROWS) -> DataFrame:
    """Return up to `limit` arbitrary fact rows joined to all six dimensions."""
    return Star.stored(snapshot).wide_rows().limit(limit)
