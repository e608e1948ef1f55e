"""Add dimension members to a stored star schema while preserving the surrogate keys that facts reference."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, zeroifnull

from voltmart.concurrency import map_concurrently
from voltmart.incremental.revised import FACTS
from voltmart.operators.sizing import materialize_and_coalesce
from voltmart.schema import DIM_DATE, FACT, PRIMARY_KEYS
from voltmart.sources.store import Transaction, Snapshot
from voltmart.warehouse.dimensions import (
    KEYED_DIMENSIONS,
    KeyedDimension,
    build_date_dimension,
    get_distinct_dimension_values,
    with_keys,
)
from voltmart.warehouse.eras import get_warehouse_eras


@dataclass(frozen=True)
class ExtendedDimensions:
    """The distinct dimension values of the input rows, and key maps covering both existing and new members."""

    observed: Mapping[str, DataFrame]
    key_maps: Mapping[str, DataFrame]

    def with_keys(self, rows: DataFrame) -> DataFrame:
        return with_keys(rows, self.observed, self.key_maps)


def add_members(txn: Transaction, rows: DataFrame) -> ExtendedDimensions:
    """Append missing dimension members and model years. `rows` must be cleaned and include their lookup values."""
    distinct_values = get_distinct_dimension_values(rows)
    max_keys = get_max_keys(txn, KEYED_DIMENSIONS)

    def append_new_members(table: str) -> DataFrame:
        dimension = KEYED_DIMENSIONS[table]
        existing_key_map = materialize_and_coalesce(
            dimension.lowest_key_map(txn.read(table))
        )
        new_members = txn.append(
            table,
            _build_new_members(
                dimension, existing_key_map, distinct_values[table], max_keys[table]
            ),
        )
        return existing_key_map.unionByName(dimension.key_map(new_members))

    key_maps = map_concurrently(txn.spark, append_new_members, KEYED_DIMENSIONS)
    if DIM_DATE in txn:
        new_years = distinct_values[DIM_DATE].join(
            txn.read(DIM_DATE), "model_year", "left_anti"
        )
        txn.append(DIM_DATE, build_date_dimension(new_years, get_warehouse_eras(txn)))
    return ExtendedDimensions(distinct_values, key_maps)


def extend_dimension(
    dimension: KeyedDimension, stored_members: DataFrame, rows: DataFrame
) -> DataFrame:
    """Return the stored members plus the new members in `rows`, deduplicated and with uppercased names.

    A stored member keeps its smallest key, which is also returned as `stored_key`. For new members, `stored_key` is null.
    """
    key = dimension.key
    existing_key_map = materialize_and_coalesce(
        dimension.lowest_key_map(stored_members)
    )
    distinct_values = get_distinct_dimension_values(rows, [dimension.table])[
        dimension.table
    ]
    new_members = _build_new_members(
        dimension,
        existing_key_map,
        distinct_values,
        stored_members.agg(zeroifnull(F.max(key))).first()[0],
    )
    members = existing_key_map.withColumn("stored_key", col(key)).unionByName(
        dimension.key_map(new_members), allowMissingColumns=True
    )
    return members.select(key, "stored_key", *dimension.identity).toDF(
        key, "stored_key", *dimension.attributes
    )


def get_max_keys(snapshot: Snapshot, table_names: Collection[str]) -> dict[str, int]:
    """Return the highest primary key assigned for each table, or 0 if there is none."""
    key_sources = [(name, name) for name in table_names]
    if FACT in table_names and FACTS.has_changes(snapshot):
        key_sources.append((FACT, FACTS.changes.name))
    key_dfs = (
        snapshot.read(source_table).select(lit(name), PRIMARY_KEYS[name])
        for name, source_table in key_sources
    )
    max_keys = (
        reduce(DataFrame.union, key_dfs)
        .toDF("name", "key")
        .groupBy("name")
        .agg(zeroifnull(F.max("key")))
    )
    return dict.fromkeys(table_names, 0) | dict(max_keys.collect())


def count_new_members(max_keys: Mapping[str, int]) -> Column:
    """Count a fact's vehicle, location and utility members that were added after `get_max_keys` returned `max_keys`."""
    return reduce(
        add,
        (
            (col(d.key) > max_keys[table]).cast("int")
            for table, d in KEYED_DIMENSIONS.items()
        ),
    )


def _build_new_members(
    dimension: KeyedDimension,
    key_map: DataFrame,
    distinct_values: DataFrame,
    max_key: int,
) -> DataFrame:
    candidates = dimension.members(distinct_values).alias("seen")
    join_condition = expr(
        " AND ".join(f"seen.{name} <=> known.{name}" for name in dimension.identity)
    )
    return dimension.keyed(
        candidates.join(key_map.alias("known"), join_condition, "left_anti"),
        max_key + 1,
    )
