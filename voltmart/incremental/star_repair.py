"""Deduplicate dimension members that earlier loads stored under multiple surrogate keys."""

from collections.abc import Mapping
from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit

from voltmart.concurrency import map_concurrently
from voltmart.functions.expressions import alias_columns
from voltmart.incremental.revised import FACTS
from voltmart.operators.lookup import LookupTable
from voltmart.operators.sizing import materialize_and_coalesce
from voltmart.operators.skew_join import skew_join
from voltmart.sources.store import Transaction, TableStore
from voltmart.warehouse.dimensions import KEYED_DIMENSIONS, KeyedDimension


def repair_star(store: TableStore) -> DataFrame:
    """Keep each dimension member's smallest valid key, remap its facts to that key, and return all facts.

    A key is valid if it identifies exactly one member. Null, orphan and ambiguous keys are never the source or target
    of a remap, so every fact keeps its member. `repointed_keys` counts the remapped keys of each returned fact.
    All tables are committed atomically, and those that need no repair are not rewritten.
    """
    with store.update() as txn:
        facts = FACTS.read(txn)
        mappings_by_table = map_concurrently(
            store.spark,
            lambda table: _merge_duplicate_members(txn, KEYED_DIMENSIONS[table]),
            KEYED_DIMENSIONS,
        )
        key_mappings = {
            KEYED_DIMENSIONS[table].key: mapping
            for table, mapping in mappings_by_table.items()
            if not mapping.table.isEmpty()
        }
        if key_mappings:
            FACTS.rewrite(
                txn,
                lambda df: _remap_foreign_keys(df, key_mappings).drop("repointed_keys"),
            )
    return _remap_foreign_keys(facts, key_mappings)


def _merge_duplicate_members(
    txn: Transaction, dimension: KeyedDimension
) -> LookupTable:
    """Keep one row per surviving key, delete replaced keys, and return the mapping from replaced to surviving keys."""
    key = dimension.key
    stored_members = txn.read(dimension.table)
    valid_keys = materialize_and_coalesce(_get_valid_keys(dimension, stored_members))
    is_replaced = col(key) != col("survivor")
    if not valid_keys.where(is_replaced | (col("rows") > 1)).isEmpty():
        surviving_members = skew_join(
            stored_members, valid_keys.where(~is_replaced), [key], "left_semi"
        ).dropDuplicates([key])
        txn.replace(
            dimension.table,
            skew_join(stored_members, valid_keys, [key], "left_anti").unionByName(
                surviving_members
            ),
        )
    return LookupTable.of(
        valid_keys.where(is_replaced).select(key, col("survivor").alias(f"new_{key}")),
        [key],
    )


def _get_valid_keys(dimension: KeyedDimension, stored_members: DataFrame) -> DataFrame:
    """Return each valid key with its row count and the smallest valid key for the same member."""
    key = dimension.key
    aggregations = alias_columns(
        member=F.min("member"), other=F.max("member"), rows=count("*")
    )
    valid_keys = (
        dimension.member_keys(stored_members)
        .groupBy(key)
        .agg(*aggregations)
        .where("member = other")
    )
    surviving_keys = valid_keys.groupBy("member").agg(F.min(key).alias("survivor"))
    return skew_join(valid_keys, surviving_keys, ["member"]).select(
        key, "rows", "survivor"
    )


def _remap_foreign_keys(
    facts: DataFrame, key_mappings: Mapping[str, LookupTable]
) -> DataFrame:
    joined = reduce(
        lambda df, mapping: mapping.join_to(df, "left"), key_mappings.values(), facts
    )
    remapped_key_count = reduce(
        add, (isnotnull(f"new_{key}").cast("int") for key in key_mappings), lit(0)
    )
    remapped_facts = joined.withColumns(
        {key: coalesce(f"new_{key}", key) for key in key_mappings}
    )
    return remapped_facts.select(
        *facts.columns, remapped_key_count.alias("repointed_keys")
    )
