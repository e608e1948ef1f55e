"""Checks for primary and foreign key constraints, which Parquet doesn't enforce."""

from collections.abc import Collection, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, isnull, lit, when

from voltmart.concurrency import map_concurrently
from voltmart.domain import ELIGIBILITIES, MODEL_YEARS, VEHICLE_TYPES
from voltmart.incremental.revised import FACTS
from voltmart.operators.lookup import LookupTable
from voltmart.schema import DIMENSION_KEYS, FACT, PRIMARY_KEYS
from voltmart.sources.store import Snapshot

KeyedTables = Mapping[str, tuple[DataFrame, str]]

# Valid keys of the three rule-based dimensions, for star schemas that don't store them.
RULE_KEYS = {
    "ev_type_key": [vehicle_type.key for vehicle_type in VEHICLE_TYPES],
    "cafv_key": [status.key for status in ELIGIBILITIES],
    "date_key": [year * 10000 + 101 for year in MODEL_YEARS],
}
_MAX_EXAMPLES = 5


class IntegrityError(RuntimeError):
    """Raised when a star schema has a null or duplicate primary key, or an orphaned foreign key."""


def primary_key_violations(tables: KeyedTables) -> DataFrame:
    """Return the null and duplicate primary keys in `tables`, a mapping of name to (DataFrame, key column).

    `distinct_rows` is 1 when the rows sharing a key are exact duplicates. Full rows are compared only within
    key ranges that contain a violation.
    """
    invalid_ranges = LookupTable.of(
        _find_invalid_key_ranges(tables), ["table_name", "keys_from"]
    )

    def find_violations(name: str, df: DataFrame, key_column: str) -> DataFrame:
        candidates = invalid_ranges.join_to(
            df.select("*", *_key_range(name, key_column)), "left_semi"
        )
        distinct_rows = candidates.groupBy("table_name", *df.columns).agg(
            count("*").alias("copies")
        )
        by_key = distinct_rows.groupBy(
            "table_name", col(key_column).cast("bigint").alias("key_value")
        )
        return by_key.agg(
            F.sum("copies").alias("row_count"), count("*").alias("distinct_rows")
        )

    key_counts = reduce(
        DataFrame.union,
        (find_violations(name, *table) for name, table in tables.items()),
    )
    return key_counts.where("key_value IS NULL OR row_count > 1")


def orphans(
    fact_df: DataFrame, valid_keys: Mapping[str, DataFrame | Collection[int]]
) -> DataFrame:
    """Return one row per fact and non-null foreign key that is missing from that column's `valid_keys`."""

    def build_key_lookup(column: str) -> LookupTable:
        return LookupTable.of(
            valid_keys[column]
            .select(column, lit(True).alias(f"has_{column}"))
            .distinct(),
            [column],
        )

    lookup_columns = [
        column for column, keys in valid_keys.items() if isinstance(keys, DataFrame)
    ]
    for key_lookup in map_concurrently(
        fact_df.sparkSession, build_key_lookup, lookup_columns
    ).values():
        fact_df = key_lookup.join_to(fact_df, "left")
    is_orphan = {
        column: isnotnull(column)
        & (
            isnull(f"has_{column}")
            if column in lookup_columns
            else ~col(column).isin(*keys)
        )
        for column, keys in valid_keys.items()
    }
    orphan_keys = (
        when(condition, col(column)).cast("bigint").alias(column)
        for column, condition in is_orphan.items()
    )
    orphan_rows = fact_df.where(reduce(or_, is_orphan.values())).select(
        "ev_fact_key", *orphan_keys
    )
    return orphan_rows.unpivot("ev_fact_key", None, "key_column", "key_value").where(
        "key_value IS NOT NULL"
    )


def validate_keys(snapshot: Snapshot) -> None:
    """Raise IntegrityError if a warehouse table has a null or duplicate primary key, or an orphaned foreign key.

    Both checks share a single pass over each table and need no join: for each range of 64 keys, one bitmap tracks
    the primary keys that exist and another the keys that facts reference.
    """
    tables = {
        name: FACTS.read(snapshot) if name == FACT else snapshot.read(name)
        for name in PRIMARY_KEYS
        if name in snapshot
    }

    def unpivot_keys(name: str) -> DataFrame:
        referenced_tables = [
            table for table in DIMENSION_KEYS if name == FACT and table in tables
        ]
        entries = [
            f"'{table}', {table == name}, bigint({PRIMARY_KEYS[table]})"
            for table in (name, *referenced_tables)
        ]
        return tables[name].selectExpr(
            f"stack({len(entries)}, {', '.join(entries)}) AS (table_name, is_own, key)"
        )

    key_bits = reduce(DataFrame.union, map(unpivot_keys, tables)).select(
        "*", _key_range_start("key"), _key_bit("key")
    )
    key_ranges = key_bits.groupBy("table_name", "keys_from").agg(
        expr(
            "count_if(is_own) > bit_count(bit_or(if(is_own, key_bit, 0))) AS is_faulty"
        ),
        expr("bit_or(key_bit) & ~bit_or(if(is_own, key_bit, 0)) AS orphans"),
    )
    # Sorting forces a single parallel pass; a limit alone would scan the partitions a few at a time.
    violations = (
        key_ranges.where("is_faulty OR orphans <> 0")
        .orderBy("table_name", "keys_from")
        .limit(_MAX_EXAMPLES)
        .collect()
    )
    if violations:
        raise IntegrityError("; ".join(map(_format_violation, violations)))


def _format_violation(keys: Row) -> str:
    if keys.is_faulty:
        return f"Null or repeated primary keys in {keys.table_name}, in the 64 from {keys.keys_from} on"
    example_key = keys.keys_from + (keys.orphans & -keys.orphans).bit_length() - 1
    return f"Foreign keys without a member, such as {PRIMARY_KEYS[keys.table_name]} {example_key}"


def _find_invalid_key_ranges(tables: KeyedTables) -> DataFrame:
    """Return the 64-key ranges that have more rows than distinct keys.

    Each key sets one bit in its range's bitmap, so consecutive keys are compressed 64-fold before the shuffle.
    A null key counts as a row in the range starting at 0 and sets no bit.
    """
    key_bits = (
        df.select(*_key_range(name, key_column), _key_bit(key_column))
        for name, (df, key_column) in tables.items()
    )
    key_ranges = reduce(DataFrame.union, key_bits).groupBy("table_name", "keys_from")
    flagged_ranges = key_ranges.agg(
        expr("count(*) > bit_count(bit_or(key_bit)) AS is_faulty")
    )
    return flagged_ranges.where("is_faulty").drop("is_faulty")


def _key_range(table: str, key_column: str) -> list[Column]:
    return [lit(table).alias("table_name"), _key_range_start(key_column)]


def _key_range_start(key_column: str) -> Column:
    return expr(f"zeroifnull({key_column} & -64L) AS keys_from")


def _key_bit(key_column: str) -> Column:
    return expr(f"zeroifnull(shiftleft(1L, int({key_column} & 63))) AS key_bit")
