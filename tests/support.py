"""Helpers for building small test inputs and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from voltmart.domain import BEV, ELIGIBLE
from voltmart.operators.sizing import BROADCAST_LIMIT_SETTING
from voltmart.plain_sql import plain_sql
from voltmart.schema import RAW_COLUMNS, UNLOADED_COLUMNS
from voltmart.sources.files import Location
from voltmart.sources.tables import (
    INPUT_SCHEMAS,
    REGISTRATION_CHANGES,
    STAGED_REGISTRATIONS,
)
from voltmart.warehouse.cleaning import fact_rows

# Default registration record. Like all other test data, it is synthetic.
VALID_ROW = {
    "vin": "5XJ3E1EA0K",
    "county": "Alder",
    "city": "Brook",
    "state": "WA",
    "postal_code": 98001,
    "model_year": 2020,
    "make": "ARC",
    "model": "ONE",
    "electric_vehicle_type": BEV.full_name,
    "cafv_eligibility": ELIGIBLE.phrase,
    "electric_range": 200,
    "base_msrp": 0,
    "legislative_district": "43",
    "dol_vehicle_id": 1,
    "electric_utility": "BROOK POWER",
}

RAW_HEADER = ",".join(
    UNLOADED_COLUMNS.get(name, name.replace("_", " ").title()) for name in RAW_COLUMNS
)

# Exercise large-table code paths on small inputs by disabling broadcasts and shuffle partition coalescing.
LARGE_TABLE_CONF = {
    BROADCAST_LIMIT_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_registration(**overrides) -> dict:
    return VALID_ROW | overrides


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_change(
    change_id: int,
    changed: str,
    kind: str = "update",
    published: str | None = None,
    **overrides,
) -> dict:
    metadata = {"change_id": change_id, "change_kind": kind}
    timestamps = {
        "changed_at": parse_utc(changed),
        "published_at": parse_utc(published or changed),
    }
    return metadata | timestamps | make_registration(**overrides)


def create_arrow_table(table_name: str, records: Iterable[Mapping]) -> pa.Table:
    columns = (column.split() for column in INPUT_SCHEMAS[table_name].split(", "))
    return pa.Table.from_pylist(
        list(records),
        pa.schema((column, _ARROW_TYPES[dtype]) for column, dtype in columns),
    )


def staged(spark: SparkSession, *overrides: Mapping) -> DataFrame:
    """Build a staging DataFrame with one row per mapping of overrides to `VALID_ROW`."""
    table = create_arrow_table(
        STAGED_REGISTRATIONS, (make_registration(**row) for row in overrides)
    )
    return spark.createDataFrame(table).coalesce(3)


def create_facts_df(spark: SparkSession, *overrides: Mapping) -> DataFrame:
    return fact_rows(staged(spark, *overrides))


def feed(spark: SparkSession, *changes: Mapping) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(REGISTRATION_CHANGES, changes))


def make_csv_line(**overrides) -> str:
    """Build a 15-field CSV line. Values are not escaped, so callers must add any quoting."""
    return ",".join(map(str, make_registration(**overrides).values()))


def make_raw_line(**overrides) -> str:
    """Build a CSV line matching `RAW_HEADER`."""
    record = make_registration(
        vehicle_location="POINT (-122.3 47.6)",
        census_tract_2020="53033000100",
        **overrides,
    )
    return ",".join(str(record[name]) for name in RAW_COLUMNS)


def write_lines(path: Path, *lines: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(path)


def write_data_folder(folder: Path, tables: Mapping[str, Iterable[Mapping]]) -> Path:
    """Write all input tables as Parquet. Any missing from `tables` are written empty."""
    for name in INPUT_SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return folder


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    return _to_sorted_tuples((df.select(*columns) if columns else df).toArrow())


def values(df: DataFrame, column: str) -> list:
    return [value for (value,) in rows(df, column)]


def run_sql(query_name: str, data_dir: Path) -> pa.Table:
    with duckdb.connect() as conn:
        for table in INPUT_SCHEMAS:
            conn.read_parquet(str(data_dir / f"{table}.parquet")).create_view(table)
        return conn.sql(plain_sql(query_name)).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats with a tolerance."""
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(
        _to_sorted_tuples(actual), _to_sorted_tuples(expected), strict=True
    ):
        assert got == wanted or all(map(_is_close, got, wanted)), f"{got} != {wanted}"


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the physical plan of each query executed in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_recent_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList(
            max(status_store.executionsCount() - 300, 0), 300
        )
        return [executions.apply(index) for index in range(executions.size())]

    baseline_id = max(
        (execution.executionId() for execution in get_recent_executions()), default=-1
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield plans
    plans += [
        execution.physicalPlanDescription()
        for execution in get_recent_executions()
        if execution.executionId() > baseline_id
    ]


@contextmanager
def stopped_at_update(number: int, published: bool = False) -> Iterator[None]:
    """Interrupt the enclosed job once its nth update is written: before the commit, or after it if `published`."""
    original_rename = Location.rename
    attempts = count(1)

    def commit_or_fail(manifest: Location, target: Location) -> None:
        should_fail = next(attempts) == number
        if published or not should_fail:
            original_rename(manifest, target)
        if should_fail:
            raise InterruptedError("stopped by the test")

    with patch.object(Location, "rename", commit_or_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def _get_column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [
        (f.name, _ARROW_TYPES["timestamp"] if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]


def _to_sorted_tuples(table: pa.Table) -> list[tuple]:
    columns = table.cast(pa.schema(_get_column_types(table))).columns
    # Put floating-point columns last in the sort key so that rounding errors can't reorder rows.
    sort_order = sorted(
        range(len(columns)), key=lambda index: pa.types.is_floating(columns[index].type)
    )
    tuples = zip(*(column.to_pylist() for column in columns), strict=True)
    return sorted(
        tuples,
        key=lambda row: [(row[index] is not None, row[index]) for index in sort_order],
    )


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
