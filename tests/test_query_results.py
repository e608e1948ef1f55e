"""Tests for every catalog query against its reference SQL or invariants, on sample, edge-case and empty tables."""

from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.awkward_tables import generate_edge_case_tables
from tests.promises import INVARIANT_CHECKS
from tests.support import (
    LARGE_TABLE_CONF,
    assert_same_table,
    run_sql,
    settings,
    write_data_folder,
)
from voltmart.catalog import QUERIES
from voltmart.plain_sql import has_plain_sql
from voltmart.schema import PRIMARY_KEYS
from voltmart.sources.tables import STORED_STAR

ROW_ID_COLUMNS = {
    "clean_registrations": "clean_id",
    "load_fact_registrations": "ev_fact_key",
    "star_join_registrations": "ev_fact_key",
    "append_new_facts": "ev_fact_key",
}
# These queries may assign any new surrogate keys, as long as they exceed the maximum stored key.
KEY_GENERATING_QUERIES = ("apply_changes_to_star", "release_parked_registrations")


class QueryRun(NamedTuple):
    data_dir: Path
    results: dict[str, Future]


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def run(request, spark, sample_data, tmp_path_factory) -> QueryRun:
    """Run all queries on one data directory. The edge-case run also forces the plans used for large tables."""
    if request.param == "sample":
        data_dir = sample_data / "sf0.01"
    else:
        tables = generate_edge_case_tables() if request.param == "awkward" else {}
        data_dir = write_data_folder(tmp_path_factory.mktemp(request.param), tables)

    def execute_query(name):
        return QUERIES[name](spark, str(data_dir)).toArrow()

    with settings(
        spark, LARGE_TABLE_CONF if request.param == "awkward" else {}
    ), ThreadPoolExecutor(6) as pool:
        return QueryRun(
            data_dir, {name: pool.submit(execute_query, name) for name in QUERIES}
        )


def strip_generated_keys(result: pa.Table, data_dir: Path) -> pa.Table:
    for table, input_name in STORED_STAR.items():
        if (key_column := PRIMARY_KEYS[table]) in result.column_names:
            max_stored_key = (
                pc.max(
                    pq.read_table(data_dir / f"{input_name}.parquet")[key_column]
                ).as_py()
                or 0
            )
            is_new = pc.and_kleene(
                pc.is_valid(result["change_id"]),
                pc.greater(result[key_column], max_stored_key),
            )
            result = result.set_column(
                result.column_names.index(key_column),
                key_column,
                pc.if_else(is_new, None, result[key_column]),
            )
    return result


@pytest.mark.parametrize("name", [name for name in QUERIES if has_plain_sql(name)])
def test_result_matches_reference_sql(run, name):
    result = run.results[name].result()
    if name in ROW_ID_COLUMNS:
        result = result.drop_columns(ROW_ID_COLUMNS[name])
    if name in KEY_GENERATING_QUERIES:
        result = strip_generated_keys(result, run.data_dir)
    assert_same_table(result, run_sql(name, run.data_dir))


@pytest.mark.parametrize("name", INVARIANT_CHECKS)
def test_result_satisfies_invariants(run, name):
    INVARIANT_CHECKS[name](run.results[name].result().to_pandas(), run.data_dir)


def test_every_query_has_result_check_and_docstring():
    assert [
        name
        for name in QUERIES
        if not has_plain_sql(name) and name not in INVARIANT_CHECKS
    ] == []
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
