"""End-to-end tests of the warehouse workflow through the CLI."""

import pyarrow.parquet as pq
import pytest

from tests.support import (
    RAW_HEADER,
    create_arrow_table,
    make_change,
    make_raw_line,
    make_registration,
    write_lines,
)
from voltmart.cli import main
from voltmart.sources.tables import REGISTRATION_CHANGES, STAGED_REGISTRATIONS


@pytest.fixture
def voltmart(spark, capsys):
    def run_cli(*args) -> str:
        main([str(arg) for arg in args])
        return " ".join(capsys.readouterr().out.split())

    return run_cli


def test_pipeline_runs_end_to_end(voltmart, tmp_path):
    warehouse = tmp_path / "warehouse"
    feed = tmp_path / "feed"
    new_rows_path = tmp_path / "newcomers.parquet"
    extract = write_lines(
        tmp_path / "extract.csv",
        RAW_HEADER,
        make_raw_line(),
        make_raw_line(make="BOLT", dol_vehicle_id=2),
    )
    pq.write_table(
        create_arrow_table(
            STAGED_REGISTRATIONS,
            [make_registration(dol_vehicle_id=3, electric_range=0)],
        ),
        new_rows_path,
    )
    pq.write_to_dataset(
        create_arrow_table(
            REGISTRATION_CHANGES,
            [make_change(1, "2023-01-01", "new", dol_vehicle_id=4)],
        ),
        feed,
    )

    assert "after (2, 15)" in voltmart("preprocess", extract, tmp_path / "loadable")
    assert (
        voltmart("load", tmp_path / "loadable", warehouse) == "staging 2 quarantine 0"
    )
    assert voltmart("rebuild", warehouse).endswith("fact 2")
    assert voltmart("append", new_rows_path, warehouse) == "appended facts 1"
    voltmart("export", warehouse, tmp_path / "results")
    assert (
        tmp_path / "results" / "registrations_by_make.csv"
    ).read_text() == "ARC,2,100,200\nBOLT,1,200,200\n"
    assert "chart_top_makes 2" in voltmart("charts", tmp_path / "results", warehouse)
    assert "|ARC |2 |200 |200 |" in voltmart("summarise", feed, warehouse)
    assert voltmart("merge", feed, warehouse) == "new batches 1"
    assert "staging 3" in voltmart("tables", warehouse)
    voltmart("stream", "facts", feed, warehouse)
    assert voltmart("release", warehouse) == "released facts 0"
    assert "parked_facts 0 quarantine 0 resolved_facts 1" in voltmart(
        "tables", warehouse
    )
    assert f"{warehouse}/staging/" in voltmart("tables", warehouse, "--stale")
    labels = voltmart(
        "sql",
        warehouse,
        "SELECT max(vehicle_label) FROM fact JOIN dim_vehicle USING (vehicle_key)",
    )
    assert "BOLT ONE" in labels

    voltmart("apply", feed, warehouse)
    assert voltmart("repair", warehouse) == "repointed facts 0"
    assert voltmart("recover", warehouse) == "recovered 0 recovery_quarantine 0"
    backfill_output = voltmart("backfill", warehouse, "--eras", "All (2000-2024)")
    assert "|All (2000-2024)|Mass Market (2020-2023)|4 |" in backfill_output
    assert "|vehicle |3 |2 |" in voltmart(
        "vet", extract, warehouse, tmp_path / "vetted"
    )
    voltmart("compact", warehouse)
    assert "fact 4" in voltmart("tables", warehouse)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("files", "file_accounts"),
        ("counties", "county_ranking"),
        ("daily", "daily_changes"),
        ("vehicles", "current_vehicles"),
    ],
)
def test_stream_creates_empty_table_without_input(voltmart, tmp_path, job, table):
    (tmp_path / "landing").mkdir()
    voltmart("stream", job, tmp_path / "landing", tmp_path / "warehouse")
    assert f"{table} 0" in voltmart("tables", tmp_path / "warehouse")


def test_query_writes_result_to_parquet(voltmart, sample_data, tmp_path):
    voltmart(
        "query",
        "audit_commas",
        sample_data / "sf0.001",
        "--output",
        tmp_path / "commas",
    )
    assert pq.read_table(tmp_path / "commas").num_rows == 10
