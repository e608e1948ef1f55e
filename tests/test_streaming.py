"""Streaming jobs match their batch equivalents regardless of batching, input order and restarts."""

import random
import re
import shutil
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    create_arrow_table,
    assert_same_table,
    make_change,
    make_csv_line,
    executed_plans,
    feed,
    make_registration,
    rows,
    run_sql,
    staged,
    stopped_at_update,
    values,
    write_data_folder,
    write_lines,
)
from voltmart.schema import CLEAN, QUARANTINE, STAGING
from voltmart.sources.store import TableStore
from voltmart.sources.tables import (
    REGISTRATION_CHANGES,
    STAGED_REGISTRATIONS,
    read_stored_dimensions,
    stream_parquet,
)
from voltmart.streaming.changes import (
    CURRENT_VEHICLES,
    DAILY_CHANGES,
    daily_counter,
    vehicle_tracker,
)
from voltmart.streaming.facts import (
    build_fact_resolution_job,
    reprocess_parked_facts,
    build_reprocessing_report,
    union_resolved_and_parked,
)
from voltmart.streaming.files import FILE_LOAD_STATS, build_file_load_job
from voltmart.streaming.ledger import deduplicate_with_ledger
from voltmart.streaming.ranking import COUNTY_RANKING, county_ranker
from voltmart.warehouse.star import Star


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> Path:
    return write_data_folder(
        tmp_path_factory.mktemp("tables"), generate_edge_case_tables()
    )


@pytest.fixture
def landing(tmp_path) -> Path:
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def run_roughly(spark, store, landing):
    """Stream a table in random order across four files, with one mid-batch failure and restart."""

    def run(table, make_job):
        records = generate_edge_case_tables()[table]
        random.Random(0).shuffle(records)
        job = make_job(stream_parquet(spark, landing, table, files_per_batch=1))
        for file_index in range(3):
            write_landing_file(landing, table, records[file_index::4])
        with stopped_at_update(2):
            job.catch_up(store)
        write_landing_file(landing, table, records[3::4])
        job.catch_up(TableStore(spark, store.root))
        return store.current()

    return run


def write_landing_file(landing: Path, table: str, records) -> None:
    pq.write_table(create_arrow_table(table, records), landing / ".arriving")
    (landing / ".arriving").rename(landing / f"{len(list(landing.iterdir()))}.parquet")


def test_county_ranking(run_roughly, data_dir):
    tables = run_roughly(STAGED_REGISTRATIONS, county_ranker)
    assert_same_table(
        tables.read(COUNTY_RANKING).toArrow(), run_sql("stream_top_counties", data_dir)
    )


def test_daily_changes(run_roughly, data_dir):
    tables = run_roughly(REGISTRATION_CHANGES, daily_counter)
    assert_same_table(
        tables.read(DAILY_CHANGES).toArrow(), run_sql("stream_daily_changes", data_dir)
    )


def test_current_vehicles(run_roughly, data_dir):
    vehicles_df = CURRENT_VEHICLES.read(
        run_roughly(REGISTRATION_CHANGES, vehicle_tracker)
    )
    assert_same_table(
        vehicles_df.toArrow(), run_sql("stream_current_vehicles", data_dir)
    )


def test_fact_lookup(spark, run_roughly, data_dir):
    dimensions = read_stored_dimensions(spark, data_dir)
    tables = run_roughly(
        REGISTRATION_CHANGES,
        lambda stream_df: build_fact_resolution_job(stream_df, dimensions),
    )
    assert_same_table(
        union_resolved_and_parked(tables).toArrow(),
        run_sql("stream_fact_lookup", data_dir),
    )


def test_parked_facts_are_resolved_by_late_arriving_dimensions(spark, store, landing):
    def build_dimensions(*makes):
        return Star.from_staging(
            staged(spark, *({"make": make} for make in makes))
        ).dimensions

    changes = [
        make_change(n, "2023-01-01", make=make)
        for n, make in enumerate(["ARC", "Bolt", "COIL"])
    ]
    write_landing_file(landing, REGISTRATION_CHANGES, changes)
    build_fact_resolution_job(
        stream_parquet(spark, landing, REGISTRATION_CHANGES), build_dimensions("ARC")
    ).catch_up(store)

    snapshot_before = store.current()
    updated_dimensions = build_dimensions("ARC", "BOLT")
    with stopped_at_update(1):
        reprocess_parked_facts(store, updated_dimensions)
    assert [reprocess_parked_facts(store, updated_dimensions) for _ in range(2)] == [
        1,
        0,
    ]
    report = rows(
        build_reprocessing_report(snapshot_before, store.current()),
        "change_id",
        "waited_for",
        "still_missing",
        "released",
    )
    assert report == [(1, "vehicle", "", True), (2, "vehicle", "vehicle", False)]
    fact_rows = rows(
        union_resolved_and_parked(store.current()), "change_id", "vehicle_key", "parked"
    )
    assert fact_rows == [(0, 1, False), (1, 2, False), (2, None, True)]


def test_files_are_loaded_exactly_once_with_consecutive_clean_ids(
    spark, store, landing
):
    job = build_file_load_job(spark, landing, files_per_batch=2)
    write_lines(
        landing / "a.csv",
        "header",
        make_csv_line(),
        make_csv_line(model_year=1990),
        "",
        "damaged",
        make_csv_line(),
    )
    write_lines(landing / "b.csv", "header")
    job.catch_up(store)
    write_lines(landing / "c.csv", "header", make_csv_line())
    with stopped_at_update(1):
        job.catch_up(store)
    job.catch_up(store)

    assert rows(store.read(FILE_LOAD_STATS)) == [
        ("a.csv", 4, 3, 1, 2),
        ("b.csv", 0, 0, 0, 0),
        ("c.csv", 1, 1, 0, 1),
    ]
    assert store.read(STAGING).count() == 4
    assert values(store.read(CLEAN), "clean_id") == [1, 2, 3]
    assert rows(store.read(QUARANTINE), "file_name", "line_no") == [("a.csv", 5)]


@pytest.mark.parametrize(
    "arrivals",
    [
        {"part-0": slice(0, 3), "part-1": slice(3, 6)},
        {"first_line=4/p": slice(3, 6), "first_line=1/p": slice(0, 3)},
    ],
)
def test_load_stats_combine_file_chunks_across_restarts(
    spark, store, landing, arrivals
):
    lines = [
        "header",
        *[make_csv_line()] * 3,
        "damaged by the test",
        make_csv_line(model_year=1990),
    ]
    for chunk_path, line_slice in arrivals.items():
        write_lines(landing / "file_name=a.csv" / chunk_path, *lines[line_slice])
        build_file_load_job(spark, landing).catch_up(TableStore(spark, store.root))
    assert rows(store.read(FILE_LOAD_STATS)) == [("a.csv", 5, 4, 1, 3)]
    assert store.read(STAGING).count() == 4
    assert rows(store.read(QUARANTINE), "file_name", "line_no") == [("a.csv", 5)]


def test_files_per_batch_limit_applies_to_chunks(spark, store, landing):
    for line_no in range(1, 4):
        write_lines(
            landing / "file_name=a.csv" / f"first_line={line_no}" / "part",
            make_csv_line(),
        )
    build_file_load_job(spark, landing, files_per_batch=2).catch_up(store)
    assert store.current().note("stream:load_files") == 1
    assert rows(store.read(FILE_LOAD_STATS)) == [("a.csv", 2, 2, 0, 2)]


def test_deduplication_reads_only_batch_dates_from_ledger(spark, store):
    jan_change, feb_change, mar_change = (
        make_change(month, f"2023-0{month}-01") for month in (1, 2, 3)
    )
    with store.update() as draft:
        deduplicate_with_ledger(feed(spark, jan_change, feb_change), draft, "ledger")
        with executed_plans(spark) as plans:
            assert values(
                deduplicate_with_ledger(
                    feed(spark, jan_change, mar_change), draft, "ledger"
                ),
                "change_id",
            ) == [3]
    (filter_dates,) = re.findall(r"In\(change_date, \[(.*?)\]", "".join(plans))[:1]
    assert sorted(filter_dates.split(",")) == ["2023-01-01", "2023-03-01"]


def test_batch_committed_before_checkpoint_is_not_reapplied(spark, store, landing):
    write_landing_file(landing, STAGED_REGISTRATIONS, [make_registration()])
    job = county_ranker(stream_parquet(spark, landing, STAGED_REGISTRATIONS))
    with stopped_at_update(1, published=True):
        job.catch_up(store)
    replace(
        job, apply_batch=lambda draft, batch_df: pytest.fail("applied twice")
    ).catch_up(store)
    write_landing_file(landing, STAGED_REGISTRATIONS, [make_registration()])
    job.catch_up(store)
    assert values(store.read(COUNTY_RANKING), "registrations") == [2]


def test_rejects_store_with_missing_checkpoint(spark, store, landing, tmp_path):
    write_landing_file(landing, STAGED_REGISTRATIONS, [make_registration()])
    job = county_ranker(stream_parquet(spark, landing, STAGED_REGISTRATIONS))
    job.catch_up(store)
    root_without_checkpoint = shutil.copytree(
        store.root, tmp_path / "copy", ignore=shutil.ignore_patterns("_streams")
    )
    with pytest.raises(FileNotFoundError, match="_streams"):
        job.catch_up(TableStore(spark, root_without_checkpoint))


def test_running_job_updates_daily_counts_for_late_data(spark, store, landing):
    on_time_change = make_change(5, "2023-01-01T10:00")
    query = daily_counter(stream_parquet(spark, landing, REGISTRATION_CHANGES)).follow(
        store, "0 seconds"
    )
    try:
        totals = []
        for batch in (
            [on_time_change],
            [on_time_change, make_change(2, "2023-01-01", published="2030-01-01")],
        ):
            write_landing_file(landing, REGISTRATION_CHANGES, batch)
            query.processAllAvailable()
            totals += rows(store.read(DAILY_CHANGES), "changes", "late_count")
    finally:
        query.stop()
    assert totals == [(1, 0), (2, 1)]
