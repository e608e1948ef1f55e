"""Queries that run the streaming jobs until all available input in a data directory is processed."""

from pyspark.sql import DataFrame, SparkSession

from voltmart.incremental.members import add_members
from voltmart.sources.lines import restore_files
from voltmart.sources.scratch import temporary_folder
from voltmart.sources.store import Snapshot, TableStore
from voltmart.sources.tables import (
    LOAD_FILE_LINES,
    REGISTRATION_CHANGES,
    STAGED_REGISTRATIONS,
    read_staged,
    read_stored_dimensions,
    read_table,
    stream_table,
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
from voltmart.streaming.job import StreamJob
from voltmart.streaming.ranking import COUNTY_RANKING, county_ranker
from voltmart.warehouse.cleaning import clean_rows, with_lookup_values


def stream_load_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged, quarantined and clean line counts for each file in the landing directory."""
    with temporary_folder(spark) as temp_dir:
        restore_files(
            read_table(spark, data_dir, LOAD_FILE_LINES), f"{temp_dir}/landing"
        )
        return _run_to_completion(
            spark, build_file_load_job(spark, f"{temp_dir}/landing")
        ).read(FILE_LOAD_STATS)


def stream_fact_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streamed registration with its dimension keys, or as parked if a dimension member is missing."""
    job = build_fact_resolution_job(
        stream_table(spark, data_dir, REGISTRATION_CHANGES),
        read_stored_dimensions(spark, data_dir),
    )
    return union_resolved_and_parked(_run_to_completion(spark, job))


def release_parked_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the staged dimension members, reprocess parked registrations and report each as released or still parked."""
    store = TableStore.temporary(spark)
    dimensions = read_stored_dimensions(spark, data_dir)
    build_fact_resolution_job(
        stream_table(spark, data_dir, REGISTRATION_CHANGES), dimensions
    ).catch_up(store)
    with store.update() as txn:
        txn.replace_all(dimensions)
        add_members(txn, with_lookup_values(clean_rows(read_staged(spark, data_dir))))
    snapshot_before = store.current()
    reprocess_parked_facts(
        store, {table: snapshot_before.read(table) for table in dimensions}
    )
    return build_reprocessing_report(snapshot_before, store.current())


def stream_top_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all registrations and return the final ranking of the top 15 counties."""
    job = county_ranker(stream_table(spark, data_dir, STAGED_REGISTRATIONS))
    return _run_to_completion(spark, job).read(COUNTY_RANKING)


def stream_daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, updated, cancelled and late registrations per effective date."""
    job = daily_counter(stream_table(spark, data_dir, REGISTRATION_CHANGES))
    return _run_to_completion(spark, job).read(DAILY_CHANGES)


def stream_current_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current status and address of each vehicle."""
    job = vehicle_tracker(stream_table(spark, data_dir, REGISTRATION_CHANGES))
    return CURRENT_VEHICLES.read(_run_to_completion(spark, job))


def _run_to_completion(spark: SparkSession, job: StreamJob) -> Snapshot:
    store = TableStore.temporary(spark)
    job.catch_up(store)
    return store.current()
