"""Entry points that run the data quality checks on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from voltmart.concurrency import map_concurrently
from voltmart.functions.registration import ev_type_code, ev_type_key
from voltmart.functions.text import fold
from voltmart.ingest.preprocess import preprocess
from voltmart.operators.materialize import materialize
from voltmart.plans.vet import check_extract_drift
from voltmart.quality import audits, consistency, keys, repairs
from voltmart.quality.reconcile import reconcile
from voltmart.reports.analyses import ANALYSES
from voltmart.schema import PRIMARY_KEYS, TEXT_COLUMNS, VEHICLE_ID
from voltmart.sources.csv_files import restore_extract
from voltmart.sources.scratch import scratch_folder, temporary_folder
from voltmart.sources.store import TableStore
from voltmart.sources.tables import (
    RAW_REGISTRATIONS,
    STORED_FACTS,
    STORED_STAR,
    read_staged,
    read_stored_dimensions,
    read_table,
)
from voltmart.warehouse.cleaning import clean_rows, get_dropped_rows, read_fact_rows
from voltmart.warehouse.star import Star

DROPPED_ROWS = "dropped_rows"


def audit_commas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each text column that still contain a comma after preprocessing."""
    return audits.count_commas(
        preprocess(read_table(spark, data_dir, RAW_REGISTRATIONS))
    )


def audit_types_and_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the preprocessed values in each column that violate its declared type or width."""
    return audits.count_schema_violations(
        preprocess(read_table(spark, data_dir, RAW_REGISTRATIONS))
    )


def profile_staging_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each staging column: null, blank, zero and distinct counts, plus min and max."""
    return audits.profile_columns(read_staged(spark, data_dir))


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate primary keys in the stored star schema."""
    return keys.primary_key_violations(
        {
            name: (read_table(spark, data_dir, name), PRIMARY_KEYS[table])
            for table, name in STORED_STAR.items()
        }
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored facts that reference a missing dimension member, with one row per orphaned foreign key."""
    dimensions_by_key = {
        PRIMARY_KEYS[table]: df
        for table, df in read_stored_dimensions(spark, data_dir).items()
    }
    return keys.orphans(
        read_table(spark, data_dir, STORED_FACTS), dimensions_by_key | keys.RULE_KEYS
    )


def check_duplicate_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dimension members stored under multiple surrogate keys, with the fact count for each redundant key."""
    return repairs.find_duplicate_members(
        read_table(spark, data_dir, STORED_FACTS),
        read_stored_dimensions(spark, data_dir),
    )


def explain_dropped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every staged row excluded from the fact table, with all the reasons it was dropped."""
    return TableStore.temporary(spark).replace(
        DROPPED_ROWS, get_dropped_rows(read_staged(spark, data_dir))
    )


def check_new_extract_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-dimension drift between the facts from the raw CSV extract and those from staging."""
    with temporary_folder(spark) as temp_dir:
        extract_path = f"{temp_dir}/extract"
        multiline = restore_extract(
            read_table(spark, data_dir, RAW_REGISTRATIONS), extract_path
        )
        return check_extract_drift(
            extract_path,
            read_staged(spark, data_dir),
            scratch_folder(spark),
            multiline=multiline,
        )


def reconcile_report_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each standard analysis's reported and excluded facts add up to the total fact count."""
    star = Star.from_staging(read_staged(spark, data_dir)).with_totals(
        analysis.dimensions for analysis in ANALYSES
    )
    return reconcile(
        star,
        map_concurrently(
            spark, lambda analysis: materialize(analysis.run(star)), ANALYSES
        ),
    )


def repeated_vehicle_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate vehicle IDs in the fact table."""
    return consistency.find_duplicate_ids(read_fact_rows(spark, data_dir))


def vin_prefix_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find VIN prefixes registered under multiple makes, models or years."""
    return consistency.find_conflicting_vins(read_fact_rows(spark, data_dir))


def eligibility_range_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per model, the registrations whose CAFV eligibility contradicts their electric range."""
    return consistency.find_eligibility_mismatches(read_fact_rows(spark, data_dir))


def implausible_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find registrations whose electric range is negative or an outlier within their closest peer group."""
    return repairs.find_range_outliers(read_fact_rows(spark, data_dir))


def suggest_postal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped for a missing postal code in each city and suggest the most likely code."""
    return repairs.infer_postal_codes(clean_rows(read_staged(spark, data_dir)))
