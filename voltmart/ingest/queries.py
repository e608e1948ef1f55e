"""Entry points that run the ingest jobs on the archived extract and landing folders in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from voltmart.ingest.raw_files import check_layouts
from voltmart.ingest.staging import validate_lines
from voltmart.plans.ingest import (
    RAW_ROWS,
    collect_raw_files,
    load_staging,
    preprocess_extract,
)
from voltmart.schema import QUARANTINE, STAGING
from voltmart.sources.csv_files import restore_extract
from voltmart.sources.lines import restore_files
from voltmart.sources.scratch import scratch_folder, temporary_folder
from voltmart.sources.store import TableStore
from voltmart.sources.tables import (
    LOAD_FILE_LINES,
    RAW_FILE_LINES,
    RAW_REGISTRATIONS,
    read_table,
)


def preprocess_raw_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess the raw CSV extract and return the resulting 15 string columns."""
    extract_path = f"{scratch_folder(spark)}/extract"
    multiline = restore_extract(
        read_table(spark, data_dir, RAW_REGISTRATIONS), extract_path
    )
    return preprocess_extract(
        spark, extract_path, f"{scratch_folder(spark)}/preprocessed", multiline
    ).records


def read_raw_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw files with a valid header into a common schema."""
    store = TableStore.temporary(spark)
    with temporary_folder(spark) as temp_dir:
        restore_files(
            read_table(spark, data_dir, RAW_FILE_LINES), f"{temp_dir}/landing"
        )
        collect_raw_files(f"{temp_dir}/landing", store)
    return store.read(RAW_ROWS)


def check_raw_file_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each raw file can be loaded and how many of its lines are malformed."""
    return check_layouts(read_table(spark, data_dir, RAW_FILE_LINES))


def bulk_load_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the 15-field input files and return the typed staging table."""
    store = TableStore.temporary(spark)
    with temporary_folder(spark) as temp_dir:
        restore_files(
            read_table(spark, data_dir, LOAD_FILE_LINES), f"{temp_dir}/landing"
        )
        load_staging(f"{temp_dir}/landing", store)
    return store.read(STAGING)


def quarantine_load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input lines rejected by the staging load, with the reason and the failing column."""
    rejected = validate_lines(read_table(spark, data_dir, LOAD_FILE_LINES)).quarantine
    return TableStore.temporary(spark).replace(QUARANTINE, rejected)
