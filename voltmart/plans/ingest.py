"""CSV ingestion jobs."""

import logging
from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, isnull

from voltmart.ingest.data_lines import LINE_COLUMNS
from voltmart.ingest.loading import append_lines
from voltmart.ingest.preprocess import preprocess
from voltmart.ingest.raw_files import read_by_header
from voltmart.ingest.staging import ValidatedRecords
from voltmart.quality.audits import observe_commas, warn_about_commas
from voltmart.schema import QUARANTINE, STAGING, STAGING_COLUMNS
from voltmart.sources.csv_files import read_extract, write_extract
from voltmart.sources.files import Location
from voltmart.sources.lines import scan_text, with_line_tags
from voltmart.sources.scratch import temporary_copy
from voltmart.sources.store import Transaction, TableStore
from voltmart.sources.versions import next_version

log = logging.getLogger(__name__)

RAW_ROWS = "raw_rows"
RAW_QUARANTINE = "raw_quarantine"
REJECTED_FILES = "refused_files"


@dataclass(frozen=True)
class Preprocessed:
    """Preprocessed records, their output folder, (rows, columns) before and after, and comma counts per column."""

    records: DataFrame
    folder: str
    shape_before: tuple[int, int]
    shape_after: tuple[int, int]
    comma_rows: dict[str, int]


def preprocess_extract(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    multiline: bool = False,
    replace: bool = False,
) -> Preprocessed:
    """Convert a raw CSV extract to a new folder of 15-column CSV files, collecting metrics in the same pass.

    With `replace`, the folder may already exist. The files are then written to a new version inside it, which
    subsequent loads read instead of the previous content. The output folder must not contain the input extract.
    """
    output = Location(spark, output_path)
    if replace and output.holds(Location(spark, input_path)):
        raise ValueError(f"{output_path} holds the extract and can't be replaced")
    input_metrics = Observation()
    output_metrics = Observation()
    comma_metrics = Observation()
    row_count = count("*").alias("rows")
    extract = read_extract(spark, input_path, multiline)
    records = preprocess(extract.observe(input_metrics, row_count))
    with next_version(output) if replace else nullcontext(output) as target:
        write_extract(
            observe_commas(records.observe(output_metrics, row_count), comma_metrics),
            target.path,
        )
    result = Preprocessed(
        records=preprocess(extract),
        folder=target.path,
        shape_before=(input_metrics.get["rows"], len(extract.columns)),
        shape_after=(output_metrics.get["rows"], len(records.columns)),
        comma_rows=comma_metrics.get,
    )
    warn_about_commas(result.comma_rows)
    log.info(
        "Preprocessed %s rows of %s columns into %s rows of %s",
        *result.shape_before,
        *result.shape_after,
    )
    return result


def collect_raw_files(folder: str, store: TableStore) -> dict[str, int]:
    """Parse each raw extract in `folder` by its own header; store valid rows, malformed lines and rejected files."""
    with temporary_copy(
        with_line_tags(scan_text(store.spark, folder))
    ) as lines, store.update() as txn:
        records, rejected_files = read_by_header(lines)
        invalid_df = _replace_with_valid_records(
            txn, RAW_ROWS, records, isnull("reason"), ["file_name", *STAGING_COLUMNS]
        )
        txn.replace_all(
            {
                RAW_QUARANTINE: invalid_df.select(*LINE_COLUMNS, "reason"),
                REJECTED_FILES: rejected_files,
            }
        )
    counts = {
        table: txn.row_count(table)
        for table in (RAW_ROWS, RAW_QUARANTINE, REJECTED_FILES)
    }
    if counts[REJECTED_FILES]:
        log.warning(
            "Refused %s files for their layout; see table %s",
            counts[REJECTED_FILES],
            REJECTED_FILES,
        )
    log.info(
        "Read %s rows and quarantined %s lines",
        counts[RAW_ROWS],
        counts[RAW_QUARANTINE],
    )
    return counts


def load_staging(folder: str, store: TableStore) -> dict[str, int]:
    """Replace the staging and quarantine tables with the content of a folder of 15-field CSV files."""
    with store.update() as txn:
        txn.forget(STAGING)
        return _replace_quarantine(
            txn, append_lines(txn, scan_text(store.spark, folder)).quarantine
        )


def write_staging(txn: Transaction, validated: ValidatedRecords) -> dict[str, int]:
    """Replace the staging and quarantine tables in one pass over the records, and return their row counts."""
    invalid_df = _replace_with_valid_records(
        txn, STAGING, validated.for_storage(), isnull("fault"), STAGING_COLUMNS
    )
    return _replace_quarantine(txn, ValidatedRecords(invalid_df).quarantine)


def _replace_with_valid_records(
    txn: Transaction,
    table: str,
    records: DataFrame,
    is_valid: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Write the records once, replace `table` with the valid ones, and return the invalid ones."""
    written = txn.write_sifted(table, records, is_valid)
    txn.forget(table)
    txn.append_accepted(table, written, columns)
    return written.others


def _replace_quarantine(txn: Transaction, invalid_df: DataFrame) -> dict[str, int]:
    txn.replace(QUARANTINE, invalid_df)
    counts = {table: txn.row_count(table) for table in (STAGING, QUARANTINE)}
    log.info("Loaded %s rows and quarantined %s", counts[STAGING], counts[QUARANTINE])
    return counts
