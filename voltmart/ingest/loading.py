"""Load 15-field CSV files into staging with a single scan and a single write."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit

from voltmart.ingest.data_lines import is_data_line, with_fields
from voltmart.ingest.staging import ValidatedRecords, validate_fields
from voltmart.operators.lookup import lookup
from voltmart.schema import STAGING, STAGING_COLUMNS
from voltmart.sources.lines import HEADER_LINE, LineIndex, with_line_tags
from voltmart.sources.store import Transaction


class LoadedLines(NamedTuple):
    """Staged rows with their line tags, quarantined lines, and the index mapping tags to file and line number."""

    staged: DataFrame
    quarantine: DataFrame
    index: LineIndex


def append_lines(
    txn: Transaction, lines: DataFrame, line_offsets: DataFrame | None = None
) -> LoadedLines:
    """Append the valid records from `scan_text` output to the staging table, without shuffling or joining them.

    Lines are validated during the scan and written immediately, with valid and invalid rows stored separately.
    Only invalid rows get line numbers, which distinguish headers from lines to quarantine. If a header passes
    validation, the valid rows are rewritten without it.
    """
    records = validate_fields(with_fields(with_line_tags(lines))).for_storage()
    written = txn.write_sifted(STAGING, records, isnull("fault"))
    index = LineIndex.of(written.accepted.unionByName(written.others), line_offsets)
    invalid_rows = index.number(written.others)

    accepted_headers = index.header_tags().join(
        invalid_rows.where(col("line_no") == HEADER_LINE), "tag", "left_anti"
    )
    if not accepted_headers.isEmpty():
        data_rows = lookup(
            written.accepted, accepted_headers.select("tag"), ["tag"], "left_anti"
        )
        written = txn.write_sifted(STAGING, data_rows, lit(True))
    txn.append_accepted(STAGING, written, STAGING_COLUMNS)
    return LoadedLines(
        written.accepted,
        ValidatedRecords(invalid_rows.where(is_data_line())).quarantine,
        index,
    )
