"""Load and clean CSV files as they arrive in the landing folder."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, zeroifnull

from voltmart.functions.expressions import alias_columns
from voltmart.functions.measures import sum_columns
from voltmart.ingest.loading import LoadedLines, append_lines
from voltmart.operators.numbering import RowIds
from voltmart.schema import CLEAN, PRIMARY_KEYS, QUARANTINE, STAGING
from voltmart.sources.lines import stream_text
from voltmart.sources.store import Transaction
from voltmart.streaming.job import StreamJob
from voltmart.warehouse.cleaning import clean_rows, is_clean
from voltmart.warehouse.eras import get_warehouse_eras

FILE_LOAD_STATS = "file_accounts"
# Line counts per file and batch, so that a later chunk resumes numbering where the previous one ended.
_LINES_READ = "file_lines_read"


def build_file_load_job(
    spark: SparkSession, landing_dir: str, files_per_batch: int = 1000
) -> StreamJob:
    """Build a job that appends each new 15-field file or chunk to the staging, clean and quarantine tables.

    Each file has one row of load statistics, even if its chunks span several batches.
    """
    tables = (STAGING, CLEAN, QUARANTINE, FILE_LOAD_STATS, _LINES_READ)
    return StreamJob(
        "load_files",
        stream_text(spark, landing_dir, files_per_batch),
        _load_batch,
        appends_to=tables,
    )


def _load_batch(draft: Transaction, text: DataFrame) -> None:
    line_offsets = None
    if _LINES_READ in draft:
        line_offsets = (
            draft.read(_LINES_READ)
            .groupBy("file_name")
            .agg(F.sum("lines").alias("earlier_lines"))
        )
    loaded = append_lines(draft, text, line_offsets)
    lines_read = loaded.index.splits.groupBy("file_name").agg(*sum_columns("lines"))

    load_stats = _compute_file_load_stats(draft, loaded)
    if (
        FILE_LOAD_STATS in draft
        and not draft.read(FILE_LOAD_STATS).join(lines_read, "file_name").isEmpty()
    ):
        combined_stats = load_stats.unionByName(draft.read(FILE_LOAD_STATS))
        load_stats = combined_stats.groupBy("file_name").agg(
            *sum_columns(*load_stats.columns[1:])
        )
        draft.forget(FILE_LOAD_STATS)
    draft.append_all(
        {
            QUARANTINE: loaded.quarantine,
            FILE_LOAD_STATS: load_stats,
            _LINES_READ: lines_read,
        }
    )

    clean_ids = RowIds(
        PRIMARY_KEYS[CLEAN], first=1 + (draft.row_count(CLEAN) if CLEAN in draft else 0)
    )
    clean_ids.write(
        clean_rows(loaded.staged, eras=get_warehouse_eras(draft)),
        partial(draft.append, CLEAN),
    )


def _compute_file_load_stats(draft: Transaction, loaded: LoadedLines) -> DataFrame:
    """Count the data, staged, quarantined and clean lines per file in this batch, including header-only files."""
    split_stats = loaded.staged.groupBy("path", "split_start").agg(
        *alias_columns(
            tag=F.min("tag"),
            staged=count("*"),
            clean=count_if(is_clean(get_warehouse_eras(draft))),
        )
    )
    combined = (
        loaded.index.splits.select("file_name")
        .unionByName(
            loaded.index.number(split_stats).select("file_name", "staged", "clean"),
            allowMissingColumns=True,
        )
        .unionByName(
            loaded.quarantine.select("file_name", "reason"), allowMissingColumns=True
        )
    )
    staged_count = zeroifnull(F.sum("staged"))
    quarantined_count = count("reason")
    counts = alias_columns(
        data_lines=staged_count + quarantined_count,
        staged_rows=staged_count,
        quarantined_lines=quarantined_count,
        clean_rows=zeroifnull(F.sum("clean")),
    )
    return combined.groupBy("file_name").agg(*counts)
