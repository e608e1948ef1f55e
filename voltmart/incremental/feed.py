"""Deduplication and batching of the change feed."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lit,
    max_by,
    struct,
    timestamp_micros,
    xxhash64,
)

from voltmart.domain import CANCEL
from voltmart.functions.dates import period_number
from voltmart.schema import VEHICLE_ID


def version() -> Column:
    """Return the ordering key for a vehicle's changes, which is independent of publish and delivery time."""
    return struct("changed_at", "change_id")


def is_cancel() -> Column:
    return col("change_kind") == CANCEL


def latest_changes(
    changes: DataFrame, *per: str, tie_break: Column | None = None
) -> DataFrame:
    """Return the latest change per vehicle and any extra `per` columns, ignoring rows with a null vehicle ID.

    Uses an aggregation rather than a window function so that skewed keys are partially aggregated before the shuffle.
    """
    keys = [VEHICLE_ID, *per]
    payload = struct(*(name for name in changes.columns if name not in keys))
    ordering_key = (
        version() if tie_break is None else version().withField("tie_break", tie_break)
    )
    latest = (
        changes.where(isnotnull(VEHICLE_ID))
        .groupBy(*keys)
        .agg(max_by(payload, ordering_key).alias("latest"))
    )
    return latest.select(*keys, "latest.*")


@dataclass(frozen=True)
class Batch:
    """The changes published in one time window. The fingerprint changes if a record is added to the window."""

    window: str
    start: int
    size: int
    fingerprint: str
    changes: DataFrame


def window_start(window: timedelta) -> Column:
    """Return the start of the time window containing `published_at`, in epoch microseconds."""
    window_micros = window // timedelta(microseconds=1)
    return period_number("published_at", window_micros) * window_micros


def get_pending_batches(
    feed: DataFrame, window: timedelta, applied_fingerprints: Mapping[str, str]
) -> list[Batch]:
    """Return the non-empty batches whose fingerprint does not match `applied_fingerprints`, oldest first.

    Each batch is a range filter on the feed, which allows Parquet file skipping.
    """
    window_micros = window // timedelta(microseconds=1)

    def build_batch(start: int, row_count: int, checksum: int) -> Batch:
        start_ts, end_ts = (
            timestamp_micros(lit(micros))
            for micros in (start, start + window_micros - 1)
        )
        changes = feed.where(col("published_at").between(start_ts, end_ts))
        return Batch(
            f"{start}+{window_micros}",
            start,
            row_count,
            f"{row_count}:{checksum}",
            changes,
        )

    id_hash = xxhash64("change_id").cast("decimal(38, 0)")
    window_stats = feed.groupBy(window_start(window)).agg(count("*"), F.sum(id_hash))
    batches = (build_batch(*row) for row in sorted(window_stats.collect()))
    return [
        batch
        for batch in batches
        if applied_fingerprints.get(batch.window) != batch.fingerprint
    ]
