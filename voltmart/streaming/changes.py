"""Streaming aggregations of the change feed that handle late, out-of-order and duplicate messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, struct, unix_micros

from voltmart.domain import CANCEL, NEW, UPDATE
from voltmart.functions.dates import MICROS_PER_HOUR, utc_date
from voltmart.functions.expressions import alias_columns
from voltmart.functions.measures import sum_columns
from voltmart.incremental.feed import is_cancel
from voltmart.incremental.upserts import UpsertTable
from voltmart.schema import VEHICLE_ID
from voltmart.sources.store import Transaction
from voltmart.streaming.job import StreamJob
from voltmart.streaming.ledger import deduplicate_with_ledger

DAILY_CHANGES = "daily_changes"
LATE_AFTER_HOURS = 168

_LATEST_VALUE_COLUMNS = ("is_active", "make", "model", "county", "state", "postal_code")


def daily_counter(feed: DataFrame) -> StreamJob:
    """Build a job that counts changes by kind per UTC event date. Late messages update their event date's counts."""
    delay = unix_micros("published_at") - unix_micros("changed_at")
    messages = feed.select(
        "change_id",
        "changed_at",
        "change_kind",
        *alias_columns(
            change_date=utc_date("changed_at"),
            is_late=delay > LATE_AFTER_HOURS * MICROS_PER_HOUR,
        ),
    )
    counts_by_kind = {
        f"{kind}_count": count_if(col("change_kind") == kind)
        for kind in (NEW, UPDATE, CANCEL)
    }
    counts = {
        "changes": count("*"),
        **counts_by_kind,
        "late_count": count_if("is_late"),
    }

    def update_daily_counts(txn: Transaction, batch: DataFrame) -> None:
        daily_df = (
            deduplicate_with_ledger(batch, txn, "counted_changes")
            .groupBy("change_date")
            .agg(*alias_columns(**counts))
        )
        if DAILY_CHANGES in txn:
            daily_df = (
                daily_df.unionByName(txn.read(DAILY_CHANGES))
                .groupBy("change_date")
                .agg(*sum_columns(*counts))
            )
        txn.replace(DAILY_CHANGES, daily_df)

    return StreamJob("daily_changes", messages, update_daily_counts)


def vehicle_tracker(feed: DataFrame) -> StreamJob:
    """Build a job that upserts each vehicle's latest status and address, including cancelled vehicles.

    Read the table through `CURRENT_VEHICLES.read`, which merges in the latest batches.
    """
    vehicle_changes = feed.where(isnotnull(VEHICLE_ID)).withColumn(
        "is_active", ~is_cancel()
    )

    def upsert_vehicles(txn: Transaction, batch: DataFrame) -> None:
        vehicles = deduplicate_with_ledger(batch, txn, "tracked_changes").selectExpr(
            VEHICLE_ID,
            "change_id AS last_change_id",
            "changed_at AS first_changed_at",
            "changed_at AS last_changed_at",
            *_LATEST_VALUE_COLUMNS,
            "1 AS changes",
        )
        CURRENT_VEHICLES.upsert(txn, vehicles)

    stream = vehicle_changes.select(
        "change_id", VEHICLE_ID, "changed_at", *_LATEST_VALUE_COLUMNS
    )
    return StreamJob("current_vehicles", stream, upsert_vehicles)


def _merge_vehicle_rows(rows: DataFrame) -> DataFrame:
    vehicles = rows.groupBy(VEHICLE_ID).agg(
        F.max(
            struct("last_changed_at", "last_change_id", *_LATEST_VALUE_COLUMNS)
        ).alias("latest"),
        F.min("first_changed_at").alias("first_changed_at"),
        *sum_columns("changes"),
    )
    return vehicles.select("*", "latest.*").select(*rows.columns)


CURRENT_VEHICLES = UpsertTable("current_vehicles", _merge_vehicle_rows)
