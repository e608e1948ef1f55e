"""Deduplication of staged rows by vehicle ID."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, isnotnull, isnull, lit

from voltmart.operators.lookup import LookupTable
from voltmart.schema import STAGING_COLUMNS, VEHICLE_ID


def select_most_complete_rows(staging_df: DataFrame) -> DataFrame:
    """Return the row with the fewest nulls for each vehicle, with its original row count in `source_rows`.

    Ties are broken by comparing columns in order, ascending with nulls last. Rows with a null ID can't be
    matched and are all kept.
    """
    duplicate_ids = find_duplicate_vehicle_ids(staging_df)
    if duplicate_ids.fits_broadcast:
        # Broadcast the few duplicate IDs so only their rows need to be shuffled and compared.
        candidates = duplicate_ids.join_to(staging_df, "left_semi")
        passthrough_df = duplicate_ids.join_to(staging_df, "left_anti")
    else:
        candidates = staging_df.where(isnotnull(VEHICLE_ID))
        passthrough_df = staging_df.where(isnull(VEHICLE_ID))

    null_count_sql = " + ".join(f"int({name} IS NULL)" for name in STAGING_COLUMNS)
    tiebreak_sql = ", ".join(f"{name} IS NULL, {name}" for name in STAGING_COLUMNS)
    best_rows = candidates.groupBy(VEHICLE_ID).agg(
        expr(f"min(struct({null_count_sql}, {tiebreak_sql})) AS row"),
        count("*").alias("source_rows"),
    )
    deduplicated_df = best_rows.select(
        *(f"row.{name}" for name in STAGING_COLUMNS), "source_rows"
    )
    return deduplicated_df.union(passthrough_df.select(*STAGING_COLUMNS, lit(1)))


def find_duplicate_vehicle_ids(df: DataFrame) -> LookupTable:
    """Return the vehicle IDs that occur more than once. Aggregating only IDs avoids shuffling text columns."""
    counts = df.where(isnotnull(VEHICLE_ID)).groupBy(VEHICLE_ID).count()
    return LookupTable.of(counts.where("count > 1").select(VEHICLE_ID), [VEHICLE_ID])
