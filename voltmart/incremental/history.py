"""Reconstruct registration history from the change feed."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    count,
    count_distinct,
    explode,
    expr,
    isnotnull,
    lead,
    lit,
    struct,
    when,
)

from voltmart.functions.dates import utc_month
from voltmart.functions.expressions import alias_columns
from voltmart.functions.measures import sum_columns
from voltmart.functions.registration import is_battery
from voltmart.functions.text import fold
from voltmart.incremental.feed import is_cancel, latest_changes
from voltmart.operators.lookup import lookup
from voltmart.operators.materialize import materialize
from voltmart.operators.periods import MAX_EVENTS_PER_SLICE, validity_periods
from voltmart.schema import VEHICLE_ID


def build_address_history(
    changes: DataFrame, max_events_per_slice: int = MAX_EVENTS_PER_SLICE
) -> DataFrame:
    """Build an SCD Type 2 history of each vehicle's addresses and their validity periods.

    A change that repeats the current address does not start a new period, and a cancellation leaves a gap.
    Ties on the change timestamp are broken by the highest change ID.
    """
    address = struct(
        *alias_columns(city=fold("city"), county=fold("county"), state=fold("state")),
        "postal_code",
    )
    address_changes = changes.select(
        VEHICLE_ID,
        "changed_at",
        "change_id",
        when(~is_cancel(), address).alias("address"),
    )
    events = latest_changes(address_changes, "changed_at").drop("change_id")
    periods = validity_periods(
        events, VEHICLE_ID, "changed_at", "address", max_events_per_slice
    )
    return periods.select(
        VEHICLE_ID, "period_no", "address.*", "valid_from", "valid_to"
    )


def count_moves_between_counties(periods: DataFrame) -> DataFrame:
    """Count moves and distinct vehicles by origin and destination county, using adjacent address periods.

    Excludes re-registrations after a cancellation and changes from or to a blank county or state.
    """
    county_periods = materialize(
        periods.where("state <> '' AND county <> ''").drop("city", "postal_code")
    )
    departures = county_periods.selectExpr(
        VEHICLE_ID,
        "valid_to AS moved_at",
        "state AS from_state",
        "county AS from_county",
    )
    arrivals = county_periods.selectExpr(
        VEHICLE_ID, "valid_from AS moved_at", "state AS to_state", "county AS to_county"
    )
    moves = departures.join(arrivals, [VEHICLE_ID, "moved_at"])
    return (
        moves.where("from_state <> to_state OR from_county <> to_county")
        .groupBy("from_state", "from_county", "to_state", "to_county")
        .agg(*alias_columns(moves=count("*"), vehicles=count_distinct(VEHICLE_ID)))
    )


def compute_month_end_fleet(staging: DataFrame, changes: DataFrame) -> DataFrame:
    """Count active registrations per state at the end of every month that the feed spans.

    Avoids building a snapshot of the register for each month. Every row increments the count once and decrements
    it at most once, and a state's fleet size is the running sum of those deltas.
    """
    month_range = changes.agg(
        utc_month(F.min("changed_at")), utc_month(F.max("changed_at"))
    ).first()
    first_month, last_month = (lit(month).cast("date") for month in month_range)
    changes_with_month = changes.where(isnotnull(VEHICLE_ID)).withColumn(
        "since", utc_month("changed_at")
    )

    first_change_months = changes_with_month.groupBy(VEHICLE_ID).agg(
        F.min("since").alias("until")
    )
    staged = lookup(
        staging.select(VEHICLE_ID, *_fleet_attributes()),
        first_change_months,
        [VEHICLE_ID],
        "left",
    )
    latest_per_month = latest_changes(
        changes_with_month.select(
            VEHICLE_ID,
            "since",
            "changed_at",
            "change_id",
            is_cancel().alias("cancels"),
            *_fleet_attributes(),
        ),
        "since",
    )
    # Each window partition has at most one row per month, no matter how often the vehicle changes.
    change_periods = latest_per_month.withColumn(
        "until", lead("since").over(Window.partitionBy(VEHICLE_ID).orderBy("since"))
    )
    active_periods = staged.withColumn("since", first_month).unionByName(
        change_periods.where("NOT cancels"), allowMissingColumns=True
    )

    period_counts = materialize(
        active_periods.groupBy("state", "is_battery", "since", "until").count()
    )
    monthly_deltas = (
        period_counts.selectExpr(
            "state",
            "is_battery",
            "stack(2, since, count, until, -count) AS (month, registrations)",
        )
        .where("month IS NOT NULL")
        .groupBy(fold("state").alias("state"), "month")
        .agg(
            *sum_columns("registrations"),
            expr("sum(if(is_battery, registrations, 0)) AS bev_count"),
        )
    )
    state_window = Window.partitionBy("state").orderBy("month")
    running_totals = monthly_deltas.select(
        "state",
        "month",
        coalesce(add_months(lead("month").over(state_window), -1), last_month).alias(
            "held_through"
        ),
        *(
            F.sum(name).over(state_window).alias(name)
            for name in ("registrations", "bev_count")
        ),
    )
    months = explode(expr("sequence(month, held_through, INTERVAL 1 MONTH)")).alias(
        "month_start"
    )
    return running_totals.where("registrations > 0").select(
        months, "state", "registrations", "bev_count"
    )


def _fleet_attributes() -> list[Column | str]:
    return ["state", is_battery("electric_vehicle_type").alias("is_battery")]
