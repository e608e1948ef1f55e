"""Cube and rollup reports. Facts are pre-aggregated so that grouping sets expand totals rather than fact rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, grouping_id, isnotnull, when

from voltmart.functions.measures import fleet_measures, fleet_totals, rollup_level
from voltmart.functions.registration import era_label
from voltmart.operators.tally import aggregate_registrations


def build_adoption_cube(fact_df: DataFrame) -> DataFrame:
    """Build a cube of registration counts and average range over make, state, era and eligibility.

    `rolled_up` is the grouping ID, a bitmask of the attributes aggregated over (make 8, state 4, era 2,
    eligibility 1). It distinguishes subtotals from rows whose eligibility is actually null.
    """
    attributes = ["make", "state", "ev_era", "cafv_key"]
    measures = ("registrations", "bev_count", "avg_electric_range")
    by_year = aggregate_registrations(
        fact_df, ["make", "state", "model_year", "cafv_key"], **fleet_totals()
    )
    with_era = by_year.withColumn("ev_era", era_label("model_year"))
    cube = with_era.cube(*attributes).agg(
        grouping_id().cast("int").alias("rolled_up"), *fleet_measures(*measures)
    )
    return cube.select("rolled_up", *attributes, *measures)


def build_geography_rollup(fact_df: DataFrame) -> DataFrame:
    """Roll up registrations by state, county and city, with a grand total and each area's share of its parent."""
    hierarchy = ["state", "county", "city"]
    measures = ("registrations", "bev_count", "phev_count", "avg_electric_range")
    by_city = aggregate_registrations(fact_df, hierarchy, **fleet_totals())
    by_area = by_city.rollup(*hierarchy).agg(
        rollup_level(hierarchy).alias("area_level"), *fleet_measures(*measures)
    )
    # Partition by the parent area, one level up the hierarchy. Its total equals the sum of its children.
    parent_window = Window.partitionBy(
        "area_level",
        when(isnotnull("county"), col("state")),
        when(isnotnull("city"), col("county")),
    )
    share = col("registrations") / F.sum("registrations").over(parent_window)
    return by_area.select(
        "area_level",
        *hierarchy,
        *measures,
        when(isnotnull("state"), share).alias("share_of_parent")
    )
