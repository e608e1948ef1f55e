"""Consistency checks within and across fact rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    row_number,
    when,
    zeroifnull,
)

from voltmart.domain import ELIGIBLE, MIN_ELIGIBLE_MILES, NOT_ELIGIBLE, NOT_RESEARCHED
from voltmart.functions.expressions import evaluate_once, alias_columns
from voltmart.functions.text import fold, is_filled
from voltmart.matching.vehicles import find_duplicate_vehicle_ids
from voltmart.operators.tally import aggregate_registrations
from voltmart.schema import VEHICLE_ID


def find_duplicate_ids(facts: DataFrame) -> DataFrame:
    """Return duplicate vehicle ids with their counts of fact rows, distinct models and distinct locations."""
    duplicates = find_duplicate_vehicle_ids(facts).join_to(facts, "left_semi")
    return duplicates.groupBy(VEHICLE_ID).agg(
        count("*").alias("fact_rows"),
        count_distinct(fold("make"), fold("model"), "model_year").alias(
            "distinct_models"
        ),
        count_distinct(
            fold("city"), fold("county"), fold("state"), "postal_code"
        ).alias("distinct_locations"),
    )


def find_conflicting_vins(facts: DataFrame) -> DataFrame:
    """Find VIN prefixes registered under multiple make, model and year combinations; each should encode only one."""
    model_cols = ["make", "model", "model_year"]
    counts = aggregate_registrations(
        facts.where(is_filled("vin")), ["vin", *model_cols]
    )
    # Pre-aggregation limits each window partition to one row per model and year, even for a hot prefix.
    vin_window = Window.partitionBy("vin")
    ranked = counts.withColumns(
        {
            "vin_rows": F.sum("registrations").over(vin_window),
            "is_majority": row_number().over(
                vin_window.orderBy(desc("registrations"), *model_cols)
            )
            == 1,
        }
    )
    return ranked.where("registrations < vin_rows")


def find_eligibility_mismatches(
    facts: DataFrame, min_miles: int = MIN_ELIGIBLE_MILES
) -> DataFrame:
    """Count registrations per model whose stated eligibility is inconsistent with their electric range."""
    miles = zeroifnull("electric_range")
    expected = (
        when(miles == 0, NOT_RESEARCHED.key)
        .when(miles < min_miles, NOT_ELIGIBLE.key)
        .otherwise(ELIGIBLE.key)
    )
    keyed = facts.select(
        "*",
        *alias_columns(stated_key=evaluate_once(col("cafv_key")), expected_key=expected)
    )
    return aggregate_registrations(
        keyed.where("stated_key <> expected_key"),
        ["make", "model", "stated_key", "expected_key"],
    )
