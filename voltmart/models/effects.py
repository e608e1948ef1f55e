"""Ridge regression estimates of each attribute's effect on range, controlling for the others."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltmart.operators.ridge import MAX_ENTRIES_IN_MEMORY, ridge_effects
from voltmart.operators.tally import aggregate_registrations


def range_effects(
    facts: DataFrame,
    penalty: float = 0.001,
    max_entries_in_memory: int = MAX_ENTRIES_IN_MEMORY,
) -> DataFrame:
    """Estimate the effect of each make, type, year, state and provider, in miles relative to the mean known range.

    The L2 penalty shrinks the effects of rare values toward 0 and makes the solution unique.
    """
    attributes = ["make", "ev_type", "model_year", "state", "utility"]
    known_range_df = facts.where("electric_range > 0").selectExpr(
        "*", "ev_type_code AS ev_type", "utility_name AS utility"
    )
    group_stats = aggregate_registrations(
        known_range_df, attributes, total=F.sum("electric_range")
    ).withColumnRenamed("registrations", "weight")
    return ridge_effects(
        group_stats, attributes, penalty, max_entries_in_memory=max_entries_in_memory
    ).selectExpr(
        "attribute",
        "value AS attribute_value",
        "weight AS known_rows",
        "effect AS effect_miles",
    )
