"""Fast summaries of a very large fact table: approximate distinct counts, frequent items and an audit sample."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    zeroifnull,
)

from voltmart.functions.expressions import alias_columns
from voltmart.functions.measures import rollup_level, sum_columns
from voltmart.functions.text import empty_to_null, fold
from voltmart.operators.materialize import materialize_with_aggregates
from voltmart.operators.sampling import systematic_sample
from voltmart.operators.tally import aggregate_registrations
from voltmart.schema import VEHICLE_ID


def estimate_distinct_vehicles(facts: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate distinct vehicle IDs and VIN prefixes per county, per state and overall.

    HyperLogLog sketches (0.8% standard error by default) are built per county and merged for the higher
    rollup levels. Only the sketches are shuffled, not the IDs.
    """
    rollup_keys = ["state", "county"]
    sketch_inputs = {
        "approx_vehicles": col(VEHICLE_ID),
        "approx_vins": empty_to_null(fold("vin")),
    }
    sketches = {
        name: hll_sketch_agg(value, sketch_bits)
        for name, value in sketch_inputs.items()
    }
    by_raw_keys = facts.groupBy(*rollup_keys).agg(
        *alias_columns(registrations=count("*"), **sketches)
    )
    estimates = {
        name: hll_sketch_estimate(hll_union_agg(name)) for name in sketch_inputs
    }
    areas = (
        by_raw_keys.withColumns({name: fold(name) for name in rollup_keys})
        .rollup(*rollup_keys)
        .agg(
            *sum_columns("registrations"),
            *alias_columns(area_level=rollup_level(rollup_keys), **estimates)
        )
    )
    return areas.select("area_level", *rollup_keys, "registrations", *sketch_inputs)


def find_frequent_city_models(
    facts: DataFrame, min_share: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Find the city and model combinations that account for at least `min_share` of all registrations.

    The counts are exact. Cities and models have bounded cardinality, so map-side aggregation
    costs no more than a sketch would.
    """
    item_keys = ["state", "city", "make", "model"]
    counts, totals = materialize_with_aggregates(
        aggregate_registrations(facts, item_keys),
        rows=zeroifnull(F.sum("registrations")),
    )
    frequent = counts.where(
        col("registrations") * min_share.denominator
        >= totals["rows"] * min_share.numerator
    )
    return frequent.select(
        *item_keys,
        *alias_columns(
            approx_registrations=col("registrations"),
            fact_rows=lit(totals["rows"]).cast("bigint"),
        )
    )


def draw_audit_sample(facts: DataFrame, size: int = 100, seed: int = 0) -> DataFrame:
    """Draw a reproducible stratified sample of equal size per model year and type, preserving make proportions."""
    strata = ["model_year", "ev_type_code"]
    output_columns = [VEHICLE_ID, "make", "model", "electric_range"]
    population = facts.withColumn("make", fold("make")).select(*strata, *output_columns)
    sample = systematic_sample(
        population, strata, size, balance=["make"], seed=seed
    ).withColumn("model", fold("model"))
    return sample.select(*strata, "stratum_rows", "sample_weight", *output_columns)
