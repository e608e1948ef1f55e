"""Adoption growth models: an exponential trend for next year and a logistic curve for the long term."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    expm1,
    expr,
    greatest,
    isnull,
    least,
    lit,
    when,
    zip_with,
)

from voltmart.domain import ERAS, FIRST_MODEL_YEAR, LAST_MODEL_YEAR, MODEL_YEARS
from voltmart.functions.expressions import first_match, alias_columns
from voltmart.functions.measures import sum_if, sum_columns
from voltmart.operators.logistic import fit_logistic
from voltmart.operators.materialize import materialize_with_aggregates
from voltmart.operators.tally import aggregate_registrations

RECENT_YEARS = range(ERAS[-2].first_year, LAST_MODEL_YEAR + 1)

# Growth counts as levelled off at this share of the ceiling.
SATURATION_SHARE = 0.9
# A curve with its inflection point beyond this horizon looks exponential, so its ceiling can't be estimated.
FORECAST_HORIZON_YEARS = 5
_RATE_BOUNDS = (0.05, 3.0)
_MIDPOINT_BOUNDS = (FIRST_MODEL_YEAR, LAST_MODEL_YEAR + 3 * FORECAST_HORIZON_YEARS)


def next_year_forecast(facts: DataFrame) -> DataFrame:
    """Forecast next year's registrations per county by linear regression of log(count + 1) over recent years."""
    county_keys = ["state", "county"]
    recent_df = facts.where(col("model_year") >= RECENT_YEARS[0])
    yearly_counts = {
        f"year_{year}": expr(f"count_if(model_year = {year})") for year in RECENT_YEARS
    }
    log_counts = [f"ln({name} + 1)" for name in yearly_counts]
    mid_index = (len(log_counts) - 1) / 2
    # Pair years symmetrically around the midpoint so a constant series has a slope of exactly 0.
    numerator_sql = " + ".join(
        f"{mid_index - i}D * ({log_counts[-1 - i]} - {log_counts[i]})"
        for i in range(len(log_counts) // 2)
    )
    slope = expr(numerator_sql) / sum(
        (i - mid_index) ** 2 for i in range(len(log_counts))
    )
    log_forecast = expr(" + ".join(log_counts)) / len(log_counts) + slope * (
        len(log_counts) - mid_index
    )
    return aggregate_registrations(recent_df, county_keys, **yearly_counts).select(
        *county_keys,
        col("registrations").alias("recent_registrations"),
        exp(slope).alias("yearly_factor"),
        greatest(F.round(expm1(log_forecast)).cast("bigint"), lit(0)).alias(
            f"forecast_{LAST_MODEL_YEAR + 1}"
        ),
    )


def saturation_curves(
    facts: DataFrame, min_registrations: int = 30, min_years: int = 4
) -> DataFrame:
    """Fit a logistic curve to cumulative registrations for each county, provider and county-provider pair.

    `stage` is the area's adoption stage: 'open_ended' (still exponential, so only the rate is reported),
    'accelerating', 'slowing' or 'levelled_off'. `saturation_level` is the ceiling, `midpoint_year` the year of
    fastest growth and `level_off_year` the year the curve reaches 90% of the ceiling.

    An area with fewer than `min_registrations` registrations or `min_years` active years has `evidence` set to
    'thin'. Its series is blended with the normalized overall series before fitting, and `own_weight` is the
    weight given to the area's own data.
    """
    own_weight = least(
        col("registrations") / min_registrations,
        col("active_years") / min_years,
        lit(1.0),
    )
    curve = fit_logistic(col("blended"), MODEL_YEARS, _RATE_BOUNDS, _MIDPOINT_BOUNDS)
    fitted_df = _blend_with_overall_series(
        _cumulative_series(facts), own_weight
    ).withColumn("curve", curve)
    rate = col("curve.rate")
    midpoint = col("curve.midpoint")
    ceiling = col("curve.ceiling")
    level_off_year = (
        midpoint + math.log(SATURATION_SHARE / (1 - SATURATION_SHARE)) / rate
    )
    within_horizon = midpoint <= LAST_MODEL_YEAR + FORECAST_HORIZON_YEARS
    stages = [
        (~within_horizon, "open_ended"),
        (midpoint > LAST_MODEL_YEAR, "accelerating"),
        (level_off_year > LAST_MODEL_YEAR, "slowing"),
    ]
    return fitted_df.select(
        "area_level",
        "state",
        "county",
        "utility_name",
        "registrations",
        *alias_columns(
            stage=first_match(stages).otherwise("levelled_off"),
            growth_rate=rate,
            midpoint_year=when(within_horizon, midpoint),
            level_off_year=when(within_horizon, level_off_year),
            saturation_level=when(within_horizon, greatest(ceiling, "registrations")),
            r_squared=col("curve.r_squared"),
            evidence=when(own_weight < 1, "thin").otherwise("full"),
            own_weight=own_weight,
        ),
    )


def _blend_with_overall_series(areas: DataFrame, own_weight: Column) -> DataFrame:
    """Add `blended`, a weighted average of the area's series and the overall series scaled to the area's total."""
    is_county = col("area_level") == "county"
    cumulative_aggs = {
        str(year): sum_if(is_county, col("cumulative")[index])
        for index, year in enumerate(MODEL_YEARS)
    }
    areas, totals = materialize_with_aggregates(areas, **cumulative_aggs)
    overall_shares = lit(
        [
            totals[str(year)] / max(totals[str(LAST_MODEL_YEAR)], 1)
            for year in MODEL_YEARS
        ]
    )
    prior_count = (1 - own_weight) * col("registrations")
    blended = zip_with(
        "cumulative",
        overall_shares,
        lambda count, share: own_weight * count + prior_count * share,
    )
    return areas.withColumn("blended", blended)


def _cumulative_series(facts: DataFrame) -> DataFrame:
    """Return one row per area with an array of cumulative registrations for each valid model year."""
    area_keys = ["state", "county", "utility_name"]
    grouping_sets = [
        [*columns, "model_year"]
        for columns in (area_keys[:2], area_keys[2:], area_keys)
    ]
    yearly_counts = (
        aggregate_registrations(facts, [*area_keys, "model_year"])
        .groupingSets(grouping_sets, *area_keys, "model_year")
        .agg(*sum_columns("registrations"))
    )
    cumulative_sql = ", ".join(
        f"sum(if(model_year <= {year}, registrations, 0))" for year in MODEL_YEARS
    )
    level = first_match(
        [(isnull("utility_name"), "county"), (isnull("county"), "provider")]
    )
    return yearly_counts.groupBy(*area_keys).agg(
        *sum_columns("registrations"),
        *alias_columns(
            area_level=level.otherwise("county_provider"),
            active_years=F.count("*"),
            cumulative=expr(f"array({cumulative_sql})"),
        ),
    )
