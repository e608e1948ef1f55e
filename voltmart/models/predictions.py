"""Shrinkage estimates for rare or unobserved feature combinations, pooled from broader groups."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, xxhash64

from voltmart.domain import BEV, ELIGIBLE, NOT_ELIGIBLE
from voltmart.functions.expressions import first_match, alias_columns
from voltmart.functions.measures import sum_if, sum_columns
from voltmart.functions.registration import era_label, known_range
from voltmart.operators.shrinkage import (
    ESTIMATE,
    Fit,
    Level,
    fit_means,
    observation_sums,
)
from voltmart.operators.tally import aggregate_registrations
from voltmart.schema import VEHICLE_ID

log = logging.getLogger(__name__)

HOLDOUT_FRACTION = 0.2

_VEHICLE_COLUMNS = ["make", "model", "ev_type_code", "model_year"]
# Range and eligibility come from a model's specifications, so even a few rows are strong evidence.
_VEHICLE_LEVELS = (
    Level(("ev_type_code",), 0),
    Level(("ev_type_code", "model_year"), 20),
    Level(("ev_type_code", "make"), 5),
    Level(("ev_type_code", "make", "model"), 1),
    Level(("ev_type_code", "make", "model", "ev_era"), 2),
)
_VEHICLE_PRIOR_WEIGHT = 0.5

_LOCATION_COLUMNS = ["state", "county", "utility_name", "model_year"]
# Drivetrain choice varies between owners, so it takes more rows to move an estimate away from its prior.
_LOCATION_LEVELS = (
    Level(("model_year",), 20),
    Level(("state",), 20),
    Level(("state", "county"), 3),
    Level(("state", "county", "utility_name"), 10),
)
_LOCATION_PRIOR_WEIGHT = 20
_MIN_PROBABILITY = 0.001


def range_model(facts: DataFrame) -> Fit:
    """Predict the range for each make, model, type and year, training on rows with a known range."""
    fit = _fit_vehicles(facts, known_range(), unknown_rows=isnull("outcome"))
    return _report_fit(
        "range",
        fit,
        *_VEHICLE_COLUMNS,
        "weight AS known_rows",
        "unknown_rows",
        f"{ESTIMATE} AS predicted_range",
    )


def eligibility_model(facts: DataFrame) -> Fit:
    """Estimate the clean-fuel eligibility probability per make, model, type and year from rows with a known status."""
    status = col("cafv_key")
    count_conditions = {
        "eligible_rows": expr("outcome = 1"),
        "not_eligible_rows": expr("outcome = 0"),
        "undecided_rows": isnull("outcome"),
    }
    fit = _fit_vehicles(
        facts,
        first_match([(status == ELIGIBLE.key, 1), (status == NOT_ELIGIBLE.key, 0)]),
        **count_conditions,
    )
    return _report_fit(
        "eligibility",
        fit,
        *_VEHICLE_COLUMNS,
        *count_conditions,
        f"{ESTIMATE} AS eligible_probability",
    )


def battery_propensity(facts: DataFrame) -> Fit:
    """Estimate the probability that a registration is a BEV using only its location, provider and year."""
    labelled_df = facts.withColumns(
        {
            "is_battery": col("ev_type_key") == BEV.key,
            "held_out": _is_held_out(VEHICLE_ID, "vin", "postal_code"),
        }
    )
    group_stats = (
        aggregate_registrations(
            labelled_df, [*_LOCATION_COLUMNS, "is_battery", "held_out"]
        )
        .groupBy(*_LOCATION_COLUMNS)
        .agg(
            *sum_columns("registrations"),
            sum_if(col("is_battery"), "registrations").alias("bev_count"),
            *observation_sums(col("is_battery"), col("registrations"), col("held_out")),
        )
    )
    fit = fit_means(
        group_stats, _LOCATION_LEVELS, _LOCATION_PRIOR_WEIGHT, margin=_MIN_PROBABILITY
    )
    return _report_fit(
        "propensity",
        fit,
        *_LOCATION_COLUMNS,
        "registrations",
        "bev_count",
        f"{ESTIMATE} AS bev_probability",
    )


def _fit_vehicles(facts: DataFrame, outcome: Column, **count_conditions: Column) -> Fit:
    """Fit a shrinkage model of `outcome` by make, model, type and year.

    Entire combinations are held out because these models are meant to predict unseen ones.
    """
    group_stats = (
        aggregate_registrations(
            facts.withColumn("outcome", outcome), [*_VEHICLE_COLUMNS, "outcome"]
        )
        .groupBy(*_VEHICLE_COLUMNS)
        .agg(
            *alias_columns(
                **{
                    name: sum_if(condition, "registrations")
                    for name, condition in count_conditions.items()
                }
            ),
            *observation_sums(
                col("outcome"), col("registrations"), _is_held_out(*_VEHICLE_COLUMNS)
            ),
        )
    )
    return fit_means(
        group_stats.withColumn("ev_era", era_label("model_year")),
        _VEHICLE_LEVELS,
        _VEHICLE_PRIOR_WEIGHT,
    )


def _is_held_out(*columns: str) -> Column:
    """Flag holdout rows for validation by hashing `columns`. The final estimates are always trained on all rows."""
    return F.abs(xxhash64(*columns) / 2.0**63) < HOLDOUT_FRACTION


def _report_fit(model_name: str, fit: Fit, *select_exprs: str) -> Fit:
    log.info("The %s model's error: %s", model_name, fit.held_out)
    return fit._replace(rows=fit.rows.selectExpr(*select_exprs))
