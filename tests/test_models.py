"""Tests for model accuracy on held-out data and for parameter recovery on known curves."""

import math

import pytest

from tests.support import create_facts_df, rows
from voltmart.domain import MODEL_YEARS, PHEV
from voltmart.models.effects import range_effects
from voltmart.models.growth import next_year_forecast, saturation_curves
from voltmart.models.predictions import (
    battery_propensity,
    eligibility_model,
    range_model,
)
from voltmart.warehouse.cleaning import read_fact_rows


@pytest.mark.parametrize("model", [range_model, eligibility_model])
def test_model_outperforms_mean_baseline_on_held_out_data(spark, sample_data, model):
    metrics = model(read_fact_rows(spark, str(sample_data / "sf0.01"))).held_out
    assert metrics.rows > 1000
    assert metrics.rmse < 0.7 * metrics.overall_mean_rmse


def test_propensity_learns_county_effects_and_regularizes_single_row_county(spark):
    def make_county_records(county, total_count, phev_count):
        type_overrides = [{"electric_vehicle_type": PHEV.full_name}] * phev_count + [
            {}
        ] * (total_count - phev_count)
        return [
            {"county": county, "vin": county, "dol_vehicle_id": n, **override}
            for n, override in enumerate(type_overrides)
        ]

    fit = battery_propensity(
        create_facts_df(
            spark,
            *make_county_records("Alder", 500, 50),
            *make_county_records("Birch", 500, 450),
            *make_county_records("Cedar", 1, 0)
        )
    )

    probabilities = dict(rows(fit.rows, "county", "bev_probability"))
    assert [probabilities["ALDER"], probabilities["BIRCH"]] == pytest.approx(
        [0.9, 0.1], abs=0.01
    )
    assert 0.5 < probabilities["CEDAR"] < 0.7
    assert fit.held_out.rmse < 0.7 * fit.held_out.overall_mean_rmse


def test_range_effects_match_between_in_memory_and_distributed_solvers(spark):
    registrations_df = create_facts_df(
        spark,
        {},
        {"make": "BOLT", "electric_range": 100},
        {"make": "BOLT", "state": "OR"},
    )
    in_memory = rows(range_effects(registrations_df))
    distributed = rows(range_effects(registrations_df, max_entries_in_memory=0))
    assert distributed == [
        (*row[:3], pytest.approx(row[3], abs=2e-3)) for row in in_memory
    ]


def test_forecast_is_exact_for_flat_and_doubling_series(spark):
    flat_records = [
        {"county": "Flat", "model_year": year} for year in range(2016, 2024)
    ] * 3
    doubling_records = [
        {"county": "Doubling", "model_year": 2016 + n}
        for n in range(8)
        for _ in range(2**n - 1)
    ]
    forecast_df = next_year_forecast(
        create_facts_df(
            spark,
            *flat_records,
            *doubling_records,
            {"county": "Past", "model_year": 2015}
        )
    )
    assert rows(forecast_df, "county", "yearly_factor", "forecast_2024") == [
        ("DOUBLING", pytest.approx(2), 255),
        ("FLAT", 1, 3),
    ]


def test_saturation_curves_recover_parameters_and_return_null_when_unidentifiable(
    spark,
):
    true_params = {
        "LEVELLED_OFF": (3000, 0.6, 2012),
        "SLOWING": (4000, 0.45, 2020.5),
        "ACCELERATING": (9000, 0.4, 2025),
    }

    def make_logistic_records(county, saturation_level, rate, midpoint):
        cumulative_counts = [
            round(saturation_level / (1 + math.exp(-rate * (year - midpoint))))
            for year in MODEL_YEARS
        ]
        yearly_totals = zip(
            MODEL_YEARS, cumulative_counts, [0, *cumulative_counts], strict=False
        )
        return [
            {"county": county, "model_year": year}
            for year, total, previous_total in yearly_totals
            for _ in range(total - previous_total)
        ]

    unidentifiable_params = {"OPEN_ENDED": (10**7, 0.4, 2045)}
    records = [
        row
        for county, params in (true_params | unidentifiable_params).items()
        for row in make_logistic_records(county, *params)
    ]
    fitted_curves = (
        saturation_curves(create_facts_df(spark, *records))
        .where("area_level = 'county'")
        .collect()
    )

    assert [curve.evidence for curve in fitted_curves] == ["full"] * 4
    for curve in fitted_curves:
        assert curve.stage == curve.county.lower()
        if curve.county in true_params:
            saturation_level, rate, midpoint = true_params[curve.county]
            assert (curve.saturation_level, curve.growth_rate) == pytest.approx(
                (saturation_level, rate), rel=0.02
            )
            assert curve.midpoint_year == pytest.approx(midpoint, abs=0.1)
        else:
            assert (curve.saturation_level, curve.level_off_year) == (None, None)


def test_single_registration_area_shrinks_toward_overall_curve(spark):
    cumulative_counts = [
        round(3000 / (1 + math.exp(-0.6 * (year - 2012)))) for year in MODEL_YEARS
    ]
    yearly_totals = zip(
        MODEL_YEARS, cumulative_counts, [0, *cumulative_counts], strict=False
    )
    records = [
        {"model_year": year}
        for year, total, previous_total in yearly_totals
        for _ in range(total - previous_total)
    ]
    curves_df = saturation_curves(
        create_facts_df(spark, *records, {"county": "Tiny", "model_year": 2013})
    )
    county_curve = curves_df.where("area_level = 'county' AND county = 'TINY'").first()
    assert (county_curve.evidence, county_curve.own_weight, county_curve.stage) == (
        "thin",
        1 / 30,
        "levelled_off",
    )
    assert (
        county_curve.growth_rate,
        county_curve.midpoint_year,
        county_curve.saturation_level,
    ) == pytest.approx((0.6, 2012, 1), abs=0.05)
