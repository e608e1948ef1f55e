"""Invariant checks for results with no exact SQL reference: row IDs, estimates, samples and models."""

from pathlib import Path

import numpy as np
import pandas as pd
from pytest import approx

from tests.support import run_sql

VEHICLE_COLUMNS = ["make", "model", "ev_type_code", "model_year"]
LOCATION_COLUMNS = ["state", "county", "utility_name", "model_year"]


def clean_ids_have_no_gaps(result: pd.DataFrame, data_dir: Path) -> None:
    assert sorted(result.clean_id) == list(range(1, len(result) + 1))


def fact_ids_have_no_gaps(result: pd.DataFrame, data_dir: Path) -> None:
    assert sorted(result.ev_fact_key) == list(range(1, len(result) + 1))


def fact_ids_are_unique(result: pd.DataFrame, data_dir: Path) -> None:
    assert result.ev_fact_key.is_unique and result.ev_fact_key.notna().all()


def fact_ids_follow_the_stored_ones(result: pd.DataFrame, data_dir: Path) -> None:
    fact_ids_are_unique(result, data_dir)
    assert (
        result.ev_fact_key
        > pd.read_parquet(data_dir / "stored_facts.parquet").ev_fact_key.max()
    ).all()


def distinct_counts_are_close(result: pd.DataFrame, data_dir: Path) -> None:
    exact = run_sql("exact_distinct_vehicles", data_dir).to_pandas()
    joined = result.merge(exact, on=["area_level", "state", "county", "registrations"])
    assert len(joined) == len(exact) == len(result)
    for column in ("vehicles", "vins"):
        assert (
            (joined[f"approx_{column}"] - joined[column]).abs()
            <= np.maximum(3, 0.05 * joined[column])
        ).all()


def sample_mirrors_each_stratum(result: pd.DataFrame, data_dir: Path) -> None:
    facts = _load_facts(data_dir)
    strata_cols = ["model_year", "ev_type_code"]
    value_cols = ["dol_vehicle_id", "make", "model", "electric_range"]
    assert result.sample_weight.sum() == approx(len(facts))
    for key, stratum in facts.groupby(strata_cols):
        sample = result.groupby(strata_cols).get_group(key)
        assert len(sample) == min(100, len(stratum)) and set(sample.stratum_rows) == {
            len(stratum)
        }
        assert (
            _count_row_occurrences(sample, value_cols).sub(
                _count_row_occurrences(stratum, value_cols), fill_value=0
            )
            <= 0
        ).all()
        expected_counts = stratum.make.value_counts() * len(sample) / len(stratum)
        assert (
            sample.make.value_counts().sub(expected_counts, fill_value=0).abs().max()
            < 1
        )


def ranges_are_predicted_well(result: pd.DataFrame, data_dir: Path) -> None:
    facts = _load_facts(data_dir).assign(
        outcome=lambda df: df.electric_range.where(df.electric_range > 0)
    )
    _assert_counts(
        result,
        facts,
        VEHICLE_COLUMNS,
        known_rows=facts.outcome.notna(),
        unknown_rows=facts.outcome.isna(),
    )
    assert result.predicted_range.between(
        facts.outcome.min(), facts.outcome.max()
    ).all()
    _assert_closes_gap(
        facts.merge(result),
        "predicted_range",
        ["ev_type_code"],
        VEHICLE_COLUMNS,
        share=0.8,
    )


def eligibility_is_predicted_well(result: pd.DataFrame, data_dir: Path) -> None:
    facts = _load_facts(data_dir).assign(
        outcome=lambda df: df.cafv_key.map({1: 1.0, 2: 0.0})
    )
    label_masks = {
        "eligible_rows": facts.outcome == 1,
        "not_eligible_rows": facts.outcome == 0,
    }
    _assert_counts(
        result,
        facts,
        VEHICLE_COLUMNS,
        **label_masks,
        undecided_rows=facts.outcome.isna(),
    )
    assert result.eligible_probability.between(0, 1).all()
    _assert_closes_gap(
        facts.merge(result),
        "eligible_probability",
        ["ev_type_code"],
        VEHICLE_COLUMNS,
        share=0.5,
    )


def propensity_is_calibrated(result: pd.DataFrame, data_dir: Path) -> None:
    facts = _load_facts(data_dir).assign(
        outcome=lambda df: 1.0 * (df.ev_type_code == "BEV"), register=1
    )
    _assert_counts(
        result,
        facts,
        LOCATION_COLUMNS,
        registrations=facts.register,
        bev_count=facts.outcome == 1,
    )
    assert result.bev_probability.between(0, 1, inclusive="neither").all()
    scored = facts.merge(result)
    assert abs((scored.bev_probability - scored.outcome).sum()) <= 0.02 * len(scored)
    _assert_closes_gap(
        scored, "bev_probability", ["register"], ["state", "county"], share=0.5
    )


def effects_solve_the_ridge_problem(result: pd.DataFrame, data_dir: Path) -> None:
    labeled_facts = _load_facts(data_dir).query("electric_range > 0")
    features = labeled_facts[
        ["make", "ev_type_code", "model_year", "state", "utility_name"]
    ].astype(str)
    design = pd.get_dummies(
        features,
        ["make", "ev_type", "model_year", "state", "utility"],
        "=",
        dtype=float,
    )
    actual = result.set_index(result.attribute + "=" + result.attribute_value)
    assert actual.known_rows.to_dict() == design.sum().to_dict()
    x = design.to_numpy()
    miles = labeled_facts.electric_range.astype(float)
    expected = np.linalg.solve(
        x.T @ x + 0.001 * len(x) * np.eye(x.shape[1]),
        x.T @ (miles - miles.mean()).to_numpy(),
    )
    assert actual.effect_miles.loc[design.columns].to_numpy() == approx(
        expected, abs=0.01
    )


def segments_are_settled(result: pd.DataFrame, data_dir: Path) -> None:
    facts = _load_facts(data_dir)
    features = pd.concat(
        [
            facts.ev_type_code == "BEV",
            facts.model_year >= 2020,
            facts.electric_range >= 150,
        ],
        axis=1,
    )
    _assert_counts(
        result, facts, ["postal_code"], registrations=facts.postal_code.notna()
    )
    result = result.sort_values("postal_code")
    points = result[["bev_share", "recent_share", "long_range_share"]].to_numpy()
    assert points == approx(features.groupby(facts.postal_code).mean().to_numpy())
    segments = range(1, min(5, len(np.unique(points, axis=0))) + 1)
    assert set(result.segment) == set(segments)
    centroids = {
        n: np.average(
            points, axis=0, weights=result.registrations * (result.segment == n)
        )
        for n in segments
    }
    assigned_distances = np.linalg.norm(
        points - np.reshape([centroids[n] for n in result.segment], (-1, 3)), axis=1
    )
    for centroid in centroids.values():
        assert (
            assigned_distances <= np.linalg.norm(points - centroid, axis=1) + 0.005
        ).all()


def curves_cover_every_area(result: pd.DataFrame, data_dir: Path) -> None:
    for level in ("county", "provider", "county_provider"):
        assert result[result.area_level == level].registrations.sum() == len(
            _load_facts(data_dir)
        )
    assert result.growth_rate.notna().all()
    assert (result[result.registrations < 30].evidence == "thin").all()
    saturating_curves = result.dropna(subset="saturation_level")
    assert (saturating_curves.saturation_level >= saturating_curves.registrations).all()
    assert (saturating_curves.level_off_year > saturating_curves.midpoint_year).all()
    assert (result[result.registrations > 500].r_squared > 0.99).all()


def companies_partition_the_providers(result: pd.DataFrame, data_dir: Path) -> None:
    names = run_sql("described_rows", data_dir).to_pandas().utility_name.str.upper()
    assert (
        dict(zip(result.utility_name, result.registrations, strict=True))
        == names.value_counts().to_dict()
    )
    assert set(result.company_key) == set(range(1, result.company_name.nunique() + 1))
    for canonical_name, variants in result.groupby("company_name"):
        assert list(variants[variants.matched_by == "usual"].utility_name) == [
            canonical_name
        ]
        assert set(variants.company_registrations) == {variants.registrations.sum()}
    # In the test data, the first word of a utility name identifies the company.
    first_words = result.utility_name.str.split().str[0]
    assert (
        len(set(zip(first_words, result.company_key, strict=True)))
        == first_words.nunique()
    )
    assert first_words.nunique() == result.company_key.nunique()


INVARIANT_CHECKS = {
    "clean_registrations": clean_ids_have_no_gaps,
    "load_fact_registrations": fact_ids_have_no_gaps,
    "star_join_registrations": fact_ids_are_unique,
    "append_new_facts": fact_ids_follow_the_stored_ones,
    "approx_distinct_vehicles": distinct_counts_are_close,
    "stratified_audit_sample": sample_mirrors_each_stratum,
    "predict_electric_range": ranges_are_predicted_well,
    "predict_unknown_eligibility": eligibility_is_predicted_well,
    "bev_propensity_by_place": propensity_is_calibrated,
    "range_driver_effects": effects_solve_the_ridge_problem,
    "cluster_postal_codes": segments_are_settled,
    "adoption_saturation_curves": curves_cover_every_area,
    "resolve_utility_names": companies_partition_the_providers,
}


def _load_facts(data_dir: Path) -> pd.DataFrame:
    return run_sql("fact_rows", data_dir).to_pandas()


def _count_row_occurrences(df: pd.DataFrame, columns: list[str]) -> pd.Series:
    numeric_dtypes = {"dol_vehicle_id": float, "electric_range": float}
    return df[columns].astype(numeric_dtypes).astype(str).value_counts()


def _assert_counts(
    result: pd.DataFrame, facts: pd.DataFrame, keys: list[str], **indicators: pd.Series
) -> None:
    expected = (
        facts.assign(**indicators).groupby(keys, as_index=False)[list(indicators)].sum()
    )
    assert sorted(result[[*keys, *indicators]].to_numpy().tolist()) == sorted(
        expected.to_numpy().tolist()
    )


def _assert_closes_gap(
    df: pd.DataFrame,
    prediction_col: str,
    coarse_keys: list[str],
    fine_keys: list[str],
    share: float,
) -> None:
    """Assert that predictions achieve at least `share` of the squared-error reduction from coarse to fine group means."""

    def sum_squared_errors(predicted: pd.Series) -> float:
        return ((df.outcome - predicted) ** 2).sum()

    coarse_sse, fine_sse = (
        sum_squared_errors(df.groupby(keys).outcome.transform("mean"))
        for keys in (coarse_keys, fine_keys)
    )
    assert coarse_sse - sum_squared_errors(df[prediction_col]) >= share * (
        coarse_sse - fine_sse
    )
