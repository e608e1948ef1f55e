"""Tests for the market analyses and rollups, using small inputs and hand-calculated expected values."""

import math

from pytest import approx

from tests.support import create_facts_df, rows, values
from voltmart.domain import BEV, NOT_ELIGIBLE, NOT_RESEARCHED, PHEV
from voltmart.insights import associations, estimates, geography, market, ranges
from voltmart.reports.rollups import build_adoption_cube, build_geography_rollup
from voltmart.sources.tables import create_literal_table

HYBRID = {"electric_vehicle_type": PHEV.full_name}


def create_raw_column_df(spark, column, *raw_values):
    records = [
        (value, BEV.full_name if index else PHEV.full_name)
        for index, value in enumerate(raw_values)
    ]
    return create_literal_table(
        spark, records, f"{column} string, electric_vehicle_type string"
    )


def test_previous_share_is_zero_for_new_make_and_null_after_empty_year(spark):
    year_makes = [
        (2018, "ARC"),
        (2019, "ARC"),
        (2019, "arc"),
        (2019, "BOLT"),
        (2019, "COIL"),
        (2021, "ARC"),
    ]
    shares_df = market.compute_make_shares(
        create_facts_df(
            spark, *({"model_year": year, "make": make} for year, make in year_makes)
        )
    )
    assert rows(
        shares_df, "model_year", "make", "share_rank", "year_share", "previous_share"
    ) == [
        (2018, "ARC", 1, 1.0, None),
        (2019, "ARC", 1, 0.5, 1.0),
        (2019, "BOLT", 2, 0.25, 0.0),
        (2019, "COIL", 2, 0.25, 0.0),
        (2021, "ARC", 1, 1.0, None),
    ]


def test_growth_factor_is_zero_in_empty_year_and_null_in_next_year(spark):
    alder_records = [
        {"model_year": year} for year in (2018, 2018, 2020, 2021, 2021, 2021)
    ]
    series_df = market.build_county_time_series(
        create_facts_df(spark, *alder_records, {"county": "Birch"})
    )
    assert rows(
        series_df, "county", "model_year", "cumulative_registrations", "growth_factor"
    ) == [
        ("ALDER", 2018, 2, None),
        ("ALDER", 2019, 2, 0.0),
        ("ALDER", 2020, 3, None),
        ("ALDER", 2021, 6, 3.0),
        ("BIRCH", 2020, 1, None),
        ("BIRCH", 2021, 1, 0.0),
    ]


def test_top_models_break_ties_by_name_and_location_quotient_uses_overall_share(spark):
    registrations_df = create_facts_df(
        spark,
        *({"model": model} for model in "DDCBA"),
        *[{"county": "Birch", "model": "A"}] * 5,
    )
    top_models_df = market.get_top_models(registrations_df).where("county = 'ALDER'")
    assert rows(
        top_models_df, "model_rank", "model", "county_share", "location_quotient"
    ) == [
        (1, "D", 0.4, 2.0),
        (2, "A", 0.2, approx(1 / 3)),
        (3, "B", 0.2, 2.0),
    ]


def test_utility_profile_counts_same_named_counties_separately(spark):
    records = [
        {"make": "BOLT"},
        {"make": "BOLT", "state": "OR"},
        {"model_year": 2010},
        {"model_year": 2011},
    ]
    assert rows(market.build_utility_profiles(create_facts_df(spark, *records))) == [
        ("BROOK POWER", 4, 1, 1, 0, 2, 2, "ARC", 0.5)
    ]


def test_district_eligibility_share_excludes_undetermined_statuses(spark):
    status_records = [
        {},
        {},
        {},
        {"cafv_eligibility": NOT_ELIGIBLE.phrase},
        {"cafv_eligibility": "Pending"},
    ]
    unresearched_records = [
        {"legislative_district": blank, "cafv_eligibility": NOT_RESEARCHED.phrase}
        for blank in (None, " ")
    ]
    actual = rows(
        market.summarize_eligibility_by_district(
            create_facts_df(spark, *status_records, *unresearched_records)
        )
    )
    assert actual == [
        ("WA", None, 2, 0, 0, 2, 0, None),
        ("WA", "43", 5, 3, 1, 0, 1, 0.75),
    ]


def test_quartiles_are_interpolated_and_deciles_are_observed_ranges(spark):
    registrations_df = create_facts_df(
        spark, *({"electric_range": miles} for miles in (10, 20, 40, 80, 0, None, -5))
    )
    assert rows(ranges.compute_range_distribution(registrations_df)) == [
        (2020, "BEV", 4, 3, 37.5, 17.5, 30.0, 50.0)
    ]
    assert rows(ranges.compute_range_quantiles_by_utility(registrations_df)) == [
        ("BROOK POWER", "BEV", 4, 10, 20, 80)
    ]


def test_price_range_correlation_requires_nonzero_variance(spark):
    records = [
        ("ARC", 100, 1),
        ("ARC", 200, 3),
        ("ARC", 300, 2),
        ("ARC", 0, 9),
        ("BOLT", 50, 1),
        ("BOLT", 50, 4),
    ]
    registrations_df = create_facts_df(
        spark,
        *(
            {"make": make, "base_msrp": price, "electric_range": miles}
            for make, price, miles in records
        ),
    )
    assert rows(ranges.compute_price_range_stats(registrations_df)) == [
        ("ARC", "BEV", 3, 200.0, 200.0, 100.0, approx(0.5)),
        ("BOLT", "BEV", 2, 50.0, 50.0, 20.0, None),
    ]


def test_missing_range_is_forward_filled_by_model_year(spark):
    year_ranges = [
        (2015, 100),
        (2015, 105),
        (2019, 200),
        (2014, 0),
        (2018, None),
        (2019, 0),
        (2023, -1),
    ]
    registrations_df = create_facts_df(
        spark,
        *({"model_year": year, "electric_range": miles} for year, miles in year_ranges),
    )
    actual = rows(
        ranges.forward_fill_range(registrations_df),
        "model_year",
        "source_year",
        "filled_range",
    )
    assert actual == [
        (2014, None, None),
        (2018, 2015, 102),
        (2019, 2019, 200),
        (2023, 2019, 200),
    ]


def test_chi_square_includes_empty_contingency_cells(spark):
    # Observed counts are [[3, 0], [1, 2]]; expected counts are [[2, 1], [2, 1]].
    registrations_df = create_facts_df(
        spark, {}, {}, {}, {"make": "BOLT"}, *[{"make": "BOLT", **HYBRID}] * 2
    )
    actual = rows(
        associations.compute_type_association(registrations_df).where(
            "attribute IN ('make', 'state')"
        )
    )
    assert actual == [
        ("make", 2, approx(3.0), approx(math.sqrt(0.5))),
        ("state", 1, 0.0, 0.0),
    ]


def test_explained_variance_is_between_group_share_of_total(spark):
    make_ranges = [("ARC", 10), ("ARC", 20), ("BOLT", 30), ("BOLT", 40), ("BOLT", 0)]
    registrations_df = create_facts_df(
        spark,
        *({"make": make, "electric_range": miles} for make, miles in make_ranges),
        HYBRID,
    )
    actual = rows(
        associations.compute_explained_range_variance(registrations_df).where(
            "attribute = 'make'"
        )
    )
    assert actual == [("BEV", "make", 4, 2, approx(0.8)), ("PHEV", "make", 1, 1, None)]


def test_association_rule_support_and_confidence_thresholds_are_inclusive(spark):
    # The minimum support of 0.2% is 3 of the 1,500 rows.
    type_counts_by_make = {
        "EDGE": (3, 2),
        "RARE": (2, 0),
        "UNSURE": (59, 41),
        "BULK": (0, 1393),
    }
    records = [
        {"make": make}
        for make, (bev_count, _) in type_counts_by_make.items()
        for _ in range(bev_count)
    ]
    records += [
        {"make": make, **HYBRID}
        for make, (_, phev_count) in type_counts_by_make.items()
        for _ in range(phev_count)
    ]
    make_rules_df = associations.mine_type_association_rules(
        create_facts_df(spark, *records)
    ).where("state IS NULL AND utility_name IS NULL AND model_year IS NULL")
    actual = rows(make_rules_df, "make", "ev_type_code", "confidence", "lift")
    assert actual == [
        ("BULK", "PHEV", 1.0, approx(1500 / 1436)),
        ("EDGE", "BEV", 0.6, approx(0.6 * 1500 / 64)),
    ]


def test_frequent_city_model_threshold_is_inclusive(spark):
    registrations_df = create_facts_df(
        spark, *[{}] * 1997, *[{"city": "Dale"}] * 2, {"city": "Elm"}
    )
    assert values(estimates.find_frequent_city_models(registrations_df), "city") == [
        "BROOK",
        "DALE",
    ]


def test_density_grid_floors_negative_coordinates(spark):
    points = [
        "POINT (-0.01 0)",
        " POINT (-0.125 0.1) ",
        "POINT (0 -0.01)",
        "POINT (0.25 0)",
        "POINT (47.6 -122.3)",
    ]
    grid_df = geography.build_density_grid(
        create_raw_column_df(spark, "vehicle_location", *points)
    )
    assert rows(grid_df) == [(-1, 0, 2, 1, 3), (0, -1, 1, 1, 3), (2, 0, 1, 1, 1)]


def test_census_tracts_are_zero_padded_and_ties_share_rank(spark):
    tracts = ["6037000100", "06037000100", "06037000200", "06037000300", "6.037E+09"]
    ranking_df = geography.rank_census_tracts(
        create_raw_column_df(spark, "census_tract_2020", *tracts)
    )
    actual = rows(ranking_df, "tract", "county_rank", "county_share")
    assert actual == [
        ("06037000100", 1, 0.5),
        ("06037000200", 2, 0.25),
        ("06037000300", 2, 0.25),
    ]


def test_cube_distinguishes_subtotals_from_unrecognized_eligibility(spark):
    cube_df = build_adoption_cube(
        create_facts_df(
            spark, {}, {"cafv_eligibility": "Pending", "electric_range": 1, **HYBRID}
        )
    )
    actual = rows(
        cube_df.where("rolled_up >= 14"),
        "rolled_up",
        "cafv_key",
        "registrations",
        "avg_electric_range",
    )
    assert actual == [(14, None, 1, 1), (14, 1, 1, 200), (15, None, 2, 100)]
    assert cube_df.count() == 24


def test_geography_rollup_computes_share_of_parent_area(spark):
    rollup_df = build_geography_rollup(
        create_facts_df(
            spark, {}, {"city": "Dale"}, {"county": "Birch"}, {"state": "OR"}
        )
    )
    assert rows(
        rollup_df.where("state IS NULL OR state = 'WA'"),
        "area_level",
        "county",
        "city",
        "share_of_parent",
    ) == [
        ("all", None, None, None),
        ("city", "ALDER", "BROOK", 0.5),
        ("city", "ALDER", "DALE", 0.5),
        ("city", "BIRCH", "BROOK", 1.0),
        ("county", "ALDER", None, 2 / 3),
        ("county", "BIRCH", None, 1 / 3),
        ("state", None, None, 0.75),
    ]
