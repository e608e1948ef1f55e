"""Tests that the data quality checks detect injected errors without false positives."""

from pyspark.sql.functions import col, lit

from tests.support import create_facts_df, rows, staged, values
from voltmart.ingest.preprocess import preprocess
from voltmart.quality.audits import count_schema_violations, profile_columns
from voltmart.quality.consistency import (
    find_conflicting_vins,
    find_eligibility_mismatches,
    find_duplicate_ids,
)
from voltmart.quality.drift import member_drift
from voltmart.quality.keys import orphans, primary_key_violations
from voltmart.quality.repairs import (
    find_duplicate_members,
    infer_postal_codes,
    find_range_outliers,
)
from voltmart.schema import DIM_LOCATION, DIM_VEHICLE, STAGING_COLUMNS, VEHICLE_ID
from voltmart.sources.tables import (
    INPUT_SCHEMAS,
    STORED_LOCATIONS,
    create_literal_table,
)
from voltmart.warehouse.cleaning import clean_rows


def test_detects_primary_key_violations_at_boundary_values(spark):
    valid_records = [
        (key, "a") for key in (-(2**63), -65, -64, -1, 0, 63, 64, 127, 2**63 - 1)
    ]
    invalid_records = [
        *valid_records,
        (-1, "a"),
        (127, "A"),
        (2**63 - 1, None),
        (None, "a"),
    ]
    tables = {
        name: (create_literal_table(spark, records, "key bigint, name string"), "key")
        for name, records in (("sound", valid_records), ("faulty", invalid_records))
    }
    actual = rows(primary_key_violations(tables))
    assert actual == [
        ("faulty", None, 1, 1),
        ("faulty", -1, 2, 1),
        ("faulty", 127, 2, 2),
        ("faulty", 2**63 - 1, 2, 2),
    ]


def test_orphan_check_allows_null_foreign_keys_and_avoids_join_fanout(spark):
    fact_df = create_literal_table(
        spark,
        [(1, 1, 1), (2, None, None), (None, 999, 3)],
        "ev_fact_key int, a int, b int",
    )
    dimension_df = create_literal_table(spark, [(1,), (1,), (None,)], "a bigint")
    assert rows(orphans(fact_df, {"a": dimension_df, "b": [1, 2]})) == [
        (None, "a", 999),
        (None, "b", 3),
    ]


def test_counts_schema_violations_per_column(spark):
    record = {"vin": "X" * 11, "city": "é" * 100, "electric_utility": "P" * 201}
    extract_df = staged(spark, record).select(
        *(col(name).cast("string") for name in STAGING_COLUMNS)
    )
    audit_df = count_schema_violations(
        preprocess(extract_df.withColumn("model_year", lit("abc")))
    )
    assert values(audit_df.where("violations = 1"), "column_name") == [
        "electric_utility",
        "model_year",
        "vin",
    ]


def test_reports_duplicate_dimension_members_with_affected_fact_count(spark):
    members = [
        (7, "ARC", "ONE"),
        (3, " Arc", "one"),
        (3, "ARC", "ONE"),
        (9, "ARC", "TWO"),
    ]
    vehicles_df = create_literal_table(
        spark, members, "vehicle_key int, make string, model string"
    )
    fact_df = create_literal_table(spark, [(7,), (7,), (3,), (9,)], "vehicle_key int")
    assert rows(find_duplicate_members(fact_df, {DIM_VEHICLE: vehicles_df})) == [
        (DIM_VEHICLE, 7, 3, 2)
    ]


def test_detects_duplicate_members_with_null_postal_code(spark):
    members = [
        (2, "Brook", "Alder", "WA", None),
        (1, "BROOK", "Alder", "WA", None),
        (3, "Brook", "Alder", "WA", 1),
    ]
    locations_df = create_literal_table(spark, members, INPUT_SCHEMAS[STORED_LOCATIONS])
    fact_df = create_literal_table(spark, [(2,)], "location_key bigint")
    assert rows(find_duplicate_members(fact_df, {DIM_LOCATION: locations_df})) == [
        (DIM_LOCATION, 2, 1, 1)
    ]


def test_outliers_exclude_zeros_but_include_magnitude_errors_and_negatives_even_in_rare_models(
    spark,
):
    common_model_records = [
        {"electric_range": miles} for miles in (200, 210, 220, 230, 2100, 21, 0, None)
    ]
    rare_model_records = [
        {"model": "RARE", "electric_range": miles} for miles in (300, 3000, -1)
    ]
    singleton_records = [
        {"model_year": 2019, "electric_range": 2200},
        {"make": "LONE", "electric_range": 4000},
    ]
    outliers_df = find_range_outliers(
        create_facts_df(
            spark, *common_model_records, *rare_model_records, *singleton_records
        )
    )
    assert rows(outliers_df, "electric_range", "usual_range", "compared_with") == [
        (-1, 230, "make"),
        (21, 210, "model_year"),
        (2100, 210, "model_year"),
        (2200, 220, "model"),
        (3000, 230, "make"),
        (4000, 230, "type"),
    ]


def test_range_increase_between_model_years_is_not_an_outlier(spark):
    records = [{"model_year": 2012, "electric_range": 73}] * 30 + [
        {"electric_range": 226}
    ] * 20
    assert find_range_outliers(create_facts_df(spark, *records)).isEmpty()


def test_infers_missing_postal_code_from_most_common_in_city(spark):
    brook_records = [{"postal_code": code} for code in (None, None, 3, 3, 2, 2, 1)]
    staging_df = staged(
        spark, *brook_records, {"city": "Dale", "postal_code": None}, {"city": "Elm"}
    )
    actual = rows(
        infer_postal_codes(clean_rows(staging_df)),
        "city",
        "lost_rows",
        "likely_postal_code",
        "code_share",
    )
    assert actual == [("BROOK", 2, 2, 0.4), ("DALE", 1, None, None)]


def test_duplicate_id_check_distinguishes_copies_from_different_vehicles(spark):
    other_id_records = [
        {VEHICLE_ID: 0},
        {VEHICLE_ID: 0, "model_year": 2019},
        {VEHICLE_ID: 2},
        *[{VEHICLE_ID: None}] * 2,
    ]
    duplicates_df = find_duplicate_ids(
        create_facts_df(
            spark, {}, {"make": " arc"}, {"postal_code": 1}, *other_id_records
        )
    )
    assert rows(duplicates_df) == [(0, 2, 2, 1), (1, 3, 1, 2)]


def test_vin_conflict_check_breaks_ties_by_name_and_ignores_blank_prefixes(spark):
    vin_makes = [
        ("a", "BOLT"),
        ("A ", "ARC"),
        ("B", "ARC"),
        ("B", "arc"),
        (" ", "ARC"),
        (" ", "BOLT"),
    ]
    conflicts_df = find_conflicting_vins(
        create_facts_df(spark, *({"vin": vin, "make": make} for vin, make in vin_makes))
    )
    assert rows(conflicts_df, "vin", "make", "vin_rows", "is_majority") == [
        ("A", "ARC", 2, True),
        ("A", "BOLT", 2, False),
    ]


def test_thirty_mile_range_is_eligible_and_missing_range_is_not_researched(spark):
    records = [{"electric_range": miles} for miles in (30, 29, -1, 0, None)]
    mismatches_df = find_eligibility_mismatches(
        create_facts_df(
            spark, *records, {"electric_range": 1, "cafv_eligibility": "Pending"}
        )
    )
    assert rows(mismatches_df, "stated_key", "expected_key", "registrations") == [
        (1, 2, 2),
        (1, 3, 2),
    ]


def test_column_profile_distinguishes_nulls_from_blanks_and_zeros(spark):
    city_prices = [(None, None), ("", 0), ("  ", 0), ("é\t😀", -4), ("", 9)]
    profile_df = profile_columns(
        staged(
            spark, *({"city": city, "base_msrp": price} for city, price in city_prices)
        )
    )
    assert rows(profile_df.where("column_name IN ('city', 'base_msrp')")) == [
        ("base_msrp", 5, 1, 3, None, None, 2, -4, 9),
        ("city", 5, 1, 3, 3, 3, None, None, None),
    ]


def test_drift_counts_members_and_is_null_for_empty_input(spark):
    current_df = create_facts_df(
        spark, {}, {}, {}, {"make": "BOLT", "cafv_eligibility": None}
    )
    year_override = {"model_year": 2021}
    new_df = create_facts_df(
        spark,
        year_override | {"make": " arc"},
        year_override | {"make": "COIL", "cafv_eligibility": "?"},
    )
    assert rows(member_drift(current_df, new_df)) == [
        ("cafv", 4, 2, 0, 0, 0.25),
        ("date", 4, 2, 1, 1, 1.0),
        ("ev_type", 4, 2, 0, 0, 0.0),
        ("location", 4, 2, 0, 0, 0.0),
        ("utility", 4, 2, 0, 0, 0.0),
        ("vehicle", 4, 2, 1, 1, 0.5),
    ]
    assert ("vehicle", 4, 0, 0, 2, None) in rows(
        member_drift(current_df, create_facts_df(spark))
    )
