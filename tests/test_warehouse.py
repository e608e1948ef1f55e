"""Tests for cleaning, the star schema and rebuilds, using variations of a valid baseline row."""

import pytest

from tests.support import rows, staged, stopped_at_update, values
from voltmart.domain import BEV
from voltmart.plans.rebuild import STAR_JOIN, WAREHOUSE_TABLES, rebuild
from voltmart.quality.keys import IntegrityError, validate_keys
from voltmart.schema import (
    CLEAN,
    DIM_DATE,
    DIM_LOCATION,
    DIM_UTILITY,
    DIM_VEHICLE,
    DIMENSION_KEYS,
    FACT,
    STAGING,
)
from voltmart.sources.store import TableStore
from voltmart.warehouse.cleaning import clean_rows, get_dropped_rows
from voltmart.warehouse.star import Star

STAGED_ROWS = [
    *[{}] * 25,
    {"make": " Arc", "city": "BROOK "},
    {"make": "BOLT", "postal_code": None, "model_year": 2008},
    {"state": " ", "electric_utility": None, "model_year": 2010},
    {"state": "ID", "electric_utility": "unknown", "cafv_eligibility": "Pending"},
    {"model": "  "},
]


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    store = TableStore(spark, str(tmp_path_factory.mktemp("warehouse")))
    return store, rebuild(store, staged(spark, *STAGED_ROWS))


def test_cleaning_drops_model_years_outside_eras(spark):
    staging_df = staged(
        spark, *({"model_year": year} for year in (1999, 2000, 2023, 2024, None))
    )
    assert rows(clean_rows(staging_df), "model_year", "model_year_date_key") == [
        (2000, 20000101),
        (2023, 20230101),
    ]


def test_cleaning_trims_spaces_and_standardises_vehicle_type(spark):
    row = {
        "vin": " A ",
        "county": " Alder\t ",
        "electric_vehicle_type": "Plug-in battery",
        "electric_utility": None,
    }
    cleaned = rows(
        clean_rows(staged(spark, row)),
        "vin",
        "county",
        "electric_vehicle_type",
        "electric_utility_clean",
    )
    assert cleaned == [(" A ", "Alder\t", BEV.full_name, "")]


def test_dropped_rows_report_stage_and_reasons(spark):
    invalid_row = {
        "model_year": None,
        "make": "  ",
        "state": None,
        "electric_vehicle_type": "BEV",
        "postal_code": None,
    }
    staging_df = staged(
        spark, {}, {"city": "\t", "state": ""}, {"postal_code": None}, invalid_row
    )
    assert rows(get_dropped_rows(staging_df), "dropped_at", "reasons") == [
        ("clean", "model_year,make,state,electric_vehicle_type,postal_code"),
        ("fact", "postal_code"),
    ]


def test_report_counts_and_previews_match_written_tables(warehouse):
    store, report = warehouse
    assert report.row_counts == {
        name: store.read(name).count() for name in WAREHOUSE_TABLES
    }
    assert [report.row_counts[name] for name in (STAGING, CLEAN, FACT)] == [30, 29, 28]
    expected_sizes = {
        name: min(10, count) for name, count in report.row_counts.items()
    } | {STAR_JOIN: 20}
    assert {
        name: len(preview) for name, preview in report.previews.items()
    } == expected_sizes


def test_dimensions_deduplicate_case_insensitively_and_keep_min_spelling(warehouse):
    store, _ = warehouse
    assert rows(store.read(DIM_VEHICLE)) == [
        (1, "ARC", "ONE", "ARC ONE"),
        (2, "BOLT", "ONE", "BOLT ONE"),
    ]
    assert rows(store.read(DIM_UTILITY)) == [
        (1, "BROOK POWER", "BROOK POWER"),
        (2, "Unknown", "Unknown"),
    ]
    assert rows(store.read(DIM_LOCATION)) == [
        (1, "Brook", "Alder", "", 98001, ""),
        (2, "Brook", "Alder", "ID", 98001, "ID"),
        (3, "Brook", "Alder", "WA", None, "Washington"),
        (4, "BROOK", "Alder", "WA", 98001, "Washington"),
    ]
    assert rows(store.read(DIM_DATE), "model_year", "decade") == [
        (2008, "2000s"),
        (2010, "2010s"),
        (2020, "2020s"),
    ]


def test_fact_table_keeps_duplicates_and_drops_null_postal_codes(warehouse):
    fact_df = warehouse[0].read(FACT)
    assert values(fact_df, "ev_fact_key") == list(range(1, 29))
    assert set(values(fact_df, "location_key")) == {1, 2, 4}


def test_unmatched_eligibility_is_kept_in_fact_table_but_excluded_from_star_join(
    warehouse,
):
    star = Star.stored(warehouse[0].current())
    assert values(star.fact, "cafv_key").count(None) == 1
    assert star.wide_rows().count() == 27


def test_interrupted_rebuild_leaves_existing_tables_intact(spark, warehouse):
    store, report = warehouse
    with stopped_at_update(1):
        rebuild(store, staged(spark, {"make": "COIL"}))
    assert {
        name: store.read(name).count() for name in WAREHOUSE_TABLES
    } == report.row_counts


def test_rebuild_counts_and_keys_are_independent_of_row_order(spark, warehouse):
    store, report = warehouse
    dimensions_before = {table: rows(store.read(table)) for table in DIMENSION_KEYS}
    assert (
        rebuild(store, staged(spark, *reversed(STAGED_ROWS)).repartition(3)).row_counts
        == report.row_counts
    )
    assert {
        table: rows(store.read(table)) for table in DIMENSION_KEYS
    } == dimensions_before


@pytest.mark.parametrize(
    ("table", "damage", "complaint"),
    [
        (DIM_VEHICLE, lambda df: df.union(df), "primary keys.*dim_vehicle"),
        (FACT, lambda df: df.replace(1, None, "ev_fact_key"), "primary keys.*fact"),
        (DIM_DATE, lambda df: df.where("model_year <> 2010"), "date_key.*20100101"),
    ],
)
def test_key_violations_prevent_commit(warehouse, table, damage, complaint):
    store, report = warehouse
    with pytest.raises(IntegrityError, match=complaint), store.update() as draft:
        draft.replace(table, damage(draft.read(table)))
        validate_keys(draft)
    assert store.read(table).count() == report.row_counts[table]
