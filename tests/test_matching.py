"""Tests for entity resolution, with a focus on avoiding false matches. The misspellings are synthetic."""

from tests.support import create_facts_df, rows, staged
from voltmart.matching.companies import resolve_companies
from voltmart.matching.places import market_areas
from voltmart.matching.providers import provider_coverage, provider_networks
from voltmart.matching.spellings import model_spellings, spelling_groups
from voltmart.matching.vehicles import select_most_complete_rows
from voltmart.schema import VEHICLE_ID
from voltmart.sources.tables import (
    INPUT_SCHEMAS,
    UTILITY_SHORT_NAMES,
    create_literal_table,
)


def test_merges_company_name_variants_but_not_similar_companies(spark):
    canonical_name = "BROOK POWER & LIGHT"
    variants = {
        "BROOK PWR AND LT, INC.": (canonical_name, "wording"),
        "BRÖOK  POWER & LIGHT\t": (canonical_name, "wording"),
        "BROOK POWER & LIGHT SEE FORM ATTACHED TO TITLE": (canonical_name, "remark"),
        "BPL": (canonical_name, "short_name"),
        "DALE ELEC CO-OP": ("DALE ELECTRIC COOPERATIVE", "wording"),
    }
    distinct_names = [
        canonical_name,
        "BROOM POWER & LIGHT",
        "BROOK POWER & LIGHT (EAST)",
        "DALE ELECTRIC COOPERATIVE",
        "PUD NO 1",
    ]
    distinct_names += ["PUD NO 12", "SHARED", "?", "!"]
    registrations_df = create_facts_df(
        spark,
        *(
            {"electric_utility": name}
            for name in [canonical_name, *distinct_names, *variants]
        )
    )
    short_names = [
        ("Brook Power & Light", "BPL"),
        ("PUD NO 1", "Shared"),
        ("PUD NO 12", "Shared"),
    ]

    companies_df = resolve_companies(
        registrations_df,
        create_literal_table(spark, short_names, INPUT_SCHEMAS[UTILITY_SHORT_NAMES]),
    )

    actual = {
        row.utility_name: (row.company_name, row.matched_by)
        for row in companies_df.collect()
    }
    assert actual == variants | {name: (name, "usual") for name in distinct_names}
    assert ("BPL", 5, 6) in rows(
        companies_df, "company_label", "company_spellings", "company_registrations"
    )


def test_spellings_one_edit_apart_cluster_transitively_within_county(spark):
    cities = ["Brook", "Brook", "Brok", "Broks", "Br😀ok", "Borok", "Rbook"]
    registrations_df = create_facts_df(
        spark,
        *({"city": city} for city in cities),
        {"city": "Brooks", "county": "Birch"}
    )
    canonical_by_city = dict(
        rows(
            spelling_groups(registrations_df, ["state", "county"], "city"),
            "city",
            "usual_city",
        )
    )
    expected_cluster = dict.fromkeys(
        ["BROOK", "BROK", "BROKS", "BR😀OK", "BOROK"], "BROOK"
    )
    assert canonical_by_city == expected_cluster | {
        "RBOOK": "RBOOK",
        "BROOKS": "BROOKS",
    }


def test_similar_valid_models_stay_distinct_and_typos_map_to_most_frequent(spark):
    model_counts = {
        "MODEL 3": 50,
        "MODEL Y": 49,
        "MODEL S": 40,
        "MODEL X": 30,
        "MODL 3": 5,
        "MODEL Z": 1,
        "MOL 3": 1,
    }
    rare_valid_records = [{"model": "MODEL R", "vin": "OWN PREFIX"}] * 3
    records = [
        {"model": name} for name, count in model_counts.items() for _ in range(count)
    ]
    groups_df = model_spellings(create_facts_df(spark, *records, *rare_valid_records))
    merged_rows = rows(
        groups_df.where("group_spellings > 1"),
        "model",
        "usual_model",
        "group_spellings",
    )
    assert merged_rows == [
        ("MODEL 3", "MODEL 3", 3),
        ("MODEL Z", "MODEL 3", 3),
        ("MODL 3", "MODEL 3", 3),
    ]


def test_providers_split_shared_rows_and_form_connected_components(spark):
    provider_lists = ["A|B", "b, INC||C|B", "|D", "C", "N/A"]
    raw_df = create_literal_table(
        spark, [(providers,) for providers in provider_lists], "electric_utility string"
    )
    expected_coverage = [
        ("A", 1, 1, 0, 0.5),
        ("B", 2, 1, 0, 1.0),
        ("C", 2, 1, 1, 1.5),
        ("D", 1, 0, 1, 1.0),
    ]
    assert rows(provider_coverage(raw_df)) == expected_coverage
    assert rows(provider_networks(raw_df)) == [
        *((name, "A", 3, 3) for name in "ABC"),
        ("D", "D", 1, 1),
    ]


def test_market_areas_link_transitively_by_postal_code_within_state(spark):
    locations = [
        ("WA", "C", 1),
        ("WA", "B", 1),
        ("WA", "B", 2),
        ("WA", "A", 2),
        ("WA", "D", 3),
        ("OR", "B", 1),
    ]
    registrations_df = create_facts_df(
        spark,
        *(
            {"state": state, "city": city, "postal_code": code}
            for state, city, code in locations
        )
    )
    assert rows(market_areas(registrations_df)) == [
        ("OR", "B", "B", 1, 1, 1),
        *(("WA", city, "A", 3, 2, 4) for city in "ABC"),
        ("WA", "D", "D", 1, 1, 1),
    ]


def test_deduplication_keeps_most_complete_row_and_sorts_nulls_last(spark):
    duplicate_records = [
        {"vin": "A", "city": None, "make": None},
        {"vin": None},
        {"vin": "Z", "city": None},
    ]
    staging_df = staged(
        spark, *duplicate_records, *[{"vin": "N", VEHICLE_ID: None}] * 2
    )
    assert rows(select_most_complete_rows(staging_df), "vin", "source_rows") == [
        ("N", 1),
        ("N", 1),
        ("Z", 3),
    ]
