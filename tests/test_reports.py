"""Tests for analysis sorting and tie-breaking, chart calculations, and reconciliation."""

from dataclasses import replace

from tests.support import rows, staged, write_lines
from voltmart.domain import ERAS, NOT_ELIGIBLE, PHEV
from voltmart.plans.publish import build_charts, export_analyses
from voltmart.quality.reconcile import reconcile
from voltmart.reports import analyses, charts
from voltmart.sources.tables import create_literal_table
from voltmart.warehouse.star import Star

EARLY, _, _, MASS = (era.label for era in ERAS)


def test_exports_are_sorted_with_ties_broken_by_name(spark, tmp_path):
    staging_df = staged(
        spark,
        {"make": "bolt", "electric_range": 1, "model_year": 2010, "state": "OR"},
        {
            "make": "COIL",
            "electric_range": None,
            "model_year": 2008,
            "electric_utility": " ",
        },
        {
            "make": "ZAP, INC",
            "electric_range": 1,
            "electric_vehicle_type": PHEV.full_name,
            "state": "ID",
        },
        {
            "make": "Zap, Inc",
            "electric_range": 2,
            "cafv_eligibility": NOT_ELIGIBLE.phrase,
        },
    )
    export_analyses(Star.from_staging(staging_df), str(tmp_path))
    assert {
        path.stem: path.read_text().splitlines() for path in tmp_path.iterdir()
    } == {
        "registrations_by_make": ['"ZAP, INC",2,1,2', "bolt,1,1,1", "COIL,1,,"],
        "bev_phev_by_year": [
            f"2008,{EARLY},BEV,1,",
            f"2010,{EARLY},BEV,1,1",
            f"2020,{MASS},BEV,1,2",
            f"2020,{MASS},PHEV,1,1",
        ],
        "top_counties": ["Alder,WA,2,2,2,0", "Alder,ID,1,1,0,1", "Alder,OR,1,1,1,0"],
        "cafv_eligibility": [
            "BEV,Eligible,yes,2,1",
            "BEV,Not Eligible,no,1,2",
            "PHEV,Eligible,yes,1,1",
        ],
        "top_utilities": ["BROOK POWER,3,1,2,1", "Unknown,1,,1,0"],
        "adoption_by_era": [
            f"{EARLY},2000s,1,,1,0",
            f"{EARLY},2010s,1,1,1,0",
            f"{MASS},2020s,2,1,1,1",
        ],
    }


def test_top_n_limit_is_enforced_despite_ties(spark):
    county_names = [f"County {letter}" for letter in "ABCDEFGHIJKLMNOP"]
    star = Star.from_staging(
        staged(spark, *({"county": name} for name in county_names)),
        analyses.TOP_COUNTIES.dimensions,
    )
    assert [
        row.county for row in analyses.TOP_COUNTIES.run(star).collect()
    ] == county_names[:15]
    assert [
        row.county for row in replace(analyses.TOP_COUNTIES, top=2).run(star).collect()
    ] == county_names[:2]


def test_charts_are_built_from_files_with_byte_order_marks_and_crlf(store, tmp_path):
    top_make_lines = [
        f"MAKE {n},{100 - n},{25 if n == 1 else 20},300" for n in range(10)
    ]
    lines_by_analysis = {
        "registrations_by_make": [*top_make_lines, "RARE,1,400,400"],
        "bev_phev_by_year": [f"2000,{EARLY},BEV,10,58"],
        "top_counties": ["Birch,,5,80,5,0", "Alder,WA,9,90,7,2"],
        "cafv_eligibility": ["PHEV,Eligible,yes,7,40", "BEV,Eligible,yes,1234567,200"],
        "top_utilities": ["Pacificorp,8,78,5,3", "BROOK POWER,2,80,2,0"],
        "adoption_by_era": [
            f"{EARLY},2000s,35,166,35,0",
            f"{EARLY},2010s,24,245,24,0",
            f"{MASS},2020s,412,103,400,12",
        ],
    }
    for name, lines in lines_by_analysis.items():
        write_lines(
            tmp_path / "results" / f"{name}.csv", "\ufeff" + "\r\n".join(lines) + "\r"
        )

    build_charts(str(tmp_path / "results"), store)

    top_makes = rows(
        store.read("chart_top_makes"), "chart_position", "make", "scaled_avg_range"
    )
    assert top_makes == [(n + 1, f"MAKE {n}", 100 if n == 1 else 80) for n in range(10)]
    assert rows(store.read("chart_year_series")) == [(2000, EARLY, "BEV", 10, 58)]
    assert rows(store.read("chart_county_types")) == [
        ("Alder", "WA", "BEV", 7, 1),
        ("Alder", "WA", "PHEV", 2, 1),
        ("Birch", "", "BEV", 5, 2),
        ("Birch", "", "PHEV", 0, 2),
    ]
    bars = rows(
        store.read("chart_eligibility"),
        "chart_position",
        "bar_label",
        "registrations_label",
    )
    assert bars == [(1, "BEV — Eligible", "1,234,567"), (2, "PHEV — Eligible", "7")]
    utility_labels = set(
        rows(store.read("chart_utility_types"), "chart_position", "utility_short")
    )
    assert utility_labels == {(1, "PacifiCorp"), (2, "BROOK POWER")}
    assert rows(store.read("chart_era_summary")) == [
        (EARLY, 59, 206, 59, 0, 1, 412),
        (MASS, 412, 103, 400, 12, 4, 206),
    ]
    assert (EARLY, "PHEV", 0, 1) in rows(store.read("chart_era_types"))


def test_scaled_range_is_null_when_max_average_is_zero(spark):
    by_make_df = create_literal_table(
        spark,
        [("ARC", 5, 0, 0), ("BOLT", 3, None, None)],
        analyses.REGISTRATIONS_BY_MAKE.schema,
    )
    assert rows(charts.build_top_makes_chart(by_make_df), "scaled_avg_range") == [
        (None,),
        (None,),
    ]


def test_reconciliation_flags_reports_with_missing_or_duplicated_facts(spark):
    star = Star.from_staging(
        staged(
            spark, {}, {"make": "BOLT", "county": "Birch"}, {"cafv_eligibility": None}
        )
    )
    make_analysis = analyses.REGISTRATIONS_BY_MAKE
    county_analysis = analyses.TOP_COUNTIES
    eligibility_analysis = analyses.CAFV_ELIGIBILITY_BY_TYPE
    top_county_df = county_analysis.run(star).limit(1)
    results = {
        make_analysis: make_analysis.run(star).where("make <> 'BOLT'"),
        county_analysis: top_county_df.union(top_county_df),
        eligibility_analysis: eligibility_analysis.run(star),
    }
    assert rows(
        reconcile(star, results), "result_name", "reported", "left_out", "balanced"
    ) == [
        (eligibility_analysis.name, 2, 1, True),
        (make_analysis.name, 2, 0, False),
        (county_analysis.name, 4, 1, False),
    ]
