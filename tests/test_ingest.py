"""Test preprocessing and loading of CSV files on disk. The malformed records are synthetic."""

import pytest

from tests.support import (
    LARGE_TABLE_CONF,
    RAW_HEADER,
    make_csv_line,
    executed_plans,
    make_raw_line,
    rows,
    settings,
    staged,
    values,
    write_lines,
)
from voltmart.ingest.preprocess import LayoutError
from voltmart.ingest.raw_files import check_layouts
from voltmart.plans.ingest import (
    RAW_QUARANTINE,
    RAW_ROWS,
    REJECTED_FILES,
    collect_raw_files,
    load_staging,
    preprocess_extract,
)
from voltmart.plans.vet import check_extract_drift
from voltmart.schema import QUARANTINE, STAGING, STAGING_COLUMNS
from voltmart.sources.tables import LINES_SCHEMA, create_literal_table

HEADER = ",".join(STAGING_COLUMNS)


def test_preprocess_writes_loadable_csv_and_warns_about_commas(
    spark, store, tmp_path, caplog
):
    extract = write_lines(
        tmp_path / "extract.csv",
        RAW_HEADER,
        make_raw_line(
            legislative_district="43.0",
            electric_utility='"BROOK POWER, INC||DALE GRID"',
        ),
        make_raw_line(
            city='"Brook, East"',
            model="N/A",
            legislative_district="at large",
            electric_utility="|DALE GRID",
        ),
    )
    result = preprocess_extract(spark, extract, str(tmp_path / "out"))

    (output_file,) = tmp_path.glob("out/*.csv")
    cleaned_line = make_csv_line(
        city='"Brook, East"', model="", legislative_district="", electric_utility=""
    )
    assert output_file.read_text().splitlines() == [
        HEADER,
        make_csv_line(),
        cleaned_line,
    ]
    assert (result.shape_before, result.shape_after) == ((2, 17), (2, 15))
    assert {name: count for name, count in result.comma_rows.items() if count} == {
        "city": 1
    }
    assert "1 values of city hold a comma" in caplog.text
    assert load_staging(str(tmp_path / "out"), store) == {STAGING: 2, QUARANTINE: 0}


def test_preprocess_allows_missing_unloaded_columns_and_rejects_extra_columns(
    spark, tmp_path
):
    minimal_extract = write_lines(
        tmp_path / "short.csv", HEADER.upper(), make_csv_line()
    )
    assert preprocess_extract(
        spark, minimal_extract, str(tmp_path / "a")
    ).shape_before == (1, 15)
    extra_column_extract = write_lines(
        tmp_path / "surplus.csv", f"{RAW_HEADER},Note", f"{make_raw_line()},x"
    )
    with pytest.raises(LayoutError):
        preprocess_extract(spark, extra_column_extract, str(tmp_path / "b"))


def test_preprocess_fails_if_output_exists(spark, tmp_path):
    extract = write_lines(tmp_path / "extract.csv", RAW_HEADER, make_raw_line())
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        preprocess_extract(spark, extract, str(tmp_path))


def test_replace_option_overwrites_output_but_not_input(spark, store, tmp_path):
    for run, make in enumerate(["ARC", "BOLT", "COIL"]):
        extract = write_lines(
            tmp_path / "in" / "extract.csv", RAW_HEADER, make_raw_line(make=make)
        )
        drift_df = check_extract_drift(
            extract, staged(spark, {}), str(tmp_path / "out"), replace=run > 0
        )
        assert values(
            drift_df.where("dimension_name = 'vehicle'"), "share_distance"
        ) == [min(run, 1)]
        write_lines(
            tmp_path
            / "out"
            / "preprocessed"
            / f"version-0000{run}9"
            / "unfinished.csv",
            HEADER,
            make_csv_line(),
        )
        load_staging(str(tmp_path / "out" / "preprocessed"), store)
        assert values(store.read(STAGING), "make") == [make]
    for output_path in (tmp_path / "in", tmp_path, extract):
        with pytest.raises(ValueError, match="holds the extract"):
            preprocess_extract(spark, extract, str(output_path), replace=True)


@pytest.mark.parametrize("job", [load_staging, collect_raw_files])
def test_text_is_scanned_once_without_shuffle(spark, store, tmp_path, job):
    write_lines(tmp_path / "landing" / "a.csv", HEADER, make_csv_line(), '"damaged')
    with settings(spark, LARGE_TABLE_CONF), executed_plans(spark) as plans:
        job(str(tmp_path / "landing"), store)
    (scan_plan,) = (plan for plan in plans if "Scan text" in plan)
    assert "Exchange" not in scan_plan
    if job is load_staging:
        (folder,) = store.current().folders(STAGING)
        assert folder.rpartition("/")[0] in scan_plan


def test_load_skips_first_line_even_if_it_is_a_valid_record(store, tmp_path):
    write_lines(
        tmp_path / "landing" / "a.csv", make_csv_line(make="HEADER"), make_csv_line()
    )
    write_lines(tmp_path / "landing" / "b.csv", "", make_csv_line(make="BOLT"))
    assert load_staging(str(tmp_path / "landing"), store) == {STAGING: 2, QUARANTINE: 0}
    assert values(store.read(STAGING), "make") == ["ARC", "BOLT"]


def test_check_layouts_counts_malformed_lines_by_error_type(spark):
    lines = [
        "\ufeffa,Vehicle Location,c\r",
        "1,2,3",
        "1,2",
        '1,"2,3",4,5',
        '1,"2',
        "\r",
    ]
    lines_df = create_literal_table(
        spark, [("a.csv", n, line) for n, line in enumerate(lines, 1)], LINES_SCHEMA
    )
    assert rows(check_layouts(lines_df)) == [("a.csv", 3, 1, False, 4, 1, 1, 1)]


def test_load_is_idempotent_and_reports_first_error_per_quarantined_line(
    store, tmp_path
):
    write_lines(
        tmp_path / "landing" / "a.csv",
        f"\ufeff{HEADER}\r",
        make_csv_line(postal_code=" +0981 ", state='""', model="N/A") + "\r",
        "",
        make_csv_line(city='"cut off'),
        make_csv_line() + ",surplus",
        make_csv_line(vin="X" * 11, base_msrp="12.0", dol_vehicle_id="abc"),
        make_csv_line(state="WASHINGTON", make="M" * 101),
        HEADER,
    )
    for _ in range(2):
        assert load_staging(str(tmp_path / "landing"), store) == {
            STAGING: 1,
            QUARANTINE: 5,
        }
    loaded_rows = rows(
        store.read(STAGING), "postal_code", "state", "model", "electric_utility"
    )
    assert loaded_rows == [(981, None, "N/A", "BROOK POWER")]
    assert rows(
        store.read(QUARANTINE), "file_name", "line_no", "reason", "column_name"
    ) == [
        ("a.csv", 4, "broken_quoting", None),
        ("a.csv", 5, "field_count", None),
        ("a.csv", 6, "bad_number", "base_msrp"),
        ("a.csv", 7, "too_long", "state"),
        ("a.csv", 8, "bad_number", "postal_code"),
    ]


def test_raw_files_are_parsed_using_per_file_headers(store, tmp_path, caplog):
    landing_dir = tmp_path / "landing"
    write_lines(
        landing_dir / "full.csv",
        RAW_HEADER,
        make_raw_line(),
        "ONLY A VIN",
        make_raw_line() + ",surplus",
        'a"b',
    )
    write_lines(
        landing_dir / "moved.csv",
        f'\ufeff"2020 Census Tract",{HEADER}',
        "53033," + make_csv_line(vin="NaN"),
    )
    write_lines(landing_dir / "surplus.csv", f"{HEADER},Note", make_csv_line() + ",x")

    collect_raw_files(str(landing_dir), store)

    assert rows(store.read(RAW_ROWS), "file_name", "vin", "electric_utility") == [
        ("full.csv", "5XJ3E1EA0K", "BROOK POWER"),
        ("full.csv", "ONLY A VIN", None),
        ("moved.csv", None, "BROOK POWER"),
    ]
    assert rows(store.read(RAW_QUARANTINE), "line_no", "reason") == [
        (4, "field_count"),
        (5, "broken_quoting"),
    ]
    assert values(store.read(REJECTED_FILES), "file_name") == ["surplus.csv"]
    assert "Refused 1 files" in caplog.text
