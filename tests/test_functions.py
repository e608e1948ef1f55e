"""Test column expressions against hand-computed expected values."""

import csv
import io
import random
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tests.support import parse_utc
from voltmart.functions import csv_text, dates, measures, numbers, registration, text
from voltmart.sources.tables import create_literal_table


@pytest.fixture
def check(spark):
    def assert_results(column_fn, expected: dict, input_type: str = "string") -> None:
        input_df = create_literal_table(
            spark, [(value,) for value in expected], f"value {input_type}"
        )
        results = [row[0] for row in input_df.select(column_fn("value")).collect()]
        assert dict(zip(expected, results, strict=True)) == expected

    return assert_results


def test_fold_uppercases_and_trims_only_spaces(check):
    check(
        text.fold,
        {" Arc ": "ARC", "arc\t": "ARC\t", "\xa0é": "\xa0É", "a b": "A B", None: None},
    )


def test_is_filled_treats_spaces_but_not_tabs_as_blank(check):
    check(text.is_filled, {"a": True, "\t": True, "  ": False, "": False, None: None})


def test_missing_to_null_requires_exact_match(check):
    unchanged = {value: value for value in ("na", " N/A", "NONE", " ", "#N/A N/A.")}
    check(
        text.missing_to_null,
        {"N/A": None, "": None, "#N/A N/A": None, None: None, **unchanged},
    )


def test_first_provider(check):
    expected = {
        "A||B": "A",
        "A, INC|B": "A",
        "\tA B\xa0|C": "A B",
        "|B": "",
        " ": "",
        "A\nB ": "A\nB",
        None: None,
    }
    check(registration.first_provider, expected)


def test_whole_number_text_truncates_numbers_of_any_length(check):
    valid = {
        "43.0": "43",
        "43.9": "43",
        " 07 ": "7",
        "+3": "3",
        "-1.9": "-1",
        "-0.5": "0",
        "100": "100",
    }
    invalid = dict.fromkeys(["at large", "1e3", "4 3", "\t4", "4\n", "", None])
    check(numbers.whole_number_text, {**valid, "9" * 50 + ".5": "9" * 50, **invalid})


def test_is_integer_requires_ascii_digits_within_type_range(check):
    valid = dict.fromkeys(
        ["0", " -12 ", "+7", "0" * 30 + "1", "2147483647", "-2147483648"], True
    )
    invalid = dict.fromkeys(
        ["12.0", "1,200", "2147483648", "\t5", "5\n", "٣", " ", "-", "+-1"], False
    )
    check(lambda value: numbers.is_integer(value, "int"), valid | invalid)
    check(
        lambda value: numbers.is_integer(value, "bigint"),
        {str(2**63 - 1): True, str(2**63): False},
    )


def test_parse_integer_lenient(check):
    expected = {
        "2019": 2019,
        "2019.9": 2019,
        "-1.5": -1,
        str(2**63 - 1): 2**63 - 1,
        "NULL": None,
        "1e30": None,
    }
    check(lambda value: numbers.parse_integer_lenient(value, "bigint"), expected)


def test_battery_takes_precedence_over_plug_in(check):
    expected = {
        "Plug-in Battery": 1,
        "BATTERY": 1,
        "a plug-IN": 2,
        "BEV": None,
        "Plugin": None,
        None: None,
    }
    check(registration.ev_type_key, expected)
    check(registration.is_battery, {"battery": True, "Plug-in": False, None: False})


def test_cafv_key_requires_full_phrase_match(check):
    phrase = "Not eligible due to low battery range"
    check(
        registration.cafv_key,
        {phrase: 2, f" {phrase.upper()} ": 2, f"{phrase}\t": None, "Pending": None},
    )


def test_years_map_to_keys_decades_and_eras(check):
    check(registration.date_key, {2019: 20190101, 2**31 - 1: None}, "int")
    check(registration.decade, {2009: "2000s", 2010: "2010s", 2023: "2020s"}, "int")
    eras = {
        1999: None,
        2010: "Early Adoption (2000-2010)",
        2011: "Growth Phase (2011-2015)",
        2024: None,
    }
    check(registration.era_label, eras, "int")
    check(
        registration.era_position,
        {
            "Mainstream Entry (2016-2019)": 3,
            "Mass Market (2020-2023)": 4,
            "Other": None,
        },
    )


def test_state_label_passes_through_unmapped_codes(check):
    check(
        registration.state_label,
        {"WA": "Washington", "ny": "New York", "Id": "Id", "": ""},
    )


def test_date_and_month_use_utc(check):
    month_end = parse_utc("2023-01-31T23:59:59")
    pre_epoch = parse_utc("1969-12-31T23:00")
    check(
        dates.utc_date,
        {month_end: date(2023, 1, 31), pre_epoch: date(1969, 12, 31)},
        "timestamp",
    )
    check(dates.utc_month, {month_end: date(2023, 1, 1)}, "timestamp")


@pytest.mark.parametrize(
    ("miles", "expected"),
    [([1, 2, None], 1), ([0, 0, 100], 33), ([-1, -2], -1), ([None], None)],
)
def test_truncated_mean_rounds_toward_zero(spark, miles, expected):
    df = create_literal_table(spark, zip(miles), "miles int")
    assert (
        df.agg(measures.truncated_mean(F.sum("miles"), count("miles"))).first()[0]
        == expected
    )


@pytest.mark.parametrize(
    ("averages", "expected"), [([204, 205], 204), ([205, 206], 206), ([7, None], 7)]
)
def test_mean_of_means_rounds_half_to_even(spark, averages, expected):
    assert (
        create_literal_table(spark, zip(averages), "a bigint")
        .agg(measures.mean_of_means("a"))
        .first()[0]
        == expected
    )


def test_split_fields_returns_null_for_malformed_quoting(check):
    valid = {
        ",": ["", ""],
        '"a,""b""",c': ['a,"b"', "c"],
        '""': [""],
        '"' + '""' * 50_000 + '"': ['"' * 50_000],
    }
    check(
        csv_text.split_fields,
        valid | dict.fromkeys(['a,"b', 'a"b', '"a"b', ' "a"', '"""']),
    )


def test_join_and_split_fields_match_python_csv_module(spark):
    rng = random.Random(0)
    records = [
        ["".join(rng.choices('a,"\\ é\n', k=rng.randrange(5))) for _ in range(3)]
        for _ in range(300)
    ]
    line = csv_text.join_fields(["a", "b", "c"])
    result_df = create_literal_table(
        spark, records, "a string, b string, c string"
    ).select(line, csv_text.split_fields(line))
    for record, (serialized, parsed) in zip(records, result_df.collect(), strict=True):
        expected = io.StringIO()
        csv.writer(expected).writerow(record)
        assert (f"{serialized}\r\n", parsed) == (expected.getvalue(), record)
