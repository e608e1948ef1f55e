"""Generate small, deterministic versions of all input tables with a high rate of edge-case values.

All data is synthetic, and the malformed text is intentional.
"""

import random
from datetime import timedelta

from tests.support import parse_utc
from voltmart.domain import BEV, ELIGIBILITIES, MISSING_TOKENS, PHEV
from voltmart.schema import (
    DIM_LOCATION,
    DIM_UTILITY,
    DIM_VEHICLE,
    FACT,
    NUMERIC_COLUMNS,
    RAW_COLUMNS,
    STAGING_COLUMNS,
    UNLOADED_COLUMNS,
)
from voltmart.sources import tables

_ELIGIBILITY_PHRASES = [status.phrase for status in ELIGIBILITIES]
_PROVIDERS = ["BROOK POWER", "DALE GRID", "ELM CO-OP"]
_BLANK_VALUES = [None, "", "  "]
# Maps each column to (typical values, edge-case values).
_COLUMN_VALUES = {
    "vin": (
        ["AAA111", "BBB222", "CCC333"],
        [*_BLANK_VALUES, "aaa111 ", "#1", "X" * 11],
    ),
    "county": (
        ["Alder", "Birch", "Cedar"],
        [*_BLANK_VALUES, " alder", "ALDER\t", "Ålder", 'Big "B", North', "\t"],
    ),
    "city": (
        ["Brook", "Dale", "Elm"],
        [
            *_BLANK_VALUES,
            "Brok",
            "Brooks",
            "Broks",
            "bröok",
            "B😀ook",
            "E",
            "F",
            "Dlae",
        ],
    ),
    "state": (["WA", "OR", "ID"], [*_BLANK_VALUES, "wa", " Or ", "WASHINGTON"]),
    "postal_code": (list(range(98001, 98040)), [None, 0, -1, 2**31 - 1]),
    "model_year": (
        [2009, 2010, 2011, 2016, 2020, 2022, 2023],
        [None, 0, 1999, 2000, 2024, 2**31 - 1, -(2**31)],
    ),
    "make": (
        ["ARC", "BOLT", "COIL"],
        [
            *_BLANK_VALUES,
            "Arc",
            " arc ",
            "ARC\xa0",
            "A,B",
            'Q"Q',
            "#9",
            "TWO\nLINES",
            "\\",
        ],
    ),
    "model": (
        ["ONE", "TWO", "THREE"],
        [*_BLANK_VALUES, "one", "ONÉ", "N/A", "M" * 101],
    ),
    "electric_vehicle_type": (
        [BEV.full_name, PHEV.full_name],
        [*_BLANK_VALUES, "BEV", "Plug-in Battery", "PLUG-IN x"],
    ),
    "cafv_eligibility": (
        _ELIGIBILITY_PHRASES,
        [
            *_BLANK_VALUES,
            _ELIGIBILITY_PHRASES[0].lower(),
            f" {_ELIGIBILITY_PHRASES[1]} ",
            f"{_ELIGIBILITY_PHRASES[2]}\t",
            "Pending",
        ],
    ),
    "electric_range": ([0, 20, 30, 150, 215, 300], [None, -1, -500, 29, 2**31 - 1]),
    "base_msrp": ([0, 0, 31000, 45000, 69900], [None, -5, 2**31 - 1]),
    "legislative_district": (
        ["1", "2", "43"],
        [*_BLANK_VALUES, " 43 ", "07", "43.9", "-0.5", "+3", "at large", "AT LARGE"],
    ),
    "dol_vehicle_id": (list(range(1, 400)), [None, 0, 0, -7, 2**63 - 1]),
    "electric_utility": (
        _PROVIDERS,
        [*_BLANK_VALUES, "Unknown", "UNKNOWN", " dale grid", "P, Q"],
    ),
}
_EDGE_CASE_NUMBERS = [" 12 ", "+7", "-0", "0012"]
_INVALID_NUMBERS = [
    "12.0",
    "1,200",
    "2.15E+09",
    "215 mi",
    "\t5",
    "٣",
    "2147483648",
    "9" * 20,
    " ",
]
_PROVIDER_LISTS = [
    "A|B",
    "B||c",
    "|D",
    "D, INC|d|",
    "\xa0E\t|F, LLC",
    "|",
    "N/A|G",
    "H" * 250,
    "I" * 301,
    "J|K|L|M",
]
_POINTS = [
    *(f"POINT (-122.{n} 47.{n % 4})" for n in range(10)),
    *[
        "POINT (-0.01 0)",
        " POINT (180 -90) ",
        "POINT (47.6 -122.3)",
        "POINT (-122.3 ",
        "point (1 2)",
        "POINT (1. 2)",
    ],
]
_TRACTS = [
    "53033000100",
    "53033000200",
    "6037000100",
    " 06037000100 ",
    "5.3033E+10",
    "123",
    "530330001000",
]
_STORED_UTILITIES = [
    (1, None),
    (2, " "),
    (5, "brook power"),
    (3, "BROOK POWER"),
    (None, "DALE GRID"),
    (3, "X"),
]
_SHORT_NAMES = [
    ("Brook Power ", "Brook"),
    ("BROOK POWER", "BP"),
    ("DALE GRID", "BP"),
    ("NOBODY", "N"),
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    staged = [_generate_registration(rng) for _ in range(700)]
    all_null_row = {}
    return {
        tables.STAGED_REGISTRATIONS: [*staged, *staged[:40], all_null_row],
        tables.RAW_REGISTRATIONS: [
            *(_generate_raw_record(rng) for _ in range(600)),
            all_null_row,
        ],
        tables.RAW_FILE_LINES: _generate_raw_files(rng),
        tables.LOAD_FILE_LINES: _generate_load_files(rng),
        tables.REGISTRATION_CHANGES: _generate_changes(rng),
        tables.STORED_FACTS: [_generate_stored_fact(rng, row) for row in staged[:200]]
        * 2,
        tables.STORED_VEHICLES: [
            row | {"vehicle_key": _generate_key(rng, 12)} for row in staged[:12]
        ],
        tables.STORED_LOCATIONS: [
            row | {"location_key": _generate_key(rng, 500)} for row in staged[:500]
        ],
        tables.STORED_UTILITIES: [
            {"utility_key": key, "utility_name": name}
            for key, name in _STORED_UTILITIES
        ],
        tables.UTILITY_SHORT_NAMES: [
            {"utility_name": name, "short_name": short_name}
            for name, short_name in _SHORT_NAMES
        ],
        tables.LATER_STAR[FACT]: [
            _generate_stored_fact(rng, row) for row in staged[200:300]
        ],
        tables.LATER_STAR[DIM_VEHICLE]: [
            row | {"vehicle_key": _generate_key(rng, 40)} for row in staged[:20]
        ],
        tables.LATER_STAR[DIM_LOCATION]: [
            row | {"location_key": _generate_key(rng, 500)} for row in staged[:200]
        ],
        tables.LATER_STAR[DIM_UTILITY]: [
            {"utility_key": 4},
            {"utility_key": 6, "utility_name": " Brook Power"},
        ],
    }


def _generate_registration(rng: random.Random) -> dict:
    return {
        name: rng.choice(edge_cases if rng.random() < 0.15 else typical)
        for name, (typical, edge_cases) in _COLUMN_VALUES.items()
    }


def _generate_raw_record(rng: random.Random) -> dict:
    record = {
        name: None if value is None else str(value)
        for name, value in _generate_registration(rng).items()
    }
    record |= {
        "vehicle_location": rng.choice(_POINTS),
        "census_tract_2020": rng.choice(_TRACTS),
    }
    for columns, dirty_values in (
        (["electric_utility"], _PROVIDER_LISTS),
        (NUMERIC_COLUMNS, _EDGE_CASE_NUMBERS + _INVALID_NUMBERS),
        (RAW_COLUMNS, MISSING_TOKENS),
    ):
        if rng.random() < 0.3:
            record[rng.choice(columns)] = rng.choice(dirty_values)
    return record


def _format_csv_line(fields: list[str | None], quote_all: bool) -> str:
    texts = [(field or "").replace("\n", " ") for field in fields]
    return ",".join(
        '"' + t.replace('"', '""') + '"' if quote_all or set(t) & set(',"') else t
        for t in texts
    )


def _generate_file_lines(
    rng: random.Random,
    file_name: str,
    header: str | None,
    columns: list[str],
    num_rows: int,
) -> list[dict]:
    lines = [header]
    for _ in range(num_rows):
        record = _generate_raw_record(rng)
        line = _format_csv_line(
            [record.get(column) for column in columns], quote_all=rng.random() < 0.3
        )
        malformed_lines = [
            "",
            "\r",
            "\r\r",
            " ",
            header or "",
            f"{line},",
            line[: len(line) // 2],
            f'{line},"cut',
            f'x"{line}',
        ]
        lines.append(
            rng.choice(malformed_lines if rng.random() < 0.2 else [line, f"{line}\r"])
        )
    numbered_lines = enumerate(lines, 1)
    return [
        {"file_name": file_name, "line_no": n, "line_text": text}
        for n, text in numbered_lines
        if text is not None
    ]


def _generate_raw_files(rng: random.Random) -> list[dict]:
    def format_header(columns, quote_all=False):
        return _format_csv_line(
            [UNLOADED_COLUMNS.get(column, column.upper()) for column in columns],
            quote_all,
        )

    raw_cols = list(RAW_COLUMNS)
    staging_cols = list(STAGING_COLUMNS)
    reordered_cols = [*UNLOADED_COLUMNS, *STAGING_COLUMNS]
    file_specs = [
        ("full.csv", format_header(raw_cols), raw_cols, 80),
        ("short + 100%.csv", format_header(staging_cols), staging_cols, 40),
        (
            "_moved=é.csv",
            f"\ufeff{format_header(reordered_cols, quote_all=True)}\r",
            reordered_cols,
            40,
        ),
        ("007", format_header(raw_cols), raw_cols, 5),
        ("surplus.csv", format_header([*raw_cols, "note"]), [*raw_cols, "note"], 10),
        ("lower-case.csv", format_header(raw_cols).lower(), raw_cols, 10),
        ("broken.csv", f'"{format_header(raw_cols)}', raw_cols, 5),
        ("blank-header.csv", "\ufeff\r", raw_cols, 5),
        ("no-header.csv", None, staging_cols, 5),
        ("only-header.csv", format_header(raw_cols), raw_cols, 0),
    ]
    return [line for spec in file_specs for line in _generate_file_lines(rng, *spec)]


def _generate_load_files(rng: random.Random) -> list[dict]:
    header = ",".join(STAGING_COLUMNS)
    file_specs = [
        ("a.csv", header, 300),
        ("b c+d.csv", f"\ufeff{header}\r", 50),
        ("e.csv", None, 20),
        ("f.csv", header, 0),
    ]
    return [
        line
        for name, file_header, num_rows in file_specs
        for line in _generate_file_lines(
            rng, name, file_header, list(STAGING_COLUMNS), num_rows
        )
    ]


def _generate_changes(rng: random.Random) -> list[dict]:
    timestamps = [
        "2023-01-31T23:59:59",
        "2023-02-01T00:00:00",
        "2023-02-01T13:00:00",
        "2023-06-15",
        "2023-09-30T23:30",
    ]
    delays = [
        timedelta(hours=-1),
        timedelta(hours=168),
        timedelta(hours=168, microseconds=1),
        timedelta(days=200),
    ]
    changes = []
    for change_id in rng.sample(range(10_000), 300):
        changed_at = parse_utc(rng.choice(timestamps)) + timedelta(
            hours=rng.choice([0, 0, 1, 2, 3])
        )
        hot_key_fields = {
            "dol_vehicle_id": 0,
            "county": "Alder",
            "state": "WA",
            "postal_code": None,
        }
        message = {
            "change_id": change_id,
            "change_kind": rng.choice(["new", "update", "update", "cancel", "Cancel"]),
            "changed_at": changed_at,
            "published_at": changed_at + rng.choice(delays),
        }
        changes.append(
            message
            | _generate_registration(rng)
            | (hot_key_fields if rng.random() < 0.3 else {})
        )
    return changes + changes[::7]


def _generate_key(rng: random.Random, max_key: int) -> int | None:
    return None if rng.random() < 0.1 else rng.randint(1, max_key)


def _generate_stored_fact(rng: random.Random, row: dict) -> dict:
    year = row["model_year"] if row["model_year"] in range(1990, 2030) else None
    return row | {
        "ev_fact_key": _generate_key(rng, 1000),
        "vehicle_key": _generate_key(rng, 14),
        "location_key": _generate_key(rng, 500),
        "ev_type_key": rng.choice([1, 1, 1, 2, 3, None]),
        "cafv_key": _generate_key(rng, 4),
        "utility_key": _generate_key(rng, 6),
        "date_key": year and rng.choice([year * 10000 + 101] * 5 + [year]),
    }
