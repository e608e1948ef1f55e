"""Domain types and reference data: adoption eras, vehicle types, eligibility statuses and name mappings."""

from typing import NamedTuple


class Era(NamedTuple):
    short_name: str
    label: str
    first_year: int
    last_year: int


Eras = tuple[Era, ...]


class VehicleType(NamedTuple):
    key: int
    code: str
    full_name: str
    category: str
    marker: str


class Eligibility(NamedTuple):
    key: int
    phrase: str
    short_label: str
    is_eligible: str


# Default adoption eras in chronological order. Valid model years are derived from them, so every year has an era.
ERAS = (
    Era("early", "Early Adoption (2000-2010)", 2000, 2010),
    Era("growth", "Growth Phase (2011-2015)", 2011, 2015),
    Era("mainstream", "Mainstream Entry (2016-2019)", 2016, 2019),
    Era("mass", "Mass Market (2020-2023)", 2020, 2023),
)
FIRST_MODEL_YEAR = ERAS[0].first_year
LAST_MODEL_YEAR = ERAS[-1].last_year
MODEL_YEARS = range(FIRST_MODEL_YEAR, LAST_MODEL_YEAR + 1)

# Drivetrain types. Free text maps to the first type whose marker it contains (case-insensitive).
BEV = VehicleType(
    1, "BEV", "Battery Electric Vehicle (BEV)", "Fully Electric", "battery"
)
PHEV = VehicleType(
    2, "PHEV", "Plug-in Hybrid Electric Vehicle (PHEV)", "Hybrid Electric", "plug-in"
)
VEHICLE_TYPES = (BEV, PHEV)

# Clean Alternative Fuel Vehicle (CAFV) statuses, with the phrases that the licensing office uses.
ELIGIBLE = Eligibility(1, "Clean Alternative Fuel Vehicle Eligible", "Eligible", "yes")
NOT_ELIGIBLE = Eligibility(
    2, "Not eligible due to low battery range", "Not Eligible", "no"
)
NOT_RESEARCHED = Eligibility(
    3,
    "Eligibility unknown as battery range has not been researched",
    "Unknown",
    "unknown",
)
ELIGIBILITIES = (ELIGIBLE, NOT_ELIGIBLE, NOT_RESEARCHED)
MIN_ELIGIBLE_MILES = 30

# Placeholder for addresses with no utility provider.
UNKNOWN_UTILITY = "Unknown"

# Full state names for the location dimension. Unmapped codes are used as-is.
STATE_NAMES = {
    "AZ": "Arizona",
    "CA": "California",
    "CO": "Colorado",
    "FL": "Florida",
    "GA": "Georgia",
    "HI": "Hawaii",
    "IL": "Illinois",
    "MA": "Massachusetts",
    "MD": "Maryland",
    "MN": "Minnesota",
    "NC": "North Carolina",
    "NJ": "New Jersey",
    "NV": "Nevada",
    "NY": "New York",
    "OH": "Ohio",
    "OR": "Oregon",
    "PA": "Pennsylvania",
    "TX": "Texas",
    "VA": "Virginia",
    "WA": "Washington",
}

# Chart labels for Washington's largest utilities, used when no short-name table is supplied.
DEFAULT_SHORT_NAMES = {
    "PUGET SOUND ENERGY INC": "Puget Sound Energy",
    "BONNEVILLE POWER ADMINISTRATION": "Bonneville Power Admin",
    "CITY OF SEATTLE - (WA)": "City of Seattle (WA)",
    "PACIFICORP": "PacifiCorp",
    "MODERN ELECTRIC WATER COMPANY": "Modern Electric Water",
    "PUD NO 1 OF CHELAN COUNTY": "PUD No 1 Chelan Cty",
    "PUD NO 2 OF GRANT COUNTY": "PUD No 2 Grant Cty",
    "AVISTA CORP": "Avista Corp",
    "PUD NO 1 OF DOUGLAS COUNTY": "PUD No 1 Douglas Cty",
}

# Tokens treated as missing values in raw extracts, as written by spreadsheets and pandas.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Change feed event types.
NEW, UPDATE, CANCEL = "new", "update", "cancel"
