"""The registration record schema (columns, types and widths) and the warehouse table names."""

from typing import NamedTuple


class Field(NamedTuple):
    name: str
    type: str
    width: int | None = None

    @property
    def is_text(self) -> bool:
        return self.type == "string"


# Registration fields in file order. The width is a string's maximum length in characters.
STAGING_FIELDS = (
    Field("vin", "string", 10),
    Field("county", "string", 100),
    Field("city", "string", 100),
    Field("state", "string", 5),
    Field("postal_code", "int"),
    Field("model_year", "int"),
    Field("make", "string", 100),
    Field("model", "string", 100),
    Field("electric_vehicle_type", "string", 100),
    Field("cafv_eligibility", "string", 100),
    Field("electric_range", "int"),
    Field("base_msrp", "int"),
    Field("legislative_district", "string", 10),
    Field("dol_vehicle_id", "bigint"),
    Field("electric_utility", "string", 300),
)
STAGING_COLUMNS = tuple(field.name for field in STAGING_FIELDS)
TEXT_COLUMNS = tuple(field.name for field in STAGING_FIELDS if field.is_text)
NUMERIC_COLUMNS = tuple(field.name for field in STAGING_FIELDS if not field.is_text)
STAGING_SCHEMA = ", ".join(f"{field.name} {field.type}" for field in STAGING_FIELDS)

# Utility names have a shorter maximum length in the clean table and downstream than in staging.
CLEAN_UTILITY_WIDTH = 200

# Raw extract columns that the warehouse does not load: column name -> CSV header.
UNLOADED_COLUMNS = {
    "vehicle_location": "Vehicle Location",
    "census_tract_2020": "2020 Census Tract",
}
RAW_COLUMNS = (
    *STAGING_COLUMNS[:-1],
    "vehicle_location",
    "electric_utility",
    "census_tract_2020",
)

VEHICLE_ID = "dol_vehicle_id"

STAGING = "staging"
QUARANTINE = "quarantine"
CLEAN = "clean"
DIM_VEHICLE = "dim_vehicle"
DIM_LOCATION = "dim_location"
DIM_UTILITY = "dim_utility"
DIM_DATE = "dim_date"
DIM_EV_TYPE = "dim_ev_type"
DIM_CAFV = "dim_cafv"
FACT = "fact"

# Each dimension's key has the same name in the dimension and in the fact table.
DIMENSION_KEYS = {
    DIM_VEHICLE: "vehicle_key",
    DIM_LOCATION: "location_key",
    DIM_EV_TYPE: "ev_type_key",
    DIM_CAFV: "cafv_key",
    DIM_UTILITY: "utility_key",
    DIM_DATE: "date_key",
}
PRIMARY_KEYS = {CLEAN: "clean_id", **DIMENSION_KEYS, FACT: "ev_fact_key"}
FACT_MEASURES = ("electric_range", "base_msrp", "legislative_district", VEHICLE_ID)
