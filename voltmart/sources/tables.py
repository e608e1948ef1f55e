"""Schemas and readers for the input tables: Parquet files or folders named `<name>.parquet` in one data folder."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from voltmart.schema import (
    DIM_LOCATION,
    DIM_UTILITY,
    DIM_VEHICLE,
    FACT,
    RAW_COLUMNS,
    STAGING_SCHEMA,
)

STAGED_REGISTRATIONS = "staged_registrations"
RAW_REGISTRATIONS = "raw_registrations"
RAW_FILE_LINES = "raw_file_lines"
LOAD_FILE_LINES = "load_file_lines"
REGISTRATION_CHANGES = "registration_changes"
STORED_FACTS = "stored_facts"
STORED_VEHICLES = "stored_vehicles"
STORED_LOCATIONS = "stored_locations"
STORED_UTILITIES = "stored_utilities"
UTILITY_SHORT_NAMES = "utility_short_names"

# The star schema of an earlier load: warehouse table -> input table.
STORED_STAR = {
    FACT: STORED_FACTS,
    DIM_VEHICLE: STORED_VEHICLES,
    DIM_LOCATION: STORED_LOCATIONS,
    DIM_UTILITY: STORED_UTILITIES,
}
# Rows added by later loads, in tables with the same schemas.
LATER_STAR = {
    table: name.replace("stored_", "later_") for table, name in STORED_STAR.items()
}

LINES_SCHEMA = "file_name string, line_no bigint, line_text string"

INPUT_SCHEMAS = {
    STAGED_REGISTRATIONS: STAGING_SCHEMA,
    RAW_REGISTRATIONS: ", ".join(f"{name} string" for name in RAW_COLUMNS),
    RAW_FILE_LINES: LINES_SCHEMA,
    LOAD_FILE_LINES: LINES_SCHEMA,
    REGISTRATION_CHANGES: (
        "change_id bigint, change_kind string, changed_at timestamp, published_at timestamp, "
        + STAGING_SCHEMA
    ),
    STORED_FACTS: (
        "ev_fact_key bigint, vehicle_key bigint, location_key bigint, ev_type_key int, cafv_key int, "
        "utility_key bigint, date_key int, electric_range int, base_msrp int, "
        "legislative_district string, dol_vehicle_id bigint"
    ),
    STORED_VEHICLES: "vehicle_key bigint, make string, model string",
    STORED_LOCATIONS: "location_key bigint, city string, county string, state string, postal_code int",
    STORED_UTILITIES: "utility_key bigint, utility_name string",
    UTILITY_SHORT_NAMES: "utility_name string, short_name string",
}
INPUT_SCHEMAS |= {
    LATER_STAR[table]: INPUT_SCHEMAS[name] for table, name in STORED_STAR.items()
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, which also avoids a schema inference job."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STAGED_REGISTRATIONS)


def read_stored_dimensions(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the vehicle, location and utility dimensions of the earlier load, keyed by warehouse table name."""
    return {
        table: read_table(spark, data_dir, name)
        for table, name in STORED_STAR.items()
        if table != FACT
    }


def stream_parquet(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream existing and new Parquet files from `folder` using the schema of the named input table."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(str(folder))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream an input table directly from the data folder."""
    # A file stream requires a folder or a glob pattern; the glob also matches a single-file table.
    return stream_parquet(spark, table_path(data_dir, f"{{{name}}}"), name)


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which has a known size and needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
