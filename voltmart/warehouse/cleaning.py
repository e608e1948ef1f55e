"""Validation and cleaning of staged rows before they are loaded into the warehouse."""

from collections.abc import Sequence
from functools import cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, isnotnull, trim, when

from voltmart.domain import ERAS, Eras
from voltmart.functions.expressions import alias_columns
from voltmart.functions.registration import (
    cafv_key,
    date_key,
    ev_type_code,
    ev_type_key,
    ev_type_name,
    is_in_eras,
    utility_or_unknown,
)
from voltmart.functions.text import is_filled, null_to_empty
from voltmart.schema import CLEAN, FACT, STAGING_COLUMNS
from voltmart.sources.tables import read_staged


def clean_rows(
    staging_df: DataFrame, keep: Sequence[str] = (), eras: Eras = ERAS
) -> DataFrame:
    """Filter out invalid rows, trim text, standardise the vehicle type and add the date key.

    Duplicates are preserved, as are zeros in range and price, which mean "not collected". Columns outside
    the staging schema are dropped unless listed in `keep`.
    """
    return staging_df.where(is_clean(eras)).select(*keep, *_clean_columns())


def with_lookup_values(clean_df: DataFrame) -> DataFrame:
    """Add the dimension lookup columns: the utility name, the EV type code and the rule-derived keys."""
    return clean_df.select("*", *_lookup_columns())


def fact_rows(
    staging_df: DataFrame, keep: Sequence[str] = (), eras: Eras = ERAS
) -> DataFrame:
    """Build fact rows with natural keys in place of surrogate keys.

    Use this for analyses that don't need surrogate keys: it takes one scan, with no join or shuffle.
    """
    return with_lookup_values(clean_rows(staging_df.where(has_location()), keep, eras))


def read_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged registrations in `data_dir` and apply `fact_rows`."""
    return fact_rows(read_staged(spark, data_dir))


def get_dropped_rows(staging_df: DataFrame, eras: Eras = ERAS) -> DataFrame:
    """Return staged rows excluded from the fact table, with all failed rules and the stage that dropped them."""
    rules = {**_validation_rules(eras), "postal_code": has_location()}
    failed_rules = (
        when(~condition.eqNullSafe(True), name) for name, condition in rules.items()
    )
    return staging_df.where(~is_valid_fact(eras).eqNullSafe(True)).select(
        when(is_clean(eras), FACT).otherwise(CLEAN).alias("dropped_at"),
        concat_ws(",", *failed_rules).alias("reasons"),
        *STAGING_COLUMNS,
    )


@cache
def is_clean(eras: Eras = ERAS) -> Column:
    """Return a predicate for staged rows that pass all validation rules of the clean table."""
    return reduce(and_, _validation_rules(eras).values())


def is_valid_fact(eras: Eras = ERAS) -> Column:
    """Return a predicate for staged rows that qualify for the fact table."""
    return is_clean(eras) & has_location()


def has_location() -> Column:
    """Check for a postal code. A row without one can be clean, but matches no location and so produces no fact."""
    return isnotnull("postal_code")


# Building a Column costs one JVM call per expression node, so cache the expressions that every query uses.
@cache
def _validation_rules(eras: Eras) -> dict[str, Column]:
    return {
        "model_year": is_in_eras("model_year", eras),
        **{name: is_filled(name) for name in ("make", "model", "county", "city")},
        "state": isnotnull("state"),
        "electric_vehicle_type": ev_type_key("electric_vehicle_type").isNotNull(),
    }


@cache
def _clean_columns() -> list[Column]:
    return alias_columns(
        vin=col("vin"),
        county=trim("county"),
        city=trim("city"),
        state=trim("state"),
        postal_code=col("postal_code"),
        model_year=col("model_year"),
        model_year_date_key=date_key("model_year"),
        make=trim("make"),
        model=trim("model"),
        electric_vehicle_type=ev_type_name(ev_type_key("electric_vehicle_type")),
        cafv_eligibility=trim("cafv_eligibility"),
        electric_range=col("electric_range"),
        base_msrp=col("base_msrp"),
        legislative_district=trim("legislative_district"),
        dol_vehicle_id=col("dol_vehicle_id"),
        electric_utility_clean=null_to_empty(trim("electric_utility")),
    )


@cache
def _lookup_columns() -> list[Column]:
    type_key = ev_type_key("electric_vehicle_type")
    return alias_columns(
        utility_name=utility_or_unknown("electric_utility_clean"),
        ev_type_key=type_key,
        ev_type_code=ev_type_code(type_key),
        cafv_key=cafv_key("cafv_eligibility"),
        date_key=col("model_year_date_key"),
    )
