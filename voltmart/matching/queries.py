"""Entry points that run the matching jobs on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from voltmart.matching.companies import resolve_companies
from voltmart.matching.places import market_areas
from voltmart.matching.providers import provider_coverage, provider_networks
from voltmart.matching.spellings import model_spellings, spelling_groups
from voltmart.matching.vehicles import select_most_complete_rows
from voltmart.sources.tables import (
    RAW_REGISTRATIONS,
    UTILITY_SHORT_NAMES,
    read_staged,
    read_table,
)
from voltmart.warehouse.cleaning import clean_rows, read_fact_rows, with_lookup_values


def all_providers_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vehicles per listed power provider, including those missed by keeping only the first provider."""
    return provider_coverage(read_table(spark, data_dir, RAW_REGISTRATIONS))


def utility_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group power providers into networks connected by shared service addresses."""
    return provider_networks(read_table(spark, data_dir, RAW_REGISTRATIONS))


def postal_market_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cities into the smallest market areas that do not split a postal code."""
    return market_areas(read_fact_rows(spark, data_dir))


def city_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each city spelling to its canonical spelling within the county."""
    return spelling_groups(read_fact_rows(spark, data_dir), ["state", "county"], "city")


def model_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each model spelling to its canonical spelling within the make."""
    return model_spellings(read_fact_rows(spark, data_dir))


def resolve_utility_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each member of the utility dimension to its canonical company."""
    cleaned_df = with_lookup_values(clean_rows(read_staged(spark, data_dir)))
    return resolve_companies(
        cleaned_df, read_table(spark, data_dir, UTILITY_SHORT_NAMES)
    )


def dedupe_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the staging table, keeping the most complete row for each vehicle."""
    return select_most_complete_rows(read_staged(spark, data_dir))
