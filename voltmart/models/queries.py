"""Entry points that fit the models to the staged registrations in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from voltmart.models.effects import range_effects
from voltmart.models.growth import next_year_forecast, saturation_curves
from voltmart.models.predictions import (
    battery_propensity,
    eligibility_model,
    range_model,
)
from voltmart.models.segments import postal_segments
from voltmart.warehouse.cleaning import read_fact_rows


def predict_electric_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the range for each make, model, type and year, including those with no known range."""
    return range_model(read_fact_rows(spark, data_dir)).rows


def predict_unknown_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the clean-fuel eligibility probability per make, model, type and year, including undecided ones."""
    return eligibility_model(read_fact_rows(spark, data_dir)).rows


def bev_propensity_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the BEV probability per county, provider and year, smoothed for small groups."""
    return battery_propensity(read_fact_rows(spark, data_dir)).rows


def range_driver_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the range effect in miles of each make, type, year, state and provider, controlling for the others."""
    return range_effects(read_fact_rows(spark, data_dir))


def cluster_postal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster postal codes into five market segments by fleet composition."""
    return postal_segments(read_fact_rows(spark, data_dir))


def county_adoption_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each county's recent annual growth and forecast its registrations for the next model year."""
    return next_year_forecast(read_fact_rows(spark, data_dir))


def adoption_saturation_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the saturation year and fleet size for each county and provider."""
    return saturation_curves(read_fact_rows(spark, data_dir))
