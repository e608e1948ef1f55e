"""Entry points that run the additional analyses on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from voltmart.insights import associations, estimates, geography, market, ranges
from voltmart.sources.tables import RAW_REGISTRATIONS, read_table
from voltmart.warehouse.cleaning import read_fact_rows


def make_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each make's market share and rank per model year, along with its previous year's share."""
    return market.compute_make_shares(read_fact_rows(spark, data_dir))


def county_growth_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled yearly series per county, with running total and year-over-year growth."""
    return market.build_county_time_series(read_fact_rows(spark, data_dir))


def top_models_per_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each county's three most registered models and their location quotients."""
    return market.get_top_models(read_fact_rows(spark, data_dir))


def utility_fleet_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each utility's fleet size, county coverage and make concentration."""
    return market.build_utility_profiles(read_fact_rows(spark, data_dir))


def district_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registrations by clean-fuel (CAFV) eligibility status per legislative district."""
    return market.summarize_eligibility_by_district(read_fact_rows(spark, data_dir))


def known_range_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and quartiles of range per model year and type, excluding unknown (zero) ranges."""
    return ranges.compute_range_distribution(read_fact_rows(spark, data_dir))


def approx_range_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10th, 50th and 90th percentiles of range per utility and type."""
    return ranges.compute_range_quantiles_by_utility(read_fact_rows(spark, data_dir))


def price_range_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return MSRP statistics and the correlation between price and range, per make and type."""
    return ranges.compute_price_range_stats(read_fact_rows(spark, data_dir))


def fill_unknown_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill unknown ranges across model years for each make, model and type."""
    return ranges.forward_fill_range(read_fact_rows(spark, data_dir))


def type_association_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how strongly make, location, utility and year are each associated with vehicle type."""
    return associations.compute_type_association(read_fact_rows(spark, data_dir))


def range_variance_explained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of range variance explained by each of make, location, utility and year."""
    return associations.compute_explained_range_variance(
        read_fact_rows(spark, data_dir)
    )


def adoption_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return association rules that predict vehicle type from make, state, utility and model year."""
    return associations.mine_type_association_rules(read_fact_rows(spark, data_dir))


def registration_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registrations in each 1/8-degree grid cell and in the 3x3 block centered on it."""
    return geography.build_density_grid(read_table(spark, data_dir, RAW_REGISTRATIONS))


def census_tract_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank census tracts by registrations within their county."""
    return geography.rank_census_tracts(read_table(spark, data_dir, RAW_REGISTRATIONS))


def approx_distinct_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vehicles and VIN prefixes per county, per state and overall."""
    return estimates.estimate_distinct_vehicles(read_fact_rows(spark, data_dir))


def approx_frequent_city_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city and model combinations that account for at least 0.1% of all registrations."""
    return estimates.find_frequent_city_models(read_fact_rows(spark, data_dir))


def stratified_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 100 registrations per model year and type, with sampling weights, for manual review."""
    return estimates.draw_audit_sample(read_fact_rows(spark, data_dir))
