"""Electric range and MSRP statistics. Values of 0 or less were not collected and are treated as unknown."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnotnull,
    isnull,
    lead,
    sequence,
    sqrt,
    try_divide,
)

from voltmart.domain import LAST_MODEL_YEAR
from voltmart.functions.expressions import alias_columns
from voltmart.functions.measures import sum_if, truncated_mean, weighted_sum
from voltmart.functions.registration import known_range
from voltmart.functions.text import fold
from voltmart.operators.lookup import lookup
from voltmart.operators.quantiles import Histogram
from voltmart.operators.tally import aggregate_registrations
from voltmart.schema import VEHICLE_ID


def compute_range_distribution(facts: DataFrame) -> DataFrame:
    """Compute the mean and exact quartiles of known ranges per model year and type."""
    keys = ["model_year", "ev_type_code"]
    histogram = Histogram(
        facts.groupBy(*keys, known_range().alias("miles")).count(), "miles", "count"
    )
    known_rows = sum_if(isnotnull("miles"), "count")
    return histogram.grouped(keys).agg(
        *alias_columns(
            known_rows=known_rows,
            unknown_rows=sum_if(isnull("miles"), "count"),
            mean_range=try_divide(weighted_sum("miles", "count"), known_rows),
            p25_range=histogram.interpolated(0.25),
            median_range=histogram.interpolated(0.5),
            p75_range=histogram.interpolated(0.75),
        )
    )


def compute_range_quantiles_by_utility(facts: DataFrame) -> DataFrame:
    """Compute the 10th, 50th and 90th percentiles of known ranges per utility and type, without interpolation."""
    keys = ["utility_name", "ev_type_code"]
    counts = aggregate_registrations(
        facts.where("electric_range > 0"), [*keys, "electric_range"]
    )
    histogram = Histogram(counts, "electric_range", "registrations")
    quantiles = {
        f"p{percent}_range": histogram.observed(percent / 100)
        for percent in (10, 50, 90)
    }
    return histogram.grouped(keys).agg(
        *alias_columns(known_rows=F.sum("registrations"), **quantiles)
    )


def compute_price_range_stats(facts: DataFrame) -> DataFrame:
    """Compute mean and median price, price per mile and the price-range correlation per make and type."""
    keys = ["make", "ev_type_code"]
    counts = aggregate_registrations(
        facts.where("base_msrp > 0 AND electric_range > 0"),
        [*keys, "base_msrp", "electric_range"],
    )
    window = Window.partitionBy(*keys)

    def weighted_total(value: Column | str) -> Column:
        return weighted_sum(value, "registrations")

    # Subtract the group minimum before centering so that constant values have deviations of exactly 0.
    source_columns = {"price": "base_msrp", "miles": "electric_range"}
    shifted = counts.withColumns(
        {
            name: col(source) - F.min(source).over(window)
            for name, source in source_columns.items()
        }
    )
    centered = shifted.withColumns(
        {
            name: col(name)
            - weighted_total(name).over(window) / F.sum("registrations").over(window)
            for name in source_columns
        }
    )
    histogram = Histogram(centered, "base_msrp", "registrations")
    price, miles = col("price"), col("miles")
    return histogram.grouped(keys).agg(
        *alias_columns(
            priced_rows=F.sum("registrations"),
            mean_msrp=weighted_total("base_msrp") / F.sum("registrations"),
            median_msrp=histogram.interpolated(0.5),
            msrp_per_mile=weighted_total("base_msrp")
            / weighted_total("electric_range"),
            price_range_corr=try_divide(
                weighted_total(price * miles),
                sqrt(weighted_total(price**2) * weighted_total(miles**2)),
            ),
        )
    )


def forward_fill_range(facts: DataFrame) -> DataFrame:
    """Impute each unknown range with the vehicle's mean range in the latest known model year up to the row's own.

    Each year with a known range is exploded to cover the years until the next known one. This turns the
    as-of join into an equi-join against a lookup table with one row per make, model, type and year.
    """
    vehicle_keys = ["make", "model", "ev_type_code"]
    known_ranges = aggregate_registrations(
        facts.where("electric_range > 0"),
        [*vehicle_keys, "model_year"],
        miles=F.sum("electric_range"),
    )
    next_year = lead("model_year", 1, LAST_MODEL_YEAR + 1).over(
        Window.partitionBy(*vehicle_keys).orderBy("model_year")
    )
    range_lookup = known_ranges.withColumn("last_year", next_year - 1).select(
        *vehicle_keys,
        *alias_columns(
            source_year=col("model_year"),
            filled_range=truncated_mean("miles", "registrations").cast("int"),
            model_year=explode(sequence("model_year", "last_year")),
        ),
    )
    unknown_ranges = facts.where(known_range().isNull()).withColumns(
        {"make": fold("make"), "model": fold("model")}
    )
    filled = lookup(unknown_ranges, range_lookup, [*vehicle_keys, "model_year"], "left")
    return filled.select(
        VEHICLE_ID, *vehicle_keys, "model_year", "source_year", "filled_range"
    )
