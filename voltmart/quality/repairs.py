"""Suggested corrections for data errors that either pass through the load or cause it to drop rows."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, struct, when

from voltmart.concurrency import map_concurrently
from voltmart.functions.expressions import alias_columns
from voltmart.functions.measures import sum_if, sum_columns
from voltmart.functions.registration import known_range
from voltmart.functions.text import fold
from voltmart.operators.lookup import lookup
from voltmart.operators.quantiles import Histogram
from voltmart.operators.sizing import materialize_and_coalesce
from voltmart.operators.skew_join import skew_join
from voltmart.operators.tally import aggregate_registrations
from voltmart.schema import VEHICLE_ID
from voltmart.warehouse.cleaning import has_location
from voltmart.warehouse.dimensions import KEYED_DIMENSIONS

# The grouping columns of each peer group, from most to least specific.
_PEER_GROUPS = {
    "model_year": ["make", "model", "ev_type_code", "model_year"],
    "model": ["make", "model", "ev_type_code"],
    "make": ["make", "ev_type_code"],
    "type": ["ev_type_code"],
}


def find_duplicate_members(
    fact_df: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the redundant surrogate keys of duplicate dimension members, compared after text normalization.

    Key checks don't detect these duplicates, but they split a member's facts across keys. `surviving_key` is the
    member's smallest key and `fact_rows` is the number of facts to remap to it. Names and postal codes are
    compared with null-safe equality.
    """

    def find_redundant_keys(table: str) -> DataFrame:
        key_column = KEYED_DIMENSIONS[table].key
        member_keys = KEYED_DIMENSIONS[table].member_keys(dimensions[table])
        member_keys = skew_join(
            member_keys,
            member_keys.groupBy("member").agg(F.min(key_column).alias("surviving_key")),
            ["member"],
        )
        redundant_keys = (
            member_keys.where(col(key_column) > col("surviving_key"))
            .select(key_column, "surviving_key")
            .distinct()
        )
        return redundant_keys.join(
            fact_df.groupBy(key_column).count(), key_column, "left"
        ).selectExpr(
            f"'{table}' AS table_name",
            f"{key_column} AS surplus_key",
            "surviving_key",
            "zeroifnull(count) AS fact_rows",
        )

    return reduce(
        DataFrame.union,
        map_concurrently(
            fact_df.sparkSession, find_redundant_keys, dimensions
        ).values(),
    )


def find_range_outliers(
    fact_df: DataFrame, factor: float = 3.0, min_peers: int = 5
) -> DataFrame:
    """Return facts whose electric range is negative or differs from the peer median by a ratio of at least `factor`.

    A single outlier, such as a mistyped digit, can become its make's maximum range. `usual_range` is the median of
    the most specific peer group with at least `min_peers` known ranges. `compared_with` names that group: model
    year within the model, model, make or, as a fallback, vehicle type. This avoids flagging real improvements
    between model years while still checking rare models.
    """
    vehicle_columns = _PEER_GROUPS["model_year"]
    nonzero_ranges = fact_df.where("electric_range <> 0")
    counts = materialize_and_coalesce(
        aggregate_registrations(
            nonzero_ranges.withColumn("known", known_range()),
            [*vehicle_columns, "known"],
        )
    )
    medians = counts.select(*vehicle_columns).distinct()
    for peer_group, columns in _PEER_GROUPS.items():
        medians = medians.join(
            _peer_medians(counts, peer_group, 1 if peer_group == "type" else min_peers),
            columns,
            "left",
        )
    baselines = medians.withColumn(
        "peers", coalesce(*(f"by_{peer_group}" for peer_group in _PEER_GROUPS))
    )

    normalized = nonzero_ranges.withColumns(
        {"make": fold("make"), "model": fold("model")}
    )
    electric_range = col("electric_range")
    peer_median = col("usual_range")
    return (
        lookup(
            normalized, baselines.select(*vehicle_columns, "peers.*"), vehicle_columns
        )
        .where(
            (electric_range < 0)
            | (electric_range >= peer_median * factor)
            | (electric_range * factor <= peer_median)
        )
        .select(
            VEHICLE_ID,
            *vehicle_columns,
            "electric_range",
            "usual_range",
            "compared_with",
        )
    )


def _peer_medians(counts: DataFrame, peer_group: str, min_peers: int) -> DataFrame:
    columns = _PEER_GROUPS[peer_group]
    range_counts = (
        counts.where("known IS NOT NULL")
        .groupBy(*columns, "known")
        .agg(*sum_columns("registrations"))
    )
    histogram = Histogram(range_counts, "known", "registrations")
    median = struct(
        *alias_columns(
            usual_range=histogram.observed(0.5), compared_with=lit(peer_group)
        )
    ).alias(f"by_{peer_group}")
    medians = histogram.grouped(columns).agg(median, *sum_columns("registrations"))
    return medians.where(col("registrations") >= min_peers).drop("registrations")


def infer_postal_codes(clean_df: DataFrame) -> DataFrame:
    """Return the most common postal code for each city with rows dropped from the fact table for a missing code.

    `code_share` is that code's share of the city's remaining rows, so 1 means it is safe to impute. Both the code
    and its share are null if none of the city's rows has a postal code.
    """
    city_columns = ["state", "county", "city"]
    count_with_code = when(has_location(), col("registrations"))
    by_city = aggregate_registrations(clean_df, [*city_columns, "postal_code"]).groupBy(
        *city_columns
    )
    aggregations = alias_columns(
        lost_rows=sum_if(~has_location(), "registrations"),
        likely_postal_code=min_by(
            "postal_code", when(has_location(), struct(-count_with_code, "postal_code"))
        ),
        code_share=F.max(count_with_code) / F.sum(count_with_code),
    )
    return by_city.agg(*aggregations).where("lost_rows > 0")
