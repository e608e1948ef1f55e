"""Market analyses by make, region and year. Window functions run on aggregated counts, never on fact rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    lag,
    lit,
    map_from_entries,
    rank,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
)

from voltmart.domain import ELIGIBLE, ERAS, NOT_ELIGIBLE, NOT_RESEARCHED
from voltmart.functions.expressions import alias_columns
from voltmart.functions.measures import sum_columns
from voltmart.functions.text import empty_to_null
from voltmart.operators.materialize import materialize, materialize_with_aggregates
from voltmart.operators.tally import aggregate_registrations

COUNTY_KEYS = ["state", "county"]


def compute_make_shares(facts: DataFrame) -> DataFrame:
    """Compute each make's market share and rank per model year, along with its previous year's share.

    The previous share is 0 if only other makes were registered that year, and null if the year has no registrations.
    """
    counts, stats = materialize_with_aggregates(
        aggregate_registrations(facts, ["model_year", "make"]),
        years=collect_set("model_year"),
    )
    year_window = Window.partitionBy("model_year")
    shares = counts.withColumns(
        {
            "year_share": col("registrations")
            / F.sum("registrations").over(year_window),
            "share_rank": rank().over(year_window.orderBy(desc("registrations"))),
        }
    )
    previous_year_window = (
        Window.partitionBy("make").orderBy("model_year").rangeBetween(-1, -1)
    )
    previous_share = coalesce(F.max("year_share").over(previous_year_window), lit(0.0))
    return shares.withColumn(
        "previous_share",
        when((col("model_year") - 1).isin(*stats["years"]), previous_share),
    )


def build_county_time_series(facts: DataFrame) -> DataFrame:
    """Build a gap-filled registration series per county, from its first model year to the latest in the dataset."""
    counts, stats = materialize_with_aggregates(
        aggregate_registrations(facts, [*COUNTY_KEYS, "model_year"]),
        last=F.max("model_year"),
    )
    counties = counts.groupBy(*COUNTY_KEYS).agg(
        F.min("model_year").alias("first_year"),
        map_from_entries(collect_list(struct("model_year", "registrations"))).alias(
            "by_year"
        ),
    )
    years = explode(sequence("first_year", lit(stats["last"]).cast("int")))
    series = counties.withColumn("model_year", years).selectExpr(
        *COUNTY_KEYS,
        "model_year",
        "zeroifnull(try_element_at(by_year, model_year)) AS registrations",
    )
    county_window = Window.partitionBy(*COUNTY_KEYS).orderBy("model_year")
    return series.withColumns(
        {
            "cumulative_registrations": F.sum("registrations").over(county_window),
            "growth_factor": try_divide(
                "registrations", lag("registrations").over(county_window)
            ),
        }
    )


def get_top_models(facts: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each county's most registered models. A location quotient of 2 means twice the overall share."""
    model_keys = ["make", "model"]
    counts, totals = materialize_with_aggregates(
        aggregate_registrations(facts, [*COUNTY_KEYS, *model_keys]),
        rows=F.sum("registrations"),
    )
    rank_window = Window.partitionBy(*COUNTY_KEYS).orderBy(
        desc("registrations"), *model_keys
    )
    top_models = counts.withColumn("model_rank", row_number().over(rank_window)).where(
        col("model_rank") <= top_n
    )
    county_totals = counts.groupBy(*COUNTY_KEYS).agg(
        F.sum("registrations").alias("county_rows")
    )
    model_totals = counts.groupBy(*model_keys).agg(
        F.sum("registrations").alias("model_rows")
    )
    share = expr("registrations / county_rows")
    quotient = share / (col("model_rows") / lit(totals["rows"]))
    return (
        top_models.join(county_totals, COUNTY_KEYS)
        .join(model_totals, model_keys)
        .select(
            *COUNTY_KEYS,
            "model_rank",
            *model_keys,
            "registrations",
            *alias_columns(county_share=share, location_quotient=quotient),
        )
    )


def build_utility_profiles(facts: DataFrame) -> DataFrame:
    """Summarize each utility's registrations by era, county count, top make and Herfindahl index of makes."""
    era_counts = {
        f"{era.short_name}_count": count_if(
            col("model_year").between(era.first_year, era.last_year)
        )
        for era in ERAS
    }
    counts = materialize(
        aggregate_registrations(
            facts, ["utility_name", *COUNTY_KEYS, "make"], **era_counts
        )
    )
    county_coverage = counts.groupBy("utility_name").agg(
        count_distinct(*COUNTY_KEYS).alias("counties")
    )
    make_counts = counts.groupBy("utility_name", "make").agg(
        *sum_columns("registrations", *era_counts)
    )
    fleet_stats = make_counts.groupBy("utility_name").agg(
        *sum_columns("registrations", *era_counts),
        expr("min_by(make, struct(-registrations, make)) AS top_make"),
        expr(
            "sum(pow(registrations, 2)) / pow(sum(registrations), 2) AS make_concentration"
        ),
    )
    return fleet_stats.join(county_coverage, "utility_name").select(
        "utility_name",
        "registrations",
        *era_counts,
        "counties",
        "top_make",
        "make_concentration",
    )


def summarize_eligibility_by_district(facts: DataFrame) -> DataFrame:
    """Count registrations by CAFV status per legislative district. The share excludes unknown and unlisted statuses."""
    status = col("cafv_key")
    districts = aggregate_registrations(
        facts.withColumn("legislative_district", empty_to_null("legislative_district")),
        ["state", "legislative_district"],
        eligible_count=count_if(status == ELIGIBLE.key),
        not_eligible_count=count_if(status == NOT_ELIGIBLE.key),
        unknown_count=count_if(status == NOT_RESEARCHED.key),
        unlisted_count=count_if(status.isNull()),
    )
    return districts.withColumn(
        "eligible_share",
        expr("try_divide(eligible_count, eligible_count + not_eligible_count)"),
    )
