"""Ranked, aggregated and long-format tables, ready for use in any plotting tool.

Each chart builder takes the result of one analysis. The unpartitioned windows here are safe because
their input is always a top-k list or one row per era or status.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_number,
    lit,
    row_number,
    try_divide,
)

from voltmart.domain import BEV, DEFAULT_SHORT_NAMES, ERAS, PHEV, Eras
from voltmart.functions.measures import mean_of_means, sum_columns
from voltmart.functions.registration import era_position
from voltmart.functions.text import fold
from voltmart.reports.analyses import (
    ADOPTION_BY_ERA,
    BEV_PHEV_BY_YEAR,
    CAFV_ELIGIBILITY_BY_TYPE,
    REGISTRATIONS_BY_MAKE,
    TOP_COUNTIES,
    TOP_UTILITIES,
    Analysis,
)
from voltmart.sources.tables import (
    INPUT_SCHEMAS,
    UTILITY_SHORT_NAMES,
    create_literal_table,
)

_CHART_COLUMN_RENAMES = {
    "avg_electric_range": "avg_range",
    "max_electric_range": "max_range",
    "ev_type_code": "ev_type",
    "cafv_short_label": "cafv_label",
}


def prepare_chart_tables(
    results: Mapping[Analysis, DataFrame], short_names: DataFrame, eras: Eras
) -> dict[str, DataFrame]:
    """Build all seven chart tables, keyed by name."""
    return {
        "chart_top_makes": build_top_makes_chart(results[REGISTRATIONS_BY_MAKE]),
        "chart_year_series": build_year_trend_chart(results[BEV_PHEV_BY_YEAR]),
        "chart_county_types": build_county_ev_type_chart(results[TOP_COUNTIES]),
        "chart_eligibility": build_eligibility_chart(results[CAFV_ELIGIBILITY_BY_TYPE]),
        "chart_utility_types": build_utility_ev_type_chart(
            results[TOP_UTILITIES], short_names
        ),
        "chart_era_summary": build_era_summary_chart(results[ADOPTION_BY_ERA], eras),
        "chart_era_types": build_era_ev_type_chart(results[ADOPTION_BY_ERA], eras),
    }


def build_top_makes_chart(by_make: DataFrame, top_n: int = 10) -> DataFrame:
    """Select the top makes by registrations, then scale their average range to the count axis."""
    top_makes = by_make.orderBy(*REGISTRATIONS_BY_MAKE.order()).limit(top_n)
    return _with_scaled_range(_with_chart_position(top_makes, REGISTRATIONS_BY_MAKE))


def build_year_trend_chart(by_year: DataFrame) -> DataFrame:
    """Return the trend by model year and vehicle type. Years without registrations are not filled in."""
    return by_year.withColumnsRenamed(_CHART_COLUMN_RENAMES)


def build_county_ev_type_chart(top_counties: DataFrame) -> DataFrame:
    """Return a BEV and a PHEV row per county for stacked bars. The state disambiguates same-named counties."""
    return _unpivot_ev_types(
        _with_chart_position(top_counties, TOP_COUNTIES), "county", "state"
    )


def build_eligibility_chart(by_eligibility: DataFrame) -> DataFrame:
    """One bar per type and status, with a label such as 'BEV — Eligible' and a count such as '12,345'."""
    return _with_chart_position(by_eligibility, CAFV_ELIGIBILITY_BY_TYPE).select(
        "ev_type",
        "cafv_label",
        "is_eligible",
        "registrations",
        "avg_range",
        concat("ev_type", lit(" — "), "cafv_label").alias("bar_label"),
        format_number("registrations", 0).alias("registrations_label"),
        "chart_position",
    )


def build_utility_ev_type_chart(
    top_utilities: DataFrame, short_names: DataFrame
) -> DataFrame:
    """Return a BEV and a PHEV row per utility, using its short name if any. The join is on name, not rank."""
    name_lookup = short_names.groupBy(fold("utility_name").alias("_name")).agg(
        F.min("short_name").alias("short")
    )
    ranked = _with_chart_position(top_utilities, TOP_UTILITIES).withColumn(
        "_name", fold("utility_label")
    )
    labelled = ranked.join(name_lookup, "_name", "left").withColumn(
        "utility_short", coalesce("short", "utility_label")
    )
    return _unpivot_ev_types(labelled, "utility_short")


def build_era_summary_chart(
    by_era_and_decade: DataFrame, eras: Eras = ERAS
) -> DataFrame:
    """Aggregate to one row per era. Its average range is the unweighted mean of the per-decade averages."""
    by_era = by_era_and_decade.groupBy("ev_era").agg(
        *sum_columns("registrations"),
        mean_of_means("avg_electric_range").alias("avg_range"),
        *sum_columns("bev_count", "phev_count"),
    )
    return _with_scaled_range(
        by_era.withColumn("chart_position", era_position("ev_era", eras))
    )


def build_era_ev_type_chart(
    by_era_and_decade: DataFrame, eras: Eras = ERAS
) -> DataFrame:
    """Return a BEV and a PHEV row per era, summed across decades and including zero counts."""
    return _unpivot_ev_types(build_era_summary_chart(by_era_and_decade, eras), "ev_era")


def build_default_short_names(spark: SparkSession) -> DataFrame:
    return create_literal_table(
        spark, DEFAULT_SHORT_NAMES.items(), INPUT_SCHEMAS[UTILITY_SHORT_NAMES]
    )


def _with_chart_position(result: DataFrame, analysis: Analysis) -> DataFrame:
    position = row_number().over(Window.orderBy(*analysis.order()))
    return result.withColumn("chart_position", position).withColumnsRenamed(
        _CHART_COLUMN_RENAMES
    )


def _with_scaled_range(df: DataFrame) -> DataFrame:
    """Add the average range, scaled so its maximum equals the maximum count; null if the maximum range is 0."""
    global_window = Window.partitionBy()
    numerator = col("avg_range").cast("double") * F.max("registrations").over(
        global_window
    )
    return df.withColumn(
        "scaled_avg_range",
        try_divide(numerator, F.max("avg_range").over(global_window)),
    )


def _unpivot_ev_types(df: DataFrame, *label_columns: str) -> DataFrame:
    count_columns = [
        col("bev_count").alias(BEV.code),
        col("phev_count").alias(PHEV.code),
    ]
    unpivoted = df.unpivot(
        [*label_columns, "chart_position"], count_columns, "ev_type", "registrations"
    )
    return unpivoted.select(
        *label_columns, "ev_type", "registrations", "chart_position"
    )
