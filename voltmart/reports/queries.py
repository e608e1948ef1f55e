"""Entry points that build the standard analyses, exports and chart tables from the tables in a data directory."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from voltmart.plans.publish import (
    build_charts,
    export_analyses,
    export_analysis,
    read_export,
    result_path,
)
from voltmart.plans.refresh import Refresh
from voltmart.reports import analyses, charts
from voltmart.reports.analyses import Analysis
from voltmart.reports.rollups import build_adoption_cube, build_geography_rollup
from voltmart.sources.csv_files import read_result_lines, restore_extract
from voltmart.sources.scratch import scratch_folder, temporary_folder
from voltmart.sources.store import TableStore
from voltmart.sources.tables import (
    RAW_REGISTRATIONS,
    UTILITY_SHORT_NAMES,
    read_staged,
    read_table,
)
from voltmart.warehouse.cleaning import read_fact_rows
from voltmart.warehouse.star import Star


def registrations_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registration count, average range and maximum range per make, by descending count."""
    return _run_and_export_analysis(spark, data_dir, analyses.REGISTRATIONS_BY_MAKE)


def bev_phev_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registration count and average range per model year and vehicle type."""
    return _run_and_export_analysis(spark, data_dir, analyses.BEV_PHEV_BY_YEAR)


def top_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 counties by registration count, split by vehicle type."""
    return _run_and_export_analysis(spark, data_dir, analyses.TOP_COUNTIES)


def cafv_eligibility_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registration count and average range per vehicle type and CAFV eligibility status."""
    return _run_and_export_analysis(spark, data_dir, analyses.CAFV_ELIGIBILITY_BY_TYPE)


def top_utilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 electric utilities by registration count, split by vehicle type."""
    return _run_and_export_analysis(spark, data_dir, analyses.TOP_UTILITIES)


def adoption_by_era(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registration count and average range per adoption era and decade, split by vehicle type."""
    return _run_and_export_analysis(spark, data_dir, analyses.ADOPTION_BY_ERA)


def export_analysis_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all six analyses and return every line of the result files."""
    results_dir = _export_all(spark, data_dir)
    lines = read_result_lines(
        spark, [result_path(results_dir, analysis) for analysis in analyses.ANALYSES]
    )
    names_by_file = {
        analysis.file_name: analysis.name for analysis in analyses.ANALYSES
    }
    return lines.replace(names_by_file, subset="file_name").withColumnRenamed(
        "file_name", "result_name"
    )


def chart_top_makes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 makes, with average range scaled to the count axis."""
    return charts.build_top_makes_chart(
        _run_analysis(spark, data_dir, analyses.REGISTRATIONS_BY_MAKE)
    )


def chart_year_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the trend by model year and vehicle type, then read it back as a typed series."""
    analysis = analyses.BEV_PHEV_BY_YEAR
    results_dir = scratch_folder(spark)
    export_analysis(_build_star(spark, data_dir, analysis), analysis, results_dir)
    return charts.build_year_trend_chart(read_export(spark, results_dir, analysis))


def chart_county_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 counties in long format: one row per county and vehicle type."""
    return charts.build_county_ev_type_chart(
        _run_analysis(spark, data_dir, analyses.TOP_COUNTIES)
    )


def chart_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one labelled bar chart row per vehicle type and CAFV eligibility status."""
    return charts.build_eligibility_chart(
        _run_analysis(spark, data_dir, analyses.CAFV_ELIGIBILITY_BY_TYPE)
    )


def chart_utility_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 utilities with their short names: one row per utility and vehicle type."""
    short_names = read_table(spark, data_dir, UTILITY_SHORT_NAMES)
    return charts.build_utility_ev_type_chart(
        _run_analysis(spark, data_dir, analyses.TOP_UTILITIES), short_names
    )


def chart_era_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per era, with average range scaled to the count axis."""
    return charts.build_era_summary_chart(
        _run_analysis(spark, data_dir, analyses.ADOPTION_BY_ERA)
    )


def chart_era_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return era totals in long format: one row per era and vehicle type."""
    return charts.build_era_ev_type_chart(
        _run_analysis(spark, data_dir, analyses.ADOPTION_BY_ERA)
    )


def build_chart_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the seven chart tables from the result files and return each one's row count and total registrations."""
    store = TableStore.temporary(spark)
    build_charts(
        _export_all(spark, data_dir),
        store,
        read_table(spark, data_dir, UTILITY_SHORT_NAMES),
    )
    snapshot = store.current()
    summaries = (
        snapshot.read(name)
        .coalesce(1)
        .agg(
            lit(name).alias("chart_table"),
            count("*").alias("row_count"),
            zeroifnull(F.sum("registrations")).alias("registrations"),
        )
        for name in snapshot.names()
    )
    return reduce(DataFrame.union, summaries)


def refresh_from_raw_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh from the raw CSV extract and return the registrations-by-make result."""
    short_names = read_table(spark, data_dir, UTILITY_SHORT_NAMES)
    with temporary_folder(spark) as temp_dir:
        multiline = restore_extract(
            read_table(spark, data_dir, RAW_REGISTRATIONS), f"{temp_dir}/extract"
        )
        refresh = Refresh(
            spark, f"{temp_dir}/extract", scratch_folder(spark), short_names, multiline
        )
        refresh.run()
    return read_export(spark, refresh.results_dir, analyses.REGISTRATIONS_BY_MAKE)


def adoption_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registration counts and average range by make, state, era and eligibility, with all subtotals."""
    return build_adoption_cube(read_fact_rows(spark, data_dir))


def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registration counts overall and by state, county and city, with each area's share of its parent."""
    return build_geography_rollup(read_fact_rows(spark, data_dir))


def _build_star(spark: SparkSession, data_dir: str, analysis: Analysis) -> Star:
    return Star.from_staging(read_staged(spark, data_dir), analysis.dimensions)


def _run_analysis(spark: SparkSession, data_dir: str, analysis: Analysis) -> DataFrame:
    return analysis.run(_build_star(spark, data_dir, analysis))


def _run_and_export_analysis(
    spark: SparkSession, data_dir: str, analysis: Analysis
) -> DataFrame:
    return export_analysis(
        _build_star(spark, data_dir, analysis), analysis, scratch_folder(spark)
    )


def _export_all(spark: SparkSession, data_dir: str) -> str:
    results_dir = scratch_folder(spark)
    export_analyses(Star.from_staging(read_staged(spark, data_dir)), results_dir)
    return results_dir
