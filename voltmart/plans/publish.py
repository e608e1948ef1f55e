"""Jobs that export the analyses as CSV files and build chart tables from those files."""

from pyspark.sql import DataFrame, SparkSession

from voltmart.concurrency import map_concurrently
from voltmart.domain import Eras
from voltmart.operators.materialize import materialize
from voltmart.reports.analyses import ANALYSES, Analysis
from voltmart.reports.charts import prepare_chart_tables, build_default_short_names
from voltmart.sources.csv_files import read_result, write_result
from voltmart.sources.store import Transaction, TableStore
from voltmart.warehouse.eras import get_warehouse_eras
from voltmart.warehouse.star import Star


def export_analysis(star: Star, analysis: Analysis, results_dir: str) -> DataFrame:
    """Write one analysis as a sorted, headerless CSV file and return its rows."""
    result = materialize(analysis.run(star))
    write_result(result, result_path(results_dir, analysis))
    return result


def export_analyses(star: Star, results_dir: str) -> dict[Analysis, DataFrame]:
    """Export all six analyses from a single scan of the fact table, overwriting any previous export."""
    spark, star = star.fact.sparkSession, star.with_totals(
        analysis.dimensions for analysis in ANALYSES
    )
    return map_concurrently(
        spark, lambda analysis: export_analysis(star, analysis, results_dir), ANALYSES
    )


def result_path(results_dir: str, analysis: Analysis) -> str:
    return f"{results_dir}/{analysis.file_name}"


def read_export(spark: SparkSession, results_dir: str, analysis: Analysis) -> DataFrame:
    """Read an exported analysis using its schema."""
    return read_result(spark, result_path(results_dir, analysis), analysis.schema)


def build_charts(
    results_dir: str,
    store: TableStore,
    short_names: DataFrame | None = None,
    eras: Eras | None = None,
) -> dict[str, int]:
    """Rebuild the seven chart tables from the result files and return their row counts.

    `eras` sets the sort order of the era charts and defaults to the eras saved in the store.
    """
    with store.update() as txn:
        return write_charts(
            txn, results_dir, short_names, eras or get_warehouse_eras(txn)
        )


def write_charts(
    txn: Transaction, results_dir: str, short_names: DataFrame | None, eras: Eras
) -> dict[str, int]:
    """Rebuild the chart tables within an existing transaction. See `build_charts`."""
    results = {
        analysis: read_export(txn.spark, results_dir, analysis) for analysis in ANALYSES
    }
    if short_names is None:
        short_names = build_default_short_names(txn.spark)
    return txn.replace_all(prepare_chart_tables(results, short_names, eras))
