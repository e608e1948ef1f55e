"""Check a new extract for data drift before it replaces the warehouse data."""

from pyspark.sql import DataFrame

from voltmart.domain import ERAS, Eras
from voltmart.ingest.staging import validate_cells
from voltmart.plans.ingest import preprocess_extract
from voltmart.quality.drift import member_drift
from voltmart.sources.csv_files import read_extract
from voltmart.sources.store import TableStore
from voltmart.warehouse.cleaning import fact_rows

EXTRACT_DRIFT = "extract_drift"


def check_extract_drift(
    extract_path: str,
    register: DataFrame,
    output_dir: str,
    *,
    multiline: bool = False,
    replace: bool = False,
    eras: Eras = ERAS,
) -> DataFrame:
    """Preprocess a raw extract and compare the fact rows it would produce with those of the staged `register`.

    Writes two folders under `output_dir`: `preprocessed`, which can be loaded if the extract passes, and `comparison`.
    With `replace`, a rerun supersedes both. Returns the stored comparison; `register` is not modified.
    """
    spark = register.sparkSession
    result = preprocess_extract(
        spark, extract_path, f"{output_dir}/preprocessed", multiline, replace
    )
    staged = validate_cells(
        read_extract(spark, result.folder, multiline), source=extract_path
    ).staged
    drift = member_drift(fact_rows(register, eras=eras), fact_rows(staged, eras=eras))
    return TableStore(spark, f"{output_dir}/comparison").replace(EXTRACT_DRIFT, drift)
