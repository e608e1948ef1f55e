"""Change the eras of an existing warehouse and backfill the new model years without a full rebuild."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from voltmart.domain import Era, Eras
from voltmart.functions.expressions import alias_columns
from voltmart.functions.measures import truncated_mean
from voltmart.functions.registration import is_in_eras
from voltmart.incremental.members import add_members, get_max_keys, count_new_members
from voltmart.incremental.revised import FACTS, REGISTER
from voltmart.operators.numbering import RowIds
from voltmart.quality.keys import validate_keys
from voltmart.schema import CLEAN, DIM_DATE, FACT, PRIMARY_KEYS
from voltmart.sources.store import Transaction, Snapshot, TableStore
from voltmart.warehouse.cleaning import clean_rows, has_location, with_lookup_values
from voltmart.warehouse.dimensions import (
    KEYED_DIMENSIONS,
    build_date_dimension,
    with_date_key,
)
from voltmart.warehouse.eras import (
    validate_eras,
    set_warehouse_eras,
    get_warehouse_eras,
)


def backfill(store: TableStore, eras: Iterable[Era]) -> DataFrame:
    """Load staged rows for the model years newly covered by `eras`, and relabel the date dimension.

    Existing rows and dimension members keep their keys and spellings. All tables are committed atomically, and only
    if key validation passes. No table is modified if the eras are unchanged. Raises ValueError if the eras overlap
    or exclude a model year that is already loaded.

    Returns each date dimension row with its `previous_era`, fact count, count of facts that reference a member
    added by this run, and average electric range.
    """
    eras = validate_eras(eras)
    before = store.current()
    if (
        excluded_years := before.read(DIM_DATE)
        .where(~is_in_eras("model_year", eras))
        .select("model_year")
        .collect()
    ):
        raise ValueError(
            f"The eras leave out loaded model years: {sorted(year for (year,) in excluded_years)}"
        )
    max_keys = get_max_keys(before, [CLEAN, FACT, *KEYED_DIMENSIONS])
    if eras != get_warehouse_eras(before):
        with store.update() as txn:
            _load_backfill_years(txn, eras, max_keys)
            validate_keys(txn)
    return _build_year_report(before, store.current(), max_keys)


def _load_backfill_years(
    txn: Transaction, eras: Eras, max_keys: Mapping[str, int]
) -> None:
    backfill_rows = clean_rows(
        REGISTER.read(txn).where(~is_in_eras("model_year", get_warehouse_eras(txn))),
        eras=eras,
    )
    set_warehouse_eras(txn, eras)
    txn.replace(DIM_DATE, build_date_dimension(txn.read(DIM_DATE), eras))
    clean_ids, fact_ids = (
        RowIds(PRIMARY_KEYS[table], max_keys[table] + 1) for table in (CLEAN, FACT)
    )
    with clean_ids.stored(backfill_rows) as rows_with_ids:
        cleaned_rows = with_lookup_values(txn.append(CLEAN, rows_with_ids))
    dimensions = add_members(txn, cleaned_rows)
    facts = with_date_key(
        dimensions.with_keys(cleaned_rows.where(has_location())), txn.read(DIM_DATE)
    )
    with fact_ids.stored(facts.select(*txn.schema(FACT).names[1:])) as rows_with_ids:
        txn.append(FACT, rows_with_ids)


def _build_year_report(
    before: Snapshot, after: Snapshot, max_keys: Mapping[str, int]
) -> DataFrame:
    measures = alias_columns(
        registrations=count("*"),
        new_member_rows=count_if(count_new_members(max_keys) > 0),
        avg_electric_range=truncated_mean(
            F.sum("electric_range"), count("electric_range")
        ),
    )
    previous_eras = before.read(DIM_DATE).select(
        "date_key", col("ev_era").alias("previous_era")
    )
    return (
        after.read(DIM_DATE)
        .join(previous_eras, "date_key", "left")
        .join(FACTS.read(after).groupBy("date_key").agg(*measures), "date_key", "left")
        .fillna(0, ["registrations", "new_member_rows"])
    )
