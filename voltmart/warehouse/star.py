"""The fact table and its joins to the dimensions."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    grouping,
    lit,
    when,
)

from voltmart.domain import ERAS, Eras
from voltmart.functions.expressions import alias_columns
from voltmart.functions.measures import fleet_totals
from voltmart.incremental.revised import FACTS
from voltmart.operators.sizing import materialize_and_coalesce
from voltmart.operators.skew_join import skew_join
from voltmart.schema import DIM_DATE, DIMENSION_KEYS, FACT_MEASURES
from voltmart.sources.store import Snapshot
from voltmart.warehouse.cleaning import clean_rows, has_location, with_lookup_values
from voltmart.warehouse.dimensions import (
    KEYED_DIMENSIONS,
    build_dimensions,
    get_distinct_dimension_values,
    with_date_key,
    with_keys,
)
from voltmart.warehouse.eras import get_warehouse_eras

WIDE_COLUMNS = (
    "ev_fact_key",
    "make",
    "model",
    "city",
    "county",
    "state",
    "ev_type_code",
    "ev_type_category",
    "cafv_short_label",
    "is_eligible",
    "utility_label",
    "model_year",
    "ev_era",
    "electric_range",
    "base_msrp",
    "legislative_district",
)


def resolve_facts(
    df: DataFrame,
    distinct_values: Mapping[str, DataFrame],
    dimensions: Mapping[str, DataFrame],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Look up each row's keys in `dimensions` and return the `keep` columns, dimension keys and measures.

    EV type and eligibility keys are derived from the row and need no join. Rows with unrecognised eligibility
    text are retained with a null key.
    """
    if DIM_DATE in dimensions:
        df = with_date_key(df, dimensions[DIM_DATE])
    key_maps = {
        table: dim.key_map(dimensions[table])
        for table, dim in KEYED_DIMENSIONS.items()
        if table in dimensions
    }
    keyed_df = with_keys(df, distinct_values, key_maps)
    return keyed_df.select(
        *keep,
        *(key for key in DIMENSION_KEYS.values() if key in keyed_df.columns),
        *FACT_MEASURES
    )


@dataclass(frozen=True)
class Star:
    """A star schema: a fact table, its dimensions by table name and any precomputed aggregates."""

    fact: DataFrame
    dimensions: Mapping[str, DataFrame]
    eras: Eras = ERAS
    totals: Mapping[tuple[str, ...], DataFrame] = field(default_factory=dict)

    @classmethod
    def stored(cls, snapshot: Snapshot) -> "Star":
        """Load the star schema from a warehouse snapshot."""
        return cls(
            FACTS.read(snapshot),
            {table: snapshot.read(table) for table in DIMENSION_KEYS},
            get_warehouse_eras(snapshot),
        )

    @classmethod
    def from_staging(
        cls,
        staging_df: DataFrame,
        tables: Collection[str] = tuple(DIMENSION_KEYS),
        eras: Eras = ERAS,
    ) -> "Star":
        """Build a star schema for ad hoc queries, with only the dimensions in `tables` and no fact row IDs."""
        clean_df = with_lookup_values(clean_rows(staging_df, eras=eras))
        distinct_values = get_distinct_dimension_values(clean_df, tables)
        dimensions = build_dimensions(
            staging_df.sparkSession, distinct_values, tables, eras
        )
        return cls(
            resolve_facts(clean_df.where(has_location()), distinct_values, dimensions),
            dimensions,
            eras,
        )

    def with_totals(self, groupings: Iterable[tuple[str, ...]]) -> "Star":
        """Return a copy with the `totals_by` aggregates for all `groupings` precomputed in one fact table scan."""
        grouping_sets = {
            tables: [DIMENSION_KEYS[table] for table in tables] for tables in groupings
        }
        keys = [
            key
            for key in DIMENSION_KEYS.values()
            if any(key in group_keys for group_keys in grouping_sets.values())
        ]
        grouped_by = array_compact(
            array(*(when(grouping(key) == 0, key) for key in sorted(keys)))
        )
        agg_df = self.fact.groupingSets(list(grouping_sets.values()), *keys).agg(
            *_total_aggregations(), grouped_by.alias("grouped_by")
        )
        totals_df = materialize_and_coalesce(agg_df)
        totals = {
            tables: totals_df.where(col("grouped_by") == lit(sorted(group_keys))).drop(
                "grouped_by", *set(keys) - set(group_keys)
            )
            for tables, group_keys in grouping_sets.items()
        }
        return replace(self, totals=totals)

    def totals_by(self, *tables: str) -> DataFrame:
        """Return fleet totals and `range_max` grouped by the given dimensions, with their attributes.

        Facts are aggregated on their integer keys before the join, so only one row per group is joined.
        """
        keys = [DIMENSION_KEYS[table] for table in tables]
        totals_df = (
            self.totals[tables]
            if tables in self.totals
            else self.fact.groupBy(*keys).agg(*_total_aggregations())
        )
        for table, key in zip(tables, keys, strict=True):
            totals_df = totals_df.join(self.dimensions[table], key)
        return totals_df

    def wide_rows(self) -> DataFrame:
        """Return one denormalised row per fact that has a match in all six dimensions.

        Spark broadcasts a keyed dimension if its files are small enough. The other three are always broadcast, as
        they have at most one row per EV type, eligibility status or accepted year.
        """
        joined_df = self.fact
        for table, key in DIMENSION_KEYS.items():
            dimension_df = self.dimensions[table]
            is_keyed = table in KEYED_DIMENSIONS
            joined_df = (
                skew_join(joined_df, dimension_df, [key])
                if is_keyed
                else joined_df.join(broadcast(dimension_df), key)
            )
        return joined_df.select(*WIDE_COLUMNS)


def _total_aggregations() -> list[Column]:
    return alias_columns(**fleet_totals(), range_max=F.max("electric_range"))
