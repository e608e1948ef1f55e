"""The six dimensions: three with surrogate keys, one keyed by date and two with fixed members."""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    isnotnull,
    lit,
    struct,
    zeroifnull,
)

from voltmart.concurrency import map_concurrently
from voltmart.domain import ELIGIBILITIES, ERAS, VEHICLE_TYPES, Eras
from voltmart.functions.expressions import alias_columns
from voltmart.functions.registration import date_key, decade, era_label, state_label
from voltmart.functions.text import fold
from voltmart.operators.lookup import LookupTable
from voltmart.operators.numbering import RowIds
from voltmart.operators.sizing import materialize_and_coalesce
from voltmart.schema import (
    DIM_CAFV,
    DIM_DATE,
    DIM_EV_TYPE,
    DIM_LOCATION,
    DIM_UTILITY,
    DIM_VEHICLE,
    DIMENSION_KEYS,
)
from voltmart.sources.tables import create_literal_table


@dataclass(frozen=True)
class KeyedDimension:
    """A dimension whose members are derived from the data and identified by a case-insensitive natural key."""

    table: str
    names: tuple[str, ...]
    numbers: tuple[str, ...]
    label: Callable[[], Column]

    @property
    def key(self) -> str:
        return DIMENSION_KEYS[self.table]

    @property
    def attributes(self) -> tuple[str, ...]:
        return self.names + self.numbers

    @property
    def identity(self) -> list[str]:
        """Names of the normalised natural key columns used to join rows to dimension members."""
        return [f"_{attribute}" for attribute in self.attributes]

    def with_identity(self, df: DataFrame) -> DataFrame:
        key_exprs = [*map(fold, self.names), *map(col, self.numbers)]
        return df.withColumns(dict(zip(self.identity, key_exprs, strict=True)))

    def members(self, distinct_df: DataFrame) -> DataFrame:
        """Deduplicate case variants by natural key, keeping the minimum value of each attribute."""
        min_exprs = (F.min(attribute).alias(attribute) for attribute in self.attributes)
        return self.with_identity(distinct_df).groupBy(*self.identity).agg(*min_exprs)

    def keyed(self, members_df: DataFrame, first_key: int = 1) -> DataFrame:
        """Assign surrogate keys in natural key order, so they are deterministic for a given set of members."""
        keyed_df = RowIds(self.key, first_key).in_order(members_df, self.identity)
        return keyed_df.select(self.key, *self.attributes, self.label())

    def key_map(self, dimension_df: DataFrame) -> DataFrame:
        """Map natural keys to surrogate keys, assuming one row per member."""
        return self.with_identity(dimension_df).select(*self.identity, self.key)

    def lowest_key_map(self, dimension_df: DataFrame) -> DataFrame:
        """Map each natural key to its lowest surrogate key, allowing duplicate members and ignoring null keys."""
        key_map_df = self.key_map(dimension_df.where(isnotnull(self.key)))
        return key_map_df.groupBy(*self.identity).agg(F.min(self.key).alias(self.key))

    def member_keys(self, dimension_df: DataFrame) -> DataFrame:
        """Return each non-null surrogate key with its natural key as a `member` struct, for null-safe comparison."""
        key_map_df = self.key_map(dimension_df.where(isnotnull(self.key)))
        return key_map_df.select(self.key, struct(*self.identity).alias("member"))

    def keys_by_spelling(
        self, distinct_df: DataFrame, key_map_df: DataFrame
    ) -> LookupTable:
        """Build a lookup from original attribute values to surrogate keys, to avoid case-folding every input row.

        A row with a null attribute matches no member.
        """
        keyed_df = self.with_identity(distinct_df).join(key_map_df, self.identity)
        return LookupTable.of(
            keyed_df.select(*self.attributes, self.key), self.attributes
        )


VEHICLE = KeyedDimension(
    DIM_VEHICLE,
    ("make", "model"),
    (),
    lambda: concat("make", lit(" "), "model").alias("vehicle_label"),
)
LOCATION = KeyedDimension(
    DIM_LOCATION,
    ("city", "county", "state"),
    ("postal_code",),
    lambda: state_label("state").alias("state_label"),
)
UTILITY = KeyedDimension(
    DIM_UTILITY,
    ("utility_name",),
    (),
    lambda: col("utility_name").alias("utility_label"),
)
KEYED_DIMENSIONS = {
    dimension.table: dimension for dimension in (LOCATION, VEHICLE, UTILITY)
}
MEMBER_ATTRIBUTES = tuple(
    name for dimension in KEYED_DIMENSIONS.values() for name in dimension.attributes
)

_OBSERVED_ATTRIBUTES = {
    **{table: dimension.attributes for table, dimension in KEYED_DIMENSIONS.items()},
    DIM_DATE: ("model_year",),
}


def get_distinct_dimension_values(
    df: DataFrame, tables: Collection[str] = tuple(DIMENSION_KEYS)
) -> dict[str, DataFrame]:
    """Return the distinct attribute values of each data-derived dimension in `tables`, in one pass over `df`."""
    columns_by_table = {
        table: list(columns)
        for table, columns in _OBSERVED_ATTRIBUTES.items()
        if table in tables
    }
    if not columns_by_table:
        return {}
    grouping_sets = list(columns_by_table.values())
    distinct_df = materialize_and_coalesce(
        df.groupingSets(grouping_sets, *chain(*grouping_sets)).count().drop("count")
    )
    # A grouping set's first column is never null in clean data, so a non-null value identifies that set's rows.
    return {
        table: distinct_df.where(isnotnull(columns[0])).select(*columns)
        for table, columns in columns_by_table.items()
    }


def with_keys(
    df: DataFrame,
    distinct_values: Mapping[str, DataFrame],
    key_maps: Mapping[str, DataFrame],
    how: str = "inner",
) -> DataFrame:
    """Add a surrogate key per dimension in `key_maps`; `distinct_values` is `get_distinct_dimension_values(df)`."""

    def build_lookup(table: str) -> LookupTable:
        return KEYED_DIMENSIONS[table].keys_by_spelling(
            distinct_values[table], key_maps[table]
        )

    for lookup in map_concurrently(df.sparkSession, build_lookup, key_maps).values():
        df = lookup.join_to(df, how)
    return df


def build_dimensions(
    spark: SparkSession,
    distinct_values: Mapping[str, DataFrame],
    tables: Collection[str],
    eras: Eras,
) -> dict[str, DataFrame]:
    """Build the dimensions in `tables` from the result of `get_distinct_dimension_values` on the clean rows."""

    def build_dimension(table: str) -> DataFrame:
        if table == DIM_EV_TYPE:
            return build_ev_type_dimension(spark)
        if table == DIM_CAFV:
            return build_cafv_dimension(spark)
        if table == DIM_DATE:
            return build_date_dimension(distinct_values[table], eras)
        dimension = KEYED_DIMENSIONS[table]
        keyed_df = dimension.keyed(dimension.members(distinct_values[table]))
        return keyed_df.withColumn(dimension.key, col(dimension.key).cast("int"))

    return map_concurrently(spark, build_dimension, tables)


def build_date_dimension(years_df: DataFrame, eras: Eras = ERAS) -> DataFrame:
    """Build the date dimension from distinct `model_year` values."""
    year = col("model_year")
    labels = alias_columns(decade=decade(year), ev_era=era_label(year, eras))
    return years_df.select(date_key(year).alias("date_key"), year, *labels)


def with_date_key(df: DataFrame, dim_date_df: DataFrame) -> DataFrame:
    """Look up `date_key` in the date dimension, which is broadcast as it has at most one row per accepted year."""
    return df.drop("date_key").join(
        broadcast(dim_date_df.select("model_year", "date_key")), "model_year"
    )


def build_ev_type_dimension(spark: SparkSession) -> DataFrame:
    return create_literal_table(
        spark,
        [
            (ev_type.key, ev_type.code, ev_type.full_name, ev_type.category)
            for ev_type in VEHICLE_TYPES
        ],
        "ev_type_key int, ev_type_code string, ev_type_full_name string, ev_type_category string",
    )


def build_cafv_dimension(spark: SparkSession) -> DataFrame:
    schema = "cafv_key int, cafv_eligibility string, cafv_short_label string, is_eligible string"
    return create_literal_table(spark, ELIGIBILITIES, schema)


def count_facts_by_fixed_member(
    dim_ev_type_df: DataFrame, dim_cafv_df: DataFrame, fact_df: DataFrame
) -> DataFrame:
    """Union the two fixed dimensions and count the fact rows that reference each member."""
    union_df = dim_ev_type_df.select(
        lit(DIM_EV_TYPE),
        "ev_type_key",
        "ev_type_code",
        "ev_type_full_name",
        "ev_type_category",
    ).union(
        dim_cafv_df.select(
            lit(DIM_CAFV),
            "cafv_key",
            "cafv_short_label",
            "cafv_eligibility",
            "is_eligible",
        )
    )
    members_df = union_df.toDF(
        "table_name", "member_key", "short_label", "full_text", "category"
    )
    pair_counts_df = fact_df.groupBy(
        col("ev_type_key").alias(DIM_EV_TYPE), col("cafv_key").alias(DIM_CAFV)
    ).count()
    counts_df = pair_counts_df.unpivot("count", None, "table_name", "member_key")
    grouped = members_df.join(counts_df, ["table_name", "member_key"], "left").groupBy(
        *members_df.columns
    )
    return grouped.agg(zeroifnull(F.sum("count")).alias("fact_rows"))
