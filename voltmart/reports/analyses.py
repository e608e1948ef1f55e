"""The six standard analyses of the star schema."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, upper

from voltmart.domain import ERAS, Eras
from voltmart.functions.measures import fleet_measures
from voltmart.functions.registration import era_position
from voltmart.functions.text import fold
from voltmart.schema import (
    DIM_CAFV,
    DIM_DATE,
    DIM_EV_TYPE,
    DIM_LOCATION,
    DIM_UTILITY,
    DIM_VEHICLE,
)
from voltmart.warehouse.star import Star

_COUNT_AND_RANGE = {"registrations": "bigint", "avg_electric_range": "bigint"}
_SPLIT_BY_TYPE = {**_COUNT_AND_RANGE, "bev_count": "bigint", "phev_count": "bigint"}


@dataclass(frozen=True, eq=False)
class Analysis:
    """A report definition: required dimensions, aggregation, output columns, sort order and optional row limit.

    Every sort order uses the group name as its final tiebreaker, so results don't depend on partitioning.
    Use `dataclasses.replace(TOP_COUNTIES, top=50)` for a longer ranking.
    """

    name: str
    file_name: str
    dimensions: tuple[str, ...]
    summarise: Callable[[DataFrame], DataFrame]
    columns: dict[str, str]
    sort_keys: Callable[[Eras], list[Column | str]]
    top: int | None = None

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    def order(self, eras: Eras = ERAS) -> list[Column | str]:
        return self.sort_keys(eras)

    def run(self, star: Star) -> DataFrame:
        """Return the sorted report in a single partition, which is safe because it holds only a few aggregated rows."""
        aggregated = self.summarise(star.totals_by(*self.dimensions)).select(
            *self.columns
        )
        sort_keys = self.order(star.eras)
        return (
            aggregated.coalesce(1).orderBy(*sort_keys)
            if self.top is None
            else aggregated.orderBy(*sort_keys).limit(self.top)
        )


def _aggregate_by_make(totals: DataFrame) -> DataFrame:
    return totals.groupBy(fold("make").alias("_make")).agg(
        F.min("make").alias("make"),
        *fleet_measures(*_COUNT_AND_RANGE),
        F.max("range_max").alias("max_electric_range"),
    )


def _aggregate_by_county(totals: DataFrame) -> DataFrame:
    return totals.groupBy(
        fold("county").alias("_county"), fold("state").alias("_state")
    ).agg(
        F.min("county").alias("county"),
        F.min("state").alias("state"),
        *fleet_measures(*_SPLIT_BY_TYPE),
    )


def _aggregate_by(*attributes: str) -> Callable[[DataFrame], DataFrame]:
    return lambda totals: totals.groupBy(*attributes).agg(
        *fleet_measures(*_SPLIT_BY_TYPE)
    )


REGISTRATIONS_BY_MAKE = Analysis(
    name="registrations_by_make",
    file_name="registrations_by_make.csv",
    dimensions=(DIM_VEHICLE,),
    summarise=_aggregate_by_make,
    columns={"make": "string", **_COUNT_AND_RANGE, "max_electric_range": "int"},
    sort_keys=lambda _: [desc("registrations"), upper("make")],
)
BEV_PHEV_BY_YEAR = Analysis(
    name="bev_phev_by_year",
    file_name="bev_phev_by_year.csv",
    dimensions=(DIM_DATE, DIM_EV_TYPE),
    summarise=_aggregate_by("model_year", "ev_era", "ev_type_code"),
    columns={
        "model_year": "int",
        "ev_era": "string",
        "ev_type_code": "string",
        **_COUNT_AND_RANGE,
    },
    sort_keys=lambda _: ["model_year", "ev_type_code"],
)
TOP_COUNTIES = Analysis(
    name="top_counties",
    file_name="top_counties.csv",
    dimensions=(DIM_LOCATION,),
    summarise=_aggregate_by_county,
    columns={"county": "string", "state": "string", **_SPLIT_BY_TYPE},
    sort_keys=lambda _: [desc("registrations"), upper("county"), upper("state")],
    top=15,
)
CAFV_ELIGIBILITY_BY_TYPE = Analysis(
    name="cafv_eligibility_by_type",
    file_name="cafv_eligibility.csv",
    dimensions=(DIM_EV_TYPE, DIM_CAFV),
    summarise=_aggregate_by("ev_type_code", "cafv_short_label", "is_eligible"),
    columns={
        "ev_type_code": "string",
        "cafv_short_label": "string",
        "is_eligible": "string",
        **_COUNT_AND_RANGE,
    },
    sort_keys=lambda _: ["ev_type_code", desc("registrations"), "cafv_short_label"],
)
TOP_UTILITIES = Analysis(
    name="top_utilities",
    file_name="top_utilities.csv",
    dimensions=(DIM_UTILITY,),
    summarise=_aggregate_by("utility_label"),
    columns={"utility_label": "string", **_SPLIT_BY_TYPE},
    sort_keys=lambda _: [desc("registrations"), upper("utility_label")],
    top=10,
)
ADOPTION_BY_ERA = Analysis(
    name="adoption_by_era",
    file_name="adoption_by_era.csv",
    dimensions=(DIM_DATE,),
    summarise=_aggregate_by("ev_era", "decade"),
    columns={"ev_era": "string", "decade": "string", **_SPLIT_BY_TYPE},
    sort_keys=lambda eras: [era_position("ev_era", eras), "decade"],
)

ANALYSES = (
    REGISTRATIONS_BY_MAKE,
    BEV_PHEV_BY_YEAR,
    TOP_COUNTIES,
    CAFV_ELIGIBILITY_BY_TYPE,
    TOP_UTILITIES,
    ADOPTION_BY_ERA,
)
