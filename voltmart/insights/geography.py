"""Geospatial analyses of the two raw columns that the warehouse doesn't load: vehicle location and census tract."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    lit,
    lpad,
    rank,
    regexp_extract,
    struct,
    substring,
    trim,
    when,
)

from voltmart.functions.expressions import evaluate_once, alias_columns
from voltmart.functions.measures import sum_if, sum_columns
from voltmart.functions.registration import is_battery

_COORDINATE_PATTERN = r"(-?[0-9]++(?:\.[0-9]++)?)"
_POINT_PATTERN = rf"\A *+POINT \({_COORDINATE_PATTERN} {_COORDINATE_PATTERN}\) *+\z"
_TRACT_PATTERN = r"\A *+[0-9]{10,11} *+\z"
_TRACT_DIGITS, _COUNTY_DIGITS = 11, 5
_COUNT_COLUMNS = ("registrations", "bev_count")


def build_density_grid(raw: DataFrame, cells_per_degree: int = 8) -> DataFrame:
    """Count registrations in each grid cell and in the 3x3 block of cells centered on it."""
    longitude, latitude = (
        regexp_extract("vehicle_location", _POINT_PATTERN, n).try_cast("double")
        for n in (1, 2)
    )
    point = evaluate_once(struct(*alias_columns(x=longitude, y=latitude)))
    points = (
        _count_by(raw, "vehicle_location")
        .withColumn("point", point)
        .select("point.*", *_COUNT_COLUMNS)
    )
    cell_keys = {
        f"cell_{axis}": floor(col(axis) * cells_per_degree).cast("int") for axis in "xy"
    }
    cells = (
        points.where("abs(x) <= 180 AND abs(y) <= 90")
        .groupBy(*alias_columns(**cell_keys))
        .agg(*sum_columns(*_COUNT_COLUMNS))
    )
    # Explode each cell's counts across its 3x3 block to avoid a self-join.
    offsets = explode(lit([-1, 0, 1]))
    exploded = cells.withColumn("dx", offsets).withColumn("dy", offsets)
    is_center = expr("dx = 0 AND dy = 0")
    grid = exploded.groupBy(
        *alias_columns(cell_x=expr("cell_x + dx"), cell_y=expr("cell_y + dy"))
    ).agg(
        *alias_columns(
            **{name: sum_if(is_center, name) for name in _COUNT_COLUMNS},
            nearby_registrations=F.sum("registrations"),
        )
    )
    return grid.where("registrations > 0")


def rank_census_tracts(raw: DataFrame) -> DataFrame:
    """Compute each census tract's registrations, share and rank within its county, restoring leading zeros in codes."""
    raw_tract = col("census_tract_2020")
    tract = evaluate_once(
        when(raw_tract.rlike(_TRACT_PATTERN), lpad(trim(raw_tract), _TRACT_DIGITS, "0"))
    )
    valid_tracts = (
        _count_by(raw, "census_tract_2020")
        .withColumn("tract", tract)
        .where("tract IS NOT NULL")
    )
    by_tract = valid_tracts.groupBy(
        "tract", substring("tract", 1, _COUNTY_DIGITS).alias("county_code")
    )
    # Only six digits follow the county prefix, so each window partition has at most a million rows.
    county_window = Window.partitionBy("county_code")
    return by_tract.agg(*sum_columns(*_COUNT_COLUMNS)).withColumns(
        {
            "county_share": col("registrations")
            / F.sum("registrations").over(county_window),
            "county_rank": rank().over(county_window.orderBy(desc("registrations"))),
        }
    )


def _count_by(raw: DataFrame, column: str) -> DataFrame:
    """Pre-aggregate by raw value so each is parsed only once, since entire postal areas share a point or tract."""
    bev_count = count_if(is_battery("electric_vehicle_type"))
    return raw.groupBy(column).agg(
        *alias_columns(registrations=count("*"), bev_count=bev_count)
    )
