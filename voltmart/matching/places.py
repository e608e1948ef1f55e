"""Reporting areas for a location dimension in which cities and postal codes overlap."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from voltmart.functions.expressions import alias_columns
from voltmart.operators.components import COMPONENT, with_components
from voltmart.operators.lookup import lookup
from voltmart.operators.materialize import materialize
from voltmart.operators.tally import aggregate_registrations


def market_areas(facts: DataFrame) -> DataFrame:
    """Map each city to its market area: the connected component of same-state cities linked by postal codes."""
    city_key = ["state", "city"]
    location_counts = materialize(
        aggregate_registrations(facts, [*city_key, "postal_code"])
    )
    linked_df = with_components(
        location_counts, entity=city_key, token=["state", "postal_code"]
    )
    measures = {
        "area_name": F.min("city"),
        "area_cities": count_distinct("city"),
        "area_postal_codes": count_distinct("postal_code"),
        "area_registrations": F.sum("registrations"),
    }
    areas = linked_df.groupBy(COMPONENT).agg(*alias_columns(**measures))
    return lookup(
        linked_df.select(COMPONENT, *city_key).distinct(), areas, [COMPONENT]
    ).select(*city_key, *measures)
