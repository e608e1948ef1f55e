"""Analysis of the full provider lists in a raw extract. The warehouse keeps only the first entry of each."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    array_remove,
    count,
    explode,
    expr,
    get,
    size,
    split,
    transform,
    upper,
)

from voltmart.functions.expressions import evaluate_once, alias_columns
from voltmart.functions.measures import sum_if
from voltmart.functions.registration import extract_provider_name
from voltmart.functions.text import missing_to_null
from voltmart.operators.components import COMPONENT, with_components
from voltmart.operators.lookup import lookup
from voltmart.operators.materialize import materialize


def provider_coverage(raw_df: DataFrame) -> DataFrame:
    """Count the rows that list each provider in any position, first, or as the only provider.

    `shared_registrations` allocates each row equally among its providers.
    """
    return (
        _explode_provider_lists(raw_df)
        .groupBy("provider")
        .agg(
            *alias_columns(
                listed_rows=F.sum("rows"),
                first_rows=sum_if(expr("provider = first_entry"), "rows"),
                sole_rows=sum_if(expr("providers = 1"), "rows"),
                shared_registrations=expr("sum(rows / providers)"),
            )
        )
    )


def provider_networks(raw_df: DataFrame) -> DataFrame:
    """Group providers into networks connected by shared addresses, directly or transitively."""
    # Attribute each row to its alphabetically first provider so it is counted only once in its network.
    anchor_counts = (
        _explode_provider_lists(raw_df)
        .groupBy("provider", "anchor")
        .agg(F.sum("rows").alias("rows"))
    )
    components = with_components(
        materialize(anchor_counts), entity=["provider"], token=["anchor"]
    )
    providers = components.groupBy(COMPONENT, "provider").agg(
        sum_if(expr("provider = anchor"), "rows").alias("rows")
    )
    measures = {
        "network_name": F.min("provider"),
        "network_providers": count("*"),
        "network_registrations": F.sum("rows"),
    }
    networks = providers.groupBy(COMPONENT).agg(*alias_columns(**measures))
    return lookup(providers, networks, [COMPONENT]).select("provider", *measures)


def _explode_provider_lists(raw_df: DataFrame) -> DataFrame:
    """Return one row per distinct list and provider, aggregating first so each list is parsed only once."""
    list_counts = raw_df.groupBy("electric_utility").agg(count("*").alias("rows"))
    raw_entries = split(missing_to_null("electric_utility"), r"\|")
    entries = transform(raw_entries, lambda entry: upper(extract_provider_name(entry)))
    parsed_df = (
        list_counts.withColumn("entries", evaluate_once(entries))
        .withColumn("names", array_distinct(array_remove("entries", "")))
        .withColumns(
            {
                "first_entry": get("entries", 0),
                "providers": size("names"),
                "anchor": array_min("names"),
            }
        )
    )
    return parsed_df.select(
        explode("names").alias("provider"), "rows", "first_entry", "providers", "anchor"
    )
