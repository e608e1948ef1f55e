"""Market segmentation by postal code."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from voltmart.domain import BEV, ERAS
from voltmart.functions.expressions import alias_columns
from voltmart.operators.kmeans import cluster_shares

LONG_RANGE_MILES = 150


def postal_segments(facts: DataFrame, num_segments: int = 5) -> DataFrame:
    """Cluster postal codes by their shares of BEV, recent and long-range vehicles, weighted by registration count."""
    feature_conditions = {
        "bev_share": col("ev_type_key") == BEV.key,
        "recent_share": col("model_year") >= ERAS[-1].first_year,
        "long_range_share": col("electric_range") >= LONG_RANGE_MILES,
    }
    shares = {
        name: count_if(condition) / count("*")
        for name, condition in feature_conditions.items()
    }
    features_df = facts.groupBy("postal_code").agg(
        *alias_columns(registrations=count("*"), **shares)
    )
    return cluster_shares(
        features_df, list(shares), "registrations", num_segments, "segment"
    )
