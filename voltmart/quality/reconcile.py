"""Reconciliation of report totals against the fact table."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, zeroifnull

from voltmart.functions.text import fold
from voltmart.reports.analyses import (
    CAFV_ELIGIBILITY_BY_TYPE,
    TOP_COUNTIES,
    TOP_UTILITIES,
    Analysis,
)
from voltmart.sources.tables import create_literal_table
from voltmart.warehouse.star import Star

_RANKED_BY = {TOP_COUNTIES: ("county", "state"), TOP_UTILITIES: ("utility_label",)}


def reconcile(star: Star, results: Mapping[Analysis, DataFrame]) -> DataFrame:
    """Count each report's included and intentionally excluded facts, and check that they sum to the fact count.

    Excluded facts are counted directly from the star schema rather than by subtraction, so a report that
    drops or duplicates rows fails to reconcile.
    """
    count_dfs = [
        create_literal_table(
            star.fact.sparkSession, [(a.name,) for a in results], "result_name string"
        )
    ]
    for analysis, result in results.items():
        result_name = lit(analysis.name).alias("result_name")
        count_dfs.append(
            result.select(result_name, col("registrations").alias("reported"))
        )
        if (excluded := _excluded_facts(star, analysis, result)) is not None:
            count_dfs.append(
                excluded.select(result_name, col("registrations").alias("left_out"))
            )
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), count_dfs
    )
    totals = combined.groupBy("result_name").agg(
        count("reported").alias("result_rows"),
        zeroifnull(F.sum("reported")).alias("reported"),
        zeroifnull(F.sum("left_out")).alias("left_out"),
        lit(star.fact.count()).cast("bigint").alias("fact_rows"),
    )
    return totals.withColumn("balanced", expr("reported + left_out = fact_rows"))


def _excluded_facts(
    star: Star, analysis: Analysis, result: DataFrame
) -> DataFrame | None:
    if analysis is CAFV_ELIGIBILITY_BY_TYPE:
        return star.fact.where("cafv_key IS NULL").agg(
            count("*").alias("registrations")
        )
    if join_keys := _RANKED_BY.get(analysis):
        normalized_keys = [fold(column).alias(column) for column in join_keys]
        member_totals = star.totals_by(*analysis.dimensions).select(
            *normalized_keys, "registrations"
        )
        return member_totals.join(
            result.select(*normalized_keys), list(join_keys), "left_anti"
        )
    return None
