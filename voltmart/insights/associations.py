"""Measure how vehicle, location and utility attributes are associated with vehicle type and electric range."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    inline,
    isnotnull,
    lit,
    sqrt,
    struct,
    to_json,
    var_pop,
    when,
    zeroifnull,
)

from voltmart.domain import BEV, PHEV
from voltmart.functions.expressions import alias_columns
from voltmart.functions.measures import fleet_totals, sum_columns
from voltmart.functions.text import fold
from voltmart.operators.materialize import materialize, materialize_with_aggregates
from voltmart.operators.tally import aggregate_registrations

_VEHICLE_COLUMNS = ["make", "model_year"]
_LOCATION_COLUMNS = ["state", "county", "postal_code", "utility_name"]


def compute_type_association(facts: DataFrame) -> DataFrame:
    """Compute Pearson's chi-square and Cramer's V between each attribute and the vehicle type.

    With two types, V squared equals the fraction of the BEV indicator's variance explained by the
    attribute, so no contingency table is needed.
    """
    is_bev = (col("ev_type_key") == BEV.key).cast("int")
    v_squared = coalesce("explained", lit(0.0))
    return _compute_explained_variance(facts, is_bev, []).select(
        "attribute",
        "distinct_values",
        *alias_columns(chi_square=v_squared * col("rows"), cramers_v=sqrt(v_squared)),
    )


def compute_explained_range_variance(facts: DataFrame) -> DataFrame:
    """Compute the fraction of variance in known ranges that each attribute explains alone, per vehicle type."""
    explained = _compute_explained_variance(
        facts.where("electric_range > 0"), col("electric_range"), ["ev_type_code"]
    )
    return explained.selectExpr(
        "ev_type_code",
        "attribute",
        "rows AS known_rows",
        "distinct_values",
        "explained AS eta_squared",
    )


def mine_type_association_rules(
    facts: DataFrame,
    min_support: Fraction = Fraction(2, 1000),
    min_confidence: Fraction = Fraction(60, 100),
) -> DataFrame:
    """Mine association rules that predict vehicle type from make, state, utility and model year."""
    attributes = ["make", "state", "utility_name", "model_year"]
    counts, totals = materialize_with_aggregates(
        aggregate_registrations(
            facts, attributes, **fleet_totals("bev_count", "phev_count")
        ),
        **{
            name: zeroifnull(F.sum(name))
            for name in ("registrations", "bev_count", "phev_count")
        },
    )
    antecedents = (
        counts.cube(*attributes)
        .agg(*sum_columns(*totals))
        .dropna(how="all", subset=attributes)
    )
    consequents = (
        struct(
            *alias_columns(
                ev_type_code=lit(ev_type.code),
                rule_rows=col(count_col),
                type_rows=lit(totals[count_col]),
            )
        )
        for ev_type, count_col in ((BEV, "bev_count"), (PHEV, "phev_count"))
    )
    rules = antecedents.select(
        *attributes, "registrations", inline(array(*consequents))
    )
    rule_rows = col("rule_rows")
    condition_rows = col("registrations")
    total_rows = totals["registrations"]
    meets_support = (
        rule_rows * min_support.denominator >= total_rows * min_support.numerator
    )
    meets_confidence = (
        rule_rows * min_confidence.denominator
        >= condition_rows * min_confidence.numerator
    )
    confidence = rule_rows / condition_rows
    return rules.where(meets_support & meets_confidence).select(
        *attributes,
        "ev_type_code",
        *alias_columns(
            condition_rows=condition_rows,
            rule_rows=rule_rows,
            confidence=confidence,
            lift=confidence / (col("type_rows") / total_rows),
        ),
    )


def _compute_explained_variance(
    facts: DataFrame, outcome: Column, keys: list[str]
) -> DataFrame:
    """Compute the row count, distinct values and `explained` fraction of outcome variance per `keys` and attribute."""
    group_keys = [*keys, "attribute"]
    partial_stats = _aggregate_by_attribute(facts.withColumn("outcome", outcome), keys)
    # Broadcast the means (one per vehicle type and attribute). Centering on them avoids catastrophic cancellation.
    means = broadcast(
        partial_stats.groupBy(*group_keys).agg(expr("sum(total) / sum(rows) AS mean"))
    )
    value_stats = (
        partial_stats.join(means, group_keys)
        .groupBy(*group_keys, "mean", "value")
        .agg(
            *sum_columns("rows"),
            expr(
                "sum(rows) * pow(sum(total) / sum(rows) - mean, 2) AS squares_between"
            ),
            expr("sum(rows * (variance + pow(total / rows - mean, 2))) AS squares"),
        )
    )
    return value_stats.groupBy(*group_keys).agg(
        *sum_columns("rows"),
        count("*").alias("distinct_values"),
        expr(
            "try_divide(sum(squares_between), greatest(sum(squares), sum(squares_between))) AS explained"
        ),
    )


def _aggregate_by_attribute(facts: DataFrame, keys: list[str]) -> DataFrame:
    """Compute the outcome's count, sum and variance for subgroups of each attribute value."""
    # Use separate grouping sets for vehicle and location: their combined cardinality is close to the row count.
    grouping_sets = [[*keys, *_VEHICLE_COLUMNS], [*keys, *_LOCATION_COLUMNS]]
    partial_stats = facts.groupingSets(
        grouping_sets, *keys, *_VEHICLE_COLUMNS, *_LOCATION_COLUMNS
    ).agg(
        *alias_columns(
            rows=count("*"), total=F.sum("outcome"), variance=var_pop("outcome")
        )
    )
    attributes = alias_columns(
        make=fold("make"),
        state=fold("state"),
        county=when(isnotnull("county"), to_json(array(fold("state"), fold("county")))),
        postal_code=col("postal_code").cast("string"),
        utility=fold("utility_name"),
        model_year=col("model_year").cast("string"),
    )
    by_attribute = materialize(partial_stats).unpivot(
        [*keys, "rows", "total", "variance"], attributes, "attribute", "value"
    )
    return by_attribute.where("value IS NOT NULL")
