"""Ridge regression on categorical attributes, solved using the normal equations.

Spark aggregates the observations into a sparse co-occurrence matrix of attribute values. Its size depends on
cardinality rather than row count, and determines whether the system is solved in memory or on the cluster.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, count, expr, lit

from voltmart.functions.measures import sum_columns
from voltmart.operators.linear_system import solve_in_memory, solve_on_cluster
from voltmart.operators.materialize import materialize_with_aggregates

MAX_ENTRIES_IN_MEMORY = 500_000


def ridge_effects(
    cells: DataFrame,
    attributes: Sequence[str],
    penalty: float,
    tolerance: float = 1e-3,
    max_entries_in_memory: int = MAX_ENTRIES_IN_MEMORY,
) -> DataFrame:
    """Return one row per `attribute` and `value`, with its `weight` and its `effect` accurate to `tolerance`.

    `cells` must have non-null `attributes`, plus the `weight` and `total` of their observed outcomes. A
    prediction is the overall mean plus one effect per attribute. The effects minimise the mean squared error
    plus `penalty` times the sum of their squares.
    """
    moments, stats = materialize_with_aggregates(
        _co_occurrences(cells, attributes),
        entries=count("*"),
        weight=expr("zeroifnull(sum(if(a = b, weight, 0)))") / len(attributes),
        mean=expr("zeroifnull(try_divide(sum(total), sum(weight)))"),
    )
    scaled_penalty = penalty * stats["weight"]
    diagonal_entries = moments.where("a = b").withColumnRenamed("a", "unknown")
    equations = diagonal_entries.select(
        "unknown",
        (col("weight") + scaled_penalty).alias("diagonal"),
        (col("total") - col("weight") * stats["mean"]).alias("target"),
    )
    solve = (
        solve_in_memory
        if stats["entries"] <= max_entries_in_memory
        else solve_on_cluster
    )
    # All eigenvalues are at least `scaled_penalty`, so this residual threshold bounds the error of every effect.
    solution = solve(
        equations,
        moments.where("a <> b").select("a", "b", "weight"),
        tolerance * scaled_penalty,
    )
    return diagonal_entries.join(solution, "unknown").selectExpr(
        "split(unknown, '=', 2)[0] AS attribute",
        "split(unknown, '=', 2)[1] AS value",
        "weight",
        "solution AS effect",
    )


def _co_occurrences(cells: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Sum weight and total per value (a = b) and per co-occurring pair, with values labelled 'attribute=value'."""
    labelled = cells.withColumns(
        {name: concat(lit(f"{name}="), name) for name in attributes}
    )
    pair_exprs = ", ".join(
        f"struct({a} AS a, {b} AS b)"
        for a, b in combinations_with_replacement(attributes, 2)
    )
    pairs = labelled.selectExpr(f"inline(array({pair_exprs}))", "weight", "total")
    return pairs.groupBy("a", "b").agg(*sum_columns("weight", "total"))
