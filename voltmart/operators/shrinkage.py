"""Estimating a mean for every cell of a hierarchy, so that thin cells lean on the groups around them."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    least,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from voltmart.functions.expressions import alias_columns
from voltmart.functions.measures import sum_if
from voltmart.operators.lookup import lookup
from voltmart.operators.materialize import materialize_with_aggregates

ESTIMATE = "estimate"
_TRIAL_ESTIMATE = "trial_estimate"


class Level(NamedTuple):
    """A grouping of cells, and how many observations it takes to earn half of its own deviation."""

    keys: tuple[str, ...]
    prior_weight: float


@dataclass(frozen=True)
class HeldOutError:
    """Root mean squared errors on observations that a trial fit didn't see; None if there were none."""

    rows: int
    rmse: float | None
    overall_mean_rmse: float | None


class Fit(NamedTuple):
    """Estimates that learned from everything, and how well a trial fit did on what it didn't see."""

    rows: DataFrame
    held_out: HeldOutError


def observation_sums(
    outcome: Column, rows: Column, is_held_out: Column
) -> list[Column]:
    """The aggregates that `fit_means` needs per cell, over `rows` observations of a nullable outcome."""
    outcome = outcome.cast("double")
    is_observed = outcome.isNotNull()
    is_held_out = is_observed & is_held_out
    return alias_columns(
        weight=sum_if(is_observed, rows),
        total=sum_if(is_observed, rows * outcome),
        lowest=F.min(outcome),
        highest=F.max(outcome),
        held_weight=sum_if(is_held_out, rows),
        held_total=sum_if(is_held_out, rows * outcome),
        held_squares=sum_if(is_held_out, rows * outcome * outcome),
    )


def fit_means(
    cells: DataFrame,
    levels: Sequence[Level],
    cell_prior_weight: float,
    margin: float = 0.0,
) -> Fit:
    """Add an `estimate` to cells that carry `observation_sums`; it is null only if nothing was observed.

    Starting at the overall mean, each level in turn and then the cell itself adds its mean residual,
    shrunk by the level's prior weight. Estimates stay inside the span of the observed outcomes, by at
    least the fraction `margin` of it. A trial fit without the held-out observations runs in the same jobs.
    """
    evidence = {
        ESTIMATE: (col("total"), col("weight")),
        _TRIAL_ESTIMATE: (expr("total - held_total"), expr("weight - held_weight")),
    }
    means = {
        fit: try_divide(F.sum(total), F.sum(weight))
        for fit, (total, weight) in evidence.items()
    }
    cells, overall = materialize_with_aggregates(
        cells, lowest=F.min("lowest"), highest=F.max("highest"), **means
    )
    known = {name: lit(value).cast("double") for name, value in overall.items()}
    residuals = {
        fit: (total - weight * col(fit), weight)
        for fit, (total, weight) in evidence.items()
    }

    cells = cells.withColumns({fit: known[fit] for fit in evidence})
    for keys, prior_weight in levels:
        effects = {
            f"{fit}_effect": zeroifnull(
                try_divide(F.sum(residual), F.sum(weight) + prior_weight)
            )
            for fit, (residual, weight) in residuals.items()
        }
        cells = lookup(cells, cells.groupBy(*keys).agg(*alias_columns(**effects)), keys)
        cells = cells.withColumns(
            {fit: expr(f"{fit} + {fit}_effect") for fit in evidence}
        ).drop(*effects)

    inset = (known["highest"] - known["lowest"]) * margin
    floor = known["lowest"] + inset
    ceiling = known["highest"] - inset
    final = {
        fit: greatest(
            floor, least(ceiling, col(fit) + residual / (weight + cell_prior_weight))
        )
        for fit, (residual, weight) in residuals.items()
    }
    cells, errors = materialize_with_aggregates(
        cells.withColumns(final),
        rows=zeroifnull(F.sum("held_weight")),
        trial=_held_out_squared_error(
            when(known[_TRIAL_ESTIMATE].isNotNull(), col(_TRIAL_ESTIMATE))
        ),
        overall_mean=_held_out_squared_error(known[_TRIAL_ESTIMATE]),
    )
    return Fit(
        cells,
        HeldOutError(
            errors["rows"], _root(errors["trial"]), _root(errors["overall_mean"])
        ),
    )


def _held_out_squared_error(estimate: Column) -> Column:
    squares = (
        col("held_squares")
        - 2 * estimate * col("held_total")
        + estimate**2 * col("held_weight")
    )
    return try_divide(F.sum(squares), F.sum("held_weight"))


def _root(mean_square: float | None) -> float | None:
    return None if mean_square is None else math.sqrt(max(mean_square, 0.0))
