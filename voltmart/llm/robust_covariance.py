"""Minimum covariance determinant (MCD) estimation for many groups at once, using DataFrame aggregations.

A group's estimate is the mean and covariance of the fixed-size subset of its points whose covariance has the
smallest determinant. It is found with the concentration steps (C-steps) of Rousseeuw and Van Driessen (1999) from
two deterministic initial estimates. As in Boudt et al. (2020), every covariance is regularized by adding the
identity matrix, so a feature that is constant for most points can't make it singular.
"""

import math
from itertools import combinations_with_replacement, product
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    expr,
    floor,
    inline,
    least,
    lit,
    log,
    log2,
    posexplode,
    rint,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from voltmart.functions.expressions import alias_columns
from voltmart.operators.lookup import LookupTable
from voltmart.operators.quantiles import Histogram

_MAX_STEPS = 30
_LOG_DETERMINANT_TOLERANCE = 1e-3
_SHELLS_PER_DOUBLING = 8


def fit_robust_covariance(
    points: DataFrame, dimensions: int, support: float = 0.75
) -> DataFrame:
    """Fit center, precision (row-major) and log_determinant to the `point` arrays of each `scope`.

    Every step uses all points. They are pre-aggregated into narrow distance bins (shells) before any shuffle, so
    a large scope doesn't overload a single task. `support` is the fraction of points included in the estimate.
    """
    if not 0.5 <= support < 1:
        raise ValueError("The support is at least half of the points and less than all")
    models = LookupTable.of(_starts(points, dimensions), ["scope"])
    for _ in range(_MAX_STEPS):
        models = LookupTable.of(
            _concentration_step(models.join_to(points), dimensions, support), ["scope"]
        )
        if not models.table.where(
            f"previous - log_determinant > {_LOG_DETERMINANT_TOLERANCE}"
        ).count():
            break
    best_model = F.min(struct("log_determinant", "start", "center", "precision")).alias(
        "best"
    )
    return (
        models.table.groupBy("scope")
        .agg(best_model)
        .select("scope", "best.*")
        .drop("start")
    )


def squared_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of `point` from `center` under `precision`."""
    deltas = [f"(point[{i}] - center[{i}])" for i in range(dimensions)]
    terms = (
        f"{2 - (i == j)} * {deltas[i]} * {deltas[j]} * precision[{i * dimensions + j}]"
        for i, j in _dimension_pairs(dimensions)
    )
    return F.abs(expr(" + ".join(terms)))


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Approximate a chi-square quantile with the Wilson-Hilferty cube-root transformation."""
    return (
        degrees_of_freedom
        * _wilson_hilferty_distribution(degrees_of_freedom).inv_cdf(probability) ** 3
    )


def _wilson_hilferty_distribution(degrees_of_freedom: int) -> NormalDist:
    variance = 2 / (9 * degrees_of_freedom)
    return NormalDist(1 - variance, math.sqrt(variance))


def _consistency_factor(support: float, dimensions: int) -> float:
    """Return the factor by which the central points of a normal distribution underestimate its covariance."""
    squared_radius = chi_square_quantile(support, dimensions)
    return support / _wilson_hilferty_distribution(dimensions + 2).cdf(
        (squared_radius / (dimensions + 2)) ** (1 / 3)
    )


def _starts(points: DataFrame, dimensions: int) -> DataFrame:
    """Build two initial models per scope: the classical estimate, and the medians with identity covariance."""
    moments = (
        points.groupBy("scope")
        .agg(*_moment_sums(dimensions))
        .join(_medians(points), "scope")
    )
    identity = lit([float(i == j) for i, j in product(range(dimensions), repeat=2)])
    model_array = array(
        struct("center", "precision"),
        struct(*alias_columns(center=col("medians"), precision=identity)),
    )
    initial_models = _estimate_from_moments(moments, dimensions, 1.0).select(
        "scope", posexplode(model_array).alias("start", "model")
    )
    return initial_models.select(
        "scope", "start", "model.*", lit(math.inf).alias("log_determinant")
    )


def _medians(points: DataFrame) -> DataFrame:
    """Compute coordinate-wise medians to the nearest integer, which is precise enough for a unit-variance model."""
    coordinates = points.select("scope", posexplode("point"))
    counts = coordinates.groupBy("scope", "pos", rint("col").alias("value")).count()
    histogram = Histogram(counts, "value", "count")
    medians = histogram.grouped(["scope", "pos"]).agg(
        histogram.observed(0.5).alias("median")
    )
    ordered_medians = sort_array(collect_list(struct("pos", "median")))
    return medians.groupBy("scope").agg(ordered_medians["median"].alias("medians"))


def _concentration_step(
    points_with_models: DataFrame, dimensions: int, support: float
) -> DataFrame:
    """Refit each model on its nearest points. The distance bin at the cutoff gets a fractional weight."""
    model_keys = ["scope", "start", "previous"]
    distance_bin = floor(
        log2(squared_distance(dimensions) + 1e-3) * _SHELLS_PER_DOUBLING
    ).alias("shell")
    binned_points = points_with_models.withColumn(
        "previous", col("log_determinant")
    ).select(*model_keys, "point", distance_bin)
    bin_moments = binned_points.groupBy(*model_keys, "shell").agg(
        *_moment_sums(dimensions)
    )
    model_window = Window.partitionBy(*model_keys)
    remaining_support = support * F.sum("n").over(model_window) - (
        F.sum("n").over(model_window.orderBy("shell")) - col("n")
    )
    support_bins = bin_moments.withColumn(
        "part", least(remaining_support / col("n"), lit(1.0))
    ).where("part > 0")
    weighted_sums = (
        expr(f"sum(part * {name}) AS {name}") for name in _moment_terms(dimensions)
    )
    estimates = _estimate_from_moments(
        support_bins.groupBy(*model_keys).agg(*weighted_sums),
        dimensions,
        _consistency_factor(support, dimensions),
    )
    return estimates.select(*model_keys, "center", "precision", "log_determinant")


def _estimate_from_moments(
    moments: DataFrame, dimensions: int, correction_factor: float
) -> DataFrame:
    """Add center, precision and log_determinant to rows of moment sums."""
    center = ", ".join(f"m{i} / n" for i in range(dimensions))
    covariance = ", ".join(
        f"{correction_factor}D * (m{min(i, j)}_{max(i, j)} - m{i} * m{j} / n) / n + {int(i == j)}"
        for i, j in product(range(dimensions), repeat=2)
    )
    return moments.select(
        "*",
        expr(f"array({center}) AS center"),
        _invert_matrix(expr(f"array({covariance})"), dimensions),
    )


def _invert_matrix(matrix: Column, size: int) -> Column:
    """Invert a positive definite matrix by Gauss-Jordan elimination, returning precision and log_determinant."""

    def eliminate(state: Column, k: Column) -> Column:
        cells = state["precision"]
        pivot = cells[k * size + k]

        def update_cell(cell: Column, index: Column) -> Column:
            row = (index / size).cast("int")
            column = index % size
            return (
                when((row == k) & (column == k), 1 / pivot)
                .when(row == k, cell / pivot)
                .when(column == k, -cell / pivot)
                .otherwise(
                    cell - cells[row * size + k] * cells[k * size + column] / pivot
                )
            )

        log_determinant = state["log_determinant"] + log(pivot)
        return struct(
            *alias_columns(
                precision=transform(cells, update_cell), log_determinant=log_determinant
            )
        )

    initial_state = struct(*alias_columns(precision=matrix, log_determinant=lit(0.0)))
    return inline(
        array(aggregate(sequence(lit(0), lit(size - 1)), initial_state, eliminate))
    )


def _moment_sums(dimensions: int) -> list[Column]:
    return [
        expr(f"sum({term}) AS {name}")
        for name, term in _moment_terms(dimensions).items()
    ]


def _moment_terms(dimensions: int) -> dict[str, str]:
    """Map column names to the SQL terms whose sums give the count, mean and covariance."""
    first_moments = {f"m{i}": f"point[{i}]" for i in range(dimensions)}
    return (
        {"n": "1D"}
        | first_moments
        | {
            f"m{i}_{j}": f"point[{i}] * point[{j}]"
            for i, j in _dimension_pairs(dimensions)
        }
    )


def _dimension_pairs(dimensions: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(dimensions), 2))
