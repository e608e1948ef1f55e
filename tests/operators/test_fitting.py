"""Tests for quantiles, shrinkage, ridge regression and k-means against NumPy and hand-computed values."""

from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.support import rows, values
from voltmart.operators.kmeans import cluster_shares
from voltmart.operators.quantiles import Histogram
from voltmart.operators.ridge import MAX_ENTRIES_IN_MEMORY, ridge_effects
from voltmart.operators.shrinkage import (
    ESTIMATE,
    HeldOutError,
    Level,
    fit_means,
    observation_sums,
)
from voltmart.sources.tables import create_literal_table


def test_histogram_quantiles_match_unaggregated_quantiles(spark):
    counts = [(None, 9), (-3, 1), (10, 4), (10, 2), (25, 1), (2**31 - 1, 2)]
    observations = [value for value, weight in counts[1:] for _ in range(weight)]
    probabilities = [0.01, 0.1, 0.5, 0.75, 0.85, 1.0]
    histogram = Histogram(
        create_literal_table(spark, counts, "value int, weight bigint"),
        "value",
        "weight",
    )
    actual_df = histogram.grouped([]).agg(
        *map(histogram.interpolated, probabilities),
        *map(histogram.observed, probabilities)
    )
    expected = [
        np.quantile(observations, probabilities, method=method)
        for method in ("linear", "inverted_cdf")
    ]
    assert list(actual_df.first()) == pytest.approx(np.concatenate(expected))


def fit_shrinkage_estimates(spark, observations, **options):
    df = create_literal_table(
        spark,
        observations,
        "family string, cell string, outcome int, n int, held_out boolean",
    )
    cells_df = df.groupBy("family", "cell").agg(
        *observation_sums(col("outcome"), col("n"), col("held_out"))
    )
    fit = fit_means(cells_df, [Level(("family",), 2)], cell_prior_weight=2, **options)
    return dict(rows(fit.rows, "cell", ESTIMATE)), fit.held_out


def test_cell_without_observations_falls_back_to_parent_estimate(spark):
    observed = [("a", "a1", 100, 2, False), ("b", "b1", 20, 2, True)]
    estimates, error = fit_shrinkage_estimates(
        spark, [*observed, ("a", "a2", None, 5, True), ("c", "c1", None, 1, False)]
    )
    assert estimates == {"a1": 90, "a2": 80, "b1": 30, "c1": 60}
    assert error == HeldOutError(rows=2, rmse=80, overall_mean_rmse=80)


def test_estimates_are_clipped_to_margin(spark):
    estimates, _ = fit_shrinkage_estimates(
        spark, [("a", "a1", 1, 10**6, False), ("b", "b1", 0, 10**6, False)], margin=0.01
    )
    assert estimates == {"a1": 0.99, "b1": 0.01}


def test_estimates_are_null_without_observations(spark):
    assert fit_shrinkage_estimates(spark, [("a", "a1", None, 3, False)]) == (
        {"a1": None},
        HeldOutError(0, None, None),
    )


@pytest.mark.parametrize("limit", [MAX_ENTRIES_IN_MEMORY, 0])
def test_ridge_effects_match_closed_form_solution(spark, limit):
    cells = [
        ("x", "p", "only", 50, 5000),
        ("x", "q", "only", 1, 400),
        ("y", "q", "only", 3, 90),
    ]
    df = create_literal_table(
        spark, cells, "a string, b string, c string, weight bigint, total bigint"
    )
    design = np.array([[1, 0, 1, 0, 1], [1, 0, 0, 1, 1], [0, 1, 0, 1, 1]])
    weight, total = np.array([cell[3:] for cell in cells]).T
    normal_matrix = design.T @ (
        design * weight[:, None]
    ) + 0.01 * weight.sum() * np.eye(5)
    expected = np.linalg.solve(
        normal_matrix, design.T @ (total - weight * total.sum() / weight.sum())
    )
    actual = rows(
        ridge_effects(df, ["a", "b", "c"], penalty=0.01, max_entries_in_memory=limit)
    )
    assert [row[1:3] for row in actual] == [
        ("x", 51),
        ("y", 3),
        ("p", 50),
        ("q", 4),
        ("only", 54),
    ]
    assert [row[3] for row in actual] == pytest.approx(expected, abs=1e-3)
    with patch("voltmart.operators.linear_system.MAX_STEPS", 1), pytest.raises(
        ArithmeticError, match="converged"
    ):
        ridge_effects(df, ["a", "b", "c"], penalty=0.01, max_entries_in_memory=limit)


@pytest.mark.parametrize(
    ("shares", "clusters"),
    [
        ([0.1] * 7, 1),
        ([0.1, 0.1, 0.1, 1.0], 2),
        ([0.5 + n / 1e6 for n in range(9)], 3),
        ([0, 0.5, 1, 1], 3),
    ],
)
def test_cluster_count_is_min_of_k_and_distinct_points(spark, shares, clusters):
    points_df = create_literal_table(
        spark, [(float(share), 3) for share in shares], "share double, weight int"
    )
    assert set(
        values(cluster_shares(points_df, ["share"], "weight", 3, "c"), "c")
    ) == set(range(1, clusters + 1))


def test_kmeans_recovers_well_separated_clusters(spark):
    centers = {1: (0.9, 0.1), 2: (0.5, 0.9), 3: (0.1, 0.2)}
    points = [
        (label, x + n / 200, y - n / 300, n + 1)
        for label, (x, y) in centers.items()
        for n in range(10)
    ]
    df = create_literal_table(
        spark, points, "crowd int, x double, y double, weight int"
    )
    assert set(
        rows(cluster_shares(df, ["x", "y"], "weight", 3, "c"), "crowd", "c")
    ) == {(1, 1), (2, 2), (3, 3)}
