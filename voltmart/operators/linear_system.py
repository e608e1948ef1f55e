"""Sparse, symmetric, positive definite equations, by conjugate gradients with the diagonal as preconditioner.

Both solvers take `equations` (unknown, diagonal, target) and the off-diagonal `entries` (a, b, weight), each
pair of unknowns once. They return (unknown, solution) with a residual no longer than `tolerance`, and raise
ArithmeticError if they don't get there.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from voltmart.operators.lookup import lookup
from voltmart.operators.materialize import materialize_with_aggregates

MAX_STEPS = 10_000


def solve_in_memory(
    equations: DataFrame, entries: DataFrame, tolerance: float
) -> DataFrame:
    """For a system whose size the caller has checked."""
    system = equations.toArrow()
    matrix = entries.toArrow()
    a, b = (pc.index_in(matrix[end], system["unknown"]).to_numpy() for end in "ab")
    weight = matrix["weight"].to_numpy()
    diagonal = system["diagonal"].to_numpy()

    solution = np.zeros(len(system))
    residual = system["target"].to_numpy()
    direction = residual / diagonal
    for _ in _iterate_steps():
        if np.linalg.norm(residual) <= tolerance:
            break
        image = diagonal * direction
        np.add.at(image, a, weight * direction[b])
        np.add.at(image, b, weight * direction[a])
        energy = residual @ (residual / diagonal)
        step = energy / (direction @ image)
        solution = solution + step * direction
        residual = residual - step * image
        direction = (
            residual / diagonal + residual @ (residual / diagonal) / energy * direction
        )
    return equations.sparkSession.createDataFrame(
        pa.table({"unknown": system["unknown"], "solution": solution})
    )


def solve_on_cluster(
    equations: DataFrame, entries: DataFrame, tolerance: float
) -> DataFrame:
    """For a system of any size: the vectors are columns, and each step is a join and two checkpoints."""
    matrix = entries.selectExpr("stack(2, a, b, b, a) AS (row, unknown)", "weight")
    progress = {
        "energy": expr("sum(residual * residual / diagonal)"),
        "error": expr("sum(residual * residual)"),
    }

    start = equations.selectExpr(
        "unknown", "diagonal", "0D AS solution", "target AS residual", "0D AS direction"
    )
    vectors, now = materialize_with_aggregates(start, **progress)
    momentum = 0.0
    for _ in _iterate_steps():
        if (now["error"] or 0) <= tolerance**2:
            break
        vectors = vectors.withColumn(
            "direction", expr("residual / diagonal") + momentum * col("direction")
        )
        terms = lookup(matrix, vectors.select("unknown", "direction"), ["unknown"])
        products = terms.groupBy(col("row").alias("unknown")).agg(
            expr("sum(weight * direction) AS product")
        )
        image = expr("diagonal * direction + zeroifnull(product)")
        vectors, along = materialize_with_aggregates(
            vectors.join(products, "unknown", "left").withColumn("image", image),
            curvature=expr("sum(direction * image)"),
        )
        step = now["energy"] / along["curvature"]
        moved = vectors.withColumns(
            {
                "solution": col("solution") + step * col("direction"),
                "residual": col("residual") - step * col("image"),
            }
        )
        vectors, after = materialize_with_aggregates(
            moved.select(*start.columns), **progress
        )
        momentum = after["energy"] / now["energy"]
        now = after
    return vectors.select("unknown", "solution")


def _iterate_steps() -> Iterator[int]:
    yield from range(MAX_STEPS)
    raise ArithmeticError(f"The equations haven't converged in {MAX_STEPS} steps")
