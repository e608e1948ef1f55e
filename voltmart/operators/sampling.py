"""Stratified systematic sampling with an exact sample size, without sorting the strata.

Rows are logically ordered by hash within each stratum and sampled at a fixed interval from a random offset. The
number of sample points in a range of rows depends only on its start and end positions. It is therefore enough to
compute cumulative row counts per hash bucket and subdivide only the few buckets that contain a sample point.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    expr,
    least,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from voltmart.operators.lookup import lookup
from voltmart.operators.materialize import materialize

# Start with few buckets so that partial aggregation is effective; use many once few candidate rows remain.
_COARSE_BUCKETS, _FINE_BUCKETS = 256, 65_536
_POSITION_COLUMNS = ("stratum_rows", "_drawn", "_start", "_before")


def systematic_sample(
    df: DataFrame,
    strata: Sequence[str],
    size: int,
    *,
    balance: Sequence[str] = (),
    seed: int = 0,
) -> DataFrame:
    """Sample `size` rows per stratum, or all rows if there are fewer, and add `stratum_rows` and `sample_weight`.

    Rows in a stratum have equal selection probability, and duplicates count as separate rows. Rows are ordered by
    `balance` first, so each of its values is sampled proportionally to within one row. The `strata` and `balance`
    columns must be non-null. The sample depends on row values and the seed, not on input order or partitioning.
    """
    input_cols = df.columns
    row_hash = xxhash64(lit(seed), *input_cols)
    coarse_keys = [*strata, *balance, "_coarse"]
    fine_keys = [*coarse_keys, "_fine"]
    bucketed = df.withColumns(
        {"_coarse": pmod(row_hash, lit(_COARSE_BUCKETS)), "_rows": lit(1)}
    )

    stratum_rows = F.sum("_rows").over(Window.partitionBy(*strata))
    counts = _sum_row_counts(bucketed, coarse_keys).withColumn(
        "stratum_rows", stratum_rows
    )
    start = pmod(xxhash64(lit(seed), *strata), "stratum_rows")
    buckets = counts.withColumns(
        {"_drawn": least("stratum_rows", lit(size)), "_start": start, "_before": lit(0)}
    )
    candidates = lookup(
        bucketed,
        _select_sampled_parts(buckets, strata, coarse_keys).select(
            *coarse_keys, *_POSITION_COLUMNS
        ),
        coarse_keys,
    )

    fine_bucket = pmod(shiftright(row_hash, 32), lit(_FINE_BUCKETS))
    row_counts = materialize(
        _sum_row_counts(
            candidates, [*input_cols, "_coarse", *_POSITION_COLUMNS]
        ).withColumn("_fine", fine_bucket)
    )
    sampled_buckets = _select_sampled_parts(
        _sum_row_counts(row_counts, [*fine_keys, *_POSITION_COLUMNS]),
        coarse_keys,
        ["_fine"],
    ).select(*fine_keys, *_POSITION_COLUMNS)
    sampled_rows = _select_sampled_parts(
        lookup(row_counts.drop(*_POSITION_COLUMNS), sampled_buckets, fine_keys),
        fine_keys,
        [row_hash, *input_cols],
    )

    weights = array_repeat(
        col("stratum_rows") / col("_drawn"), col("_marks").cast("int")
    )
    return sampled_rows.select(
        *input_cols, "stratum_rows", explode(weights).alias("sample_weight")
    )


def _sum_row_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("_rows").alias("_rows"))


def _select_sampled_parts(
    parts: DataFrame, parent_keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the parts that contain sample points, counted in `_marks`.

    `_before` holds the parent group's row offset on input and the part's own offset on output.
    """
    cumulative_rows = F.sum("_rows").over(
        Window.partitionBy(*parent_keys).orderBy(*order_by)
    )
    sample_points_up_to = "(({}) * _drawn + _start) div stratum_rows".format
    return (
        parts.withColumn("_before", col("_before") + cumulative_rows - col("_rows"))
        .withColumn(
            "_marks",
            expr(
                f"{sample_points_up_to('_before + _rows')} - {sample_points_up_to('_before')}"
            ),
        )
        .where("_marks > 0")
    )
