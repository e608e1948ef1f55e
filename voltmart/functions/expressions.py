"""Helpers for building column expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column with its keyword name, for use in `select` or `agg`."""
    return [column.alias(name) for name, column in columns.items()]


def first_match(cases: Iterable[tuple[Column, object]]) -> Column:
    """Build a CASE WHEN expression from (condition, value) pairs; null if no condition matches."""
    (condition, value), *remaining_cases = cases
    result = when(condition, value)
    for condition, value in remaining_cases:
        result = result.when(condition, value)
    return result


def evaluate_once(expression: Column) -> Column:
    """Wrap an expensive `select` or `withColumn` expression so that downstream filters don't recompute it.

    Predicate pushdown inlines an expression into every filter that references it. Spark doesn't do
    that across a generator, and exploding a single-element array preserves the row count.
    """
    return explode(array(expression))
