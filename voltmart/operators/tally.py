"""Count rows by case-insensitive grouping keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count

from voltmart.functions.expressions import alias_columns
from voltmart.functions.measures import sum_columns
from voltmart.functions.text import fold


def aggregate_registrations(
    rows: DataFrame, keys: Sequence[str], /, **totals: Column
) -> DataFrame:
    """Compute the `registrations` count and any additive `totals` by `keys`, case-folding string keys.

    Rows are pre-aggregated by their raw keys, so case folding runs once per distinct key instead of once
    per row. Both steps use partial aggregation before the shuffle, so a hot key doesn't cause skew.
    """
    totals = {"registrations": count("*"), **totals}
    pre_aggregated = rows.groupBy(*keys).agg(*alias_columns(**totals))
    string_keys = [
        key for key, dtype in pre_aggregated.dtypes if key in keys and dtype == "string"
    ]
    if not string_keys:
        return pre_aggregated
    normalized_keys = [
        fold(key).alias(key) if key in string_keys else key for key in keys
    ]
    return pre_aggregated.groupBy(*normalized_keys).agg(*sum_columns(*totals))
