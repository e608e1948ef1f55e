"""Fuzzy matching of misspelled names without pairwise comparisons."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    min_by,
    sequence,
    struct,
)

from voltmart.functions.measures import sum_columns
from voltmart.functions.text import is_filled
from voltmart.operators.components import COMPONENT, with_components
from voltmart.operators.lookup import lookup
from voltmart.operators.materialize import materialize
from voltmart.operators.skew_join import skew_join
from voltmart.operators.tally import aggregate_registrations


def spelling_groups(
    facts: DataFrame, scope_cols: Sequence[str], name_col: str
) -> DataFrame:
    """Return each spelling in `name_col` with its group's most frequent spelling and the group size.

    Within the same `scope_cols` values, such as a county, two spellings are linked if their edit distance is 1
    (one insertion, deletion or substitution). Groups are the connected components of these links.
    """
    spellings = materialize(aggregate_registrations(facts, [*scope_cols, name_col]))
    variants = _with_wildcard_variants(spellings, name_col)
    components = with_components(
        spellings,
        [*scope_cols, name_col],
        [*scope_cols, "before_gap", "after_gap"],
        variants,
    )
    groups = components.groupBy(COMPONENT).agg(
        min_by(name_col, struct(-col("registrations"), name_col)).alias(
            f"usual_{name_col}"
        ),
        count("*").alias("group_spellings"),
    )
    return lookup(components, groups, [COMPONENT]).drop(COMPONENT)


def model_spellings(
    facts: DataFrame, min_frequency_ratio: int = 5, min_prefix_rows: int = 3
) -> DataFrame:
    """Return each model spelling per make with its canonical spelling and the group size.

    Distinct models often differ by one character, so an edit distance of 1 is not enough. A spelling is treated
    as a typo of its most frequent neighbour only if that neighbour is at least `min_frequency_ratio` times as
    common and is not itself a typo. The most frequent spelling for a VIN prefix is never treated as a typo if it
    has at least `min_prefix_rows` registrations with that prefix.
    """
    model_keys = ["make", "model"]
    prefix_counts = materialize(aggregate_registrations(facts, [*model_keys, "vin"]))
    spellings = materialize(
        prefix_counts.groupBy(*model_keys).agg(*sum_columns("registrations"))
    )
    # Sort by registration count descending, breaking ties alphabetically.
    sort_key = struct((-col("registrations")).alias("fewer"), "model")
    top_models = (
        prefix_counts.where(is_filled("vin"))
        .groupBy("make", "vin")
        .agg(F.min(sort_key).alias("leader"))
    )
    valid_models = (
        top_models.where(-col("leader.fewer") >= min_prefix_rows)
        .select("make", "leader.model")
        .distinct()
    )

    variants = _with_wildcard_variants(spellings, "model")
    blocking_keys = ["make", "before_gap", "after_gap"]
    candidates = skew_join(
        variants.join(valid_models, model_keys, "left_anti"),
        variants.groupBy(*blocking_keys).agg(F.min(sort_key).alias("best")),
        blocking_keys,
    )
    best_matches = candidates.groupBy(*model_keys, "registrations").agg(
        F.min("best").alias("best")
    )
    typos = best_matches.where(
        -col("best.fewer") >= min_frequency_ratio * col("registrations")
    )
    typos = materialize(
        typos.select(*model_keys, col("best.model").alias("usual_model"))
    )
    corrections = typos.join(
        typos.selectExpr("make", "model AS usual_model"),
        ["make", "usual_model"],
        "left_anti",
    )

    resolved_df = spellings.join(corrections, model_keys, "left").withColumn(
        "usual_model", coalesce("usual_model", "model")
    )
    group_sizes = resolved_df.groupBy("make", "usual_model").agg(
        count("*").alias("group_spellings")
    )
    return lookup(resolved_df, group_sizes, ["make", "usual_model"]).select(
        *resolved_df.columns, "group_spellings"
    )


def _with_wildcard_variants(spellings: DataFrame, name_col: str) -> DataFrame:
    """Explode each name into every prefix and suffix pair separated by a gap of zero or one character.

    Two distinct names share a variant if and only if their edit distance is 1, so matches need no verification.
    """
    return (
        spellings.withColumn("kept", explode(sequence(lit(0), length(name_col))))
        .withColumn("gap", explode(lit([0, 1])))
        .where(f"kept + gap <= length({name_col})")
        .selectExpr(
            "*",
            f"left({name_col}, kept) AS before_gap",
            f"substr({name_col}, kept + gap + 1) AS after_gap",
        )
    )
