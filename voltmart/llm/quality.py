"""Quality filtering: reject documents that are statistical outliers for their language and source.

Two base rules reject texts that are too short or too repetitive to score. Every other text is converted to a
feature vector and rejected if its Mahalanobis distance from its peer group exceeds a chi-square cutoff. The peer
group's mean and covariance are estimated robustly, so outliers can't mask themselves by skewing the estimate.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    lit,
    min_by,
    posexplode,
    sqrt,
    struct,
    when,
)

from voltmart.llm.columns import pack_columns, group_key, unpack_columns
from voltmart.llm.robust_covariance import (
    chi_square_quantile,
    fit_robust_covariance,
    squared_distance,
)
from voltmart.llm.text_statistics import with_text_statistics
from voltmart.llm.workspace import stored, workspace
from voltmart.operators.lookup import LookupTable, lookup

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Per-text features. Proportions use the arcsine transform to stabilize their variance. Each feature is divided by
# a difference that is negligible even in a very uniform peer group. Text length itself is not a feature.
_FEATURE_EXPRESSIONS = (
    "ln(word_chars / n_words) / 0.1",
    "asin(sqrt(n_symbols / word_chars)) / 0.04",
    "asin(sqrt(n_capitals / word_chars)) / 0.08",
    "asin(sqrt(n_marks / word_chars)) / 0.06",
    "asin(sqrt(n_dup_lines / (n_lines + 1))) / 0.2",
    "asin(sqrt(n_repeat_words / n_words)) / 0.25",
    "ln(n_distinct_words) / ln(n_words) / 0.04",
)
_OUTPUT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def evaluate_quality(
    documents: DataFrame,
    *,
    confidence: float = 0.9999,
    support: float = 0.75,
    min_peers: int = 50,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Evaluate the quality of each document (text, lang, source).

    Returns the `keep` columns plus n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    kept, distance and peers. A (language, source) group with fewer than `min_peers` texts is too small to fit its
    own model and falls back to its language or, if that is also too small, to the whole corpus. `peers` records
    the level used. Distance and peers are null where a base rule failed.

    Null and empty texts have no words and fail the base rules. A null language or source is a distinct value.
    Duplicate rows are each counted and get the same result. Empty input returns an empty result.
    """
    dimensions = len(_FEATURE_EXPRESSIONS)
    texts = documents.select(
        pack_columns(documents, keep),
        "text",
        "lang",
        group_key("lang", "source").alias("group"),
    )
    base_failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    feature_vector = when(~base_failed, array(*map(expr, _FEATURE_EXPRESSIONS)))
    text_stats = stored(with_text_statistics(texts).drop("text")).withColumns(
        {"base_failed": base_failed, "point": feature_vector}
    )

    eligible_texts = text_stats.where(~col("base_failed"))
    scopes = LookupTable.of(_narrowest_scopes(eligible_texts, min_peers), ["group"])
    with workspace(documents.sparkSession) as store:
        scoped_points = eligible_texts.select("point", inline(_peer_scopes())).drop(
            "peers"
        )
        points = store(
            lookup(scoped_points, scopes.table.select("scope").distinct(), ["scope"])
        )
        models = scopes.table.join(
            fit_robust_covariance(points, dimensions, support), "scope"
        )
        scored = lookup(text_stats, models, ["group"], "left").withColumn(
            "squared", squared_distance(dimensions)
        )
    return unpack_columns(
        scored,
        *_OUTPUT_COLUMNS,
        kept=coalesce(
            col("squared") <= chi_square_quantile(confidence, dimensions), lit(False)
        ),
        distance=sqrt("squared"),
        peers=when(~col("base_failed"), col("peers")),
    )


def _peer_scopes() -> Column:
    """Return the peer groups a text belongs to, narrowest first."""
    keys = {"source": col("group"), "language": group_key("lang"), "corpus": lit("")}
    return array(
        *(
            struct(lit(level).alias("peers"), key.alias("scope"))
            for level, key in keys.items()
        )
    )


def _narrowest_scopes(eligible_texts: DataFrame, min_peers: int) -> DataFrame:
    """Select each group's narrowest scope with at least `min_peers` texts, falling back to the corpus."""
    group_counts = eligible_texts.groupBy("group", "lang").count()
    candidates = group_counts.select(
        "group", "count", posexplode(_peer_scopes())
    ).select("group", "count", "pos", "col.*")
    scope_sizes = candidates.groupBy("scope").agg(F.sum("count").alias("texts"))
    valid_scopes = lookup(candidates, scope_sizes, ["scope"]).where(
        (col("texts") >= min_peers) | (col("peers") == "corpus")
    )
    return valid_scopes.groupBy("group").agg(
        *(min_by(name, "pos").alias(name) for name in ("scope", "peers"))
    )
