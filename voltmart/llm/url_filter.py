"""Rule-based URL filtering, with a character language model fallback for URLs that match no rule.

One character model is trained on the URLs the rules allow, and another on those they block. A URL's score is its
per-character log-likelihood ratio under the two models. Platt scaling (Platt, 1999), fitted on held-out URLs,
converts the score to the probability that the rule authors would block the URL.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    regexp_extract,
    struct,
    tanh,
    translate,
    when,
    xxhash64,
)

from voltmart.functions.expressions import first_match
from voltmart.functions.text import null_to_empty
from voltmart.llm.character_model import (
    CharacterModels,
    fit_character_models,
    extract_ngrams,
)
from voltmart.llm.columns import pack_columns, unpack_columns, text_digest
from voltmart.llm.workspace import workspace
from voltmart.operators.lookup import lookup

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_FOLDS = 5
# Held-out scores are clipped to this magnitude and binned to 0.001, which bounds the rows collected for calibration.
_MAX_SCORE = 20.0
_NEWTON_STEPS = 50
# Sum log-ratios as decimals so that scores don't depend on summation order.
_LOG_RATIO_TYPE = "decimal(18, 13)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A rule's verdict is '{ALLOW}' or '{BLOCK}'")

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """The allow and block character models, if trained, and a linear calibration from score to block log-odds."""

    characters: CharacterModels | None
    slope: float = 1.0
    intercept: float = 0.0

    def with_scores(self, df: DataFrame, url_col: str) -> DataFrame:
        """Add `score`, the per-character log-likelihood ratio (block minus allow) of the full URL."""
        if self.characters is None:
            return df.withColumn("score", lit(0.0))

        text = null_to_empty(url_col)
        with workspace(df.sparkSession) as store:
            texts = store(
                df.select(text.alias("text"))
                .distinct()
                .withColumn("digest", text_digest("text"))
            )
            ngrams = extract_ngrams(texts, self.characters.order, "digest")
            ratios = lookup(ngrams, _log_ratios(self.characters, ngrams), ["full_gram"])
            scores = ratios.groupBy("digest").agg(
                (F.sum("log_ratio").cast("double") / count("*")).alias("score")
            )
            return lookup(
                df.withColumn("digest", text_digest(text)), scores, ["digest"]
            ).drop("digest")

    def block_probability(self, score: Column) -> Column:
        return (1 + tanh((self.slope * score + self.intercept) / 2)) / 2


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    *,
    model: UrlModel | None = None,
    block_above: float = 0.5,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Classify pages by `url`. Return the `keep` columns plus host, path, rule, verdict, score and block_probability.

    The longest matching rule applies, and block takes precedence over allow for the same host and path. If no rule
    matches, the URL is blocked when its probability exceeds `block_above`. Unless `model` is provided, one is
    fitted on the pages that match a rule.

    Null URLs are treated as empty. Empty URLs and URLs without '://' get an empty host and path and match no rule.
    Duplicate URLs count once in training and all get the same verdict. Empty input returns an empty result.
    """
    url = null_to_empty("url")
    host = translate(
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 1), _CAPITALS, _CAPITALS.lower()
    )
    path = regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)
    parsed_df = pages.select(
        pack_columns(pages, keep), "url", host.alias("host"), path.alias("path")
    )
    labeled_df = parsed_df.withColumn("ruling", _match_rule(rules))

    model = model or fit_url_model(labeled_df.select("url", "ruling.verdict"))
    probability = model.block_probability(col("score"))
    return unpack_columns(
        model.with_scores(labeled_df, "url"),
        "host",
        "path",
        rule="ruling.rule",
        verdict=coalesce(
            "ruling.verdict", when(probability > block_above, BLOCK).otherwise(ALLOW)
        ),
        score="score",
        block_probability=probability,
    )


def fit_url_model(examples: DataFrame, order: int = 4) -> UrlModel:
    """Fit a model on distinct pairs of `url` and non-null `verdict`, using an 80/20 training/calibration split.

    If the training set lacks either class, every URL gets a score of 0 and a probability of 0.5. If the held-out
    set lacks either class, calibration is skipped and the raw score is used as the log-odds.
    """
    labeled_df = examples.where("verdict IS NOT NULL").select(
        col("verdict").alias("label"), null_to_empty("url")
    )
    distinct_df = labeled_df.toDF("label", "text").distinct()
    is_held_out = pmod(xxhash64("text"), _FOLDS) == 0
    models = fit_character_models(distinct_df.where(~is_held_out), order)
    if not models.knows(ALLOW, BLOCK):
        return UrlModel(None)

    uncalibrated_model = UrlModel(models)
    scored_df = uncalibrated_model.with_scores(distinct_df.where(is_held_out), "text")
    score_bin = F.round(greatest(least("score", lit(_MAX_SCORE)), lit(-_MAX_SCORE)), 3)
    counts = scored_df.groupBy(score_bin).agg(
        *(count_if(col("label") == verdict) for verdict in (ALLOW, BLOCK))
    )
    scores, allowed, blocked = np.array(counts.collect(), float).reshape(-1, 3).T
    if not (allowed.any() and blocked.any()):
        return uncalibrated_model
    return UrlModel(models, *_fit_platt_scaling(scores, allowed, blocked))


def _log_ratios(models: CharacterModels, ngrams: DataFrame) -> DataFrame:
    """Compute the log-probability ratio (block minus allow) of each distinct `full_gram`, including unseen ones."""
    queries = (
        ngrams.select("full_gram")
        .distinct()
        .withColumn("label", explode(lit([ALLOW, BLOCK])))
    )
    signed_log_prob = when(col("label") == BLOCK, 1).otherwise(-1) * col(
        "log_probability"
    )
    log_ratio = F.sum(signed_log_prob).cast(_LOG_RATIO_TYPE)
    return (
        models.log_probabilities(queries)
        .groupBy("full_gram")
        .agg(log_ratio.alias("log_ratio"))
    )


def _match_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the name and verdict of the highest-priority matching rule, or null if none matches."""
    host, path = col("host"), col("path")
    cases = [
        (
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
        )
    ]
    return (
        first_match(cases)
        if cases
        else lit(None).cast("struct<rule: string, verdict: string>")
    )


def _fit_platt_scaling(
    scores: np.ndarray, allowed: np.ndarray, blocked: np.ndarray
) -> list[float]:
    """Fit the slope and intercept with Newton's method. Label smoothing keeps them finite on separable scores."""
    totals = allowed + blocked
    targets = blocked * (blocked.sum() + 1) / (blocked.sum() + 2) + allowed / (
        allowed.sum() + 2
    )
    design, weights = np.column_stack([scores, np.ones_like(scores)]), np.zeros(2)

    def loss(candidate: np.ndarray) -> float:
        return totals @ np.logaddexp(0, design @ candidate) - targets @ (
            design @ candidate
        )

    for _ in range(_NEWTON_STEPS):
        probabilities = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = design.T * (totals * probabilities * (1 - probabilities)) @ design
        step = np.linalg.lstsq(hessian, design.T @ (targets - totals * probabilities))[
            0
        ]
        weights = min(
            (weights + step / 2**halvings for halvings in range(10)), key=loss
        )
    return weights.tolist()
