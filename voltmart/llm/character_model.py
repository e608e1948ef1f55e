"""Variable-order character Markov models, stored as Spark tables that scale with the training data.

Probabilities across orders are combined with Witten-Bell interpolation. Singleton n-grams are pruned and their mass
backs off to the next shorter context, so the effective order depends on the data. All other n-grams are retained.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    left,
    lit,
    log,
    regexp_extract_all,
    sequence,
    substring,
    when,
)

from voltmart.llm.workspace import workspace
from voltmart.operators.lookup import LookupTable

# Start and end padding characters, and the alphabet size used for the uniform probability of unseen characters.
_START, _END = "\x02", "\x03"
ALPHABET_SIZE = 0x110000
# Spark scans a string from the start to find a character offset, so long texts are split into overlapping chunks first.
_CHUNK_CHARS = 256


@dataclass(frozen=True)
class CharacterModels:
    """Per-label models: `shares` holds discounted n-gram probabilities and `escapes` holds context backoff weights."""

    order: int
    shares: LookupTable
    escapes: LookupTable

    def knows(self, *labels: str) -> bool:
        """Return whether every given label has at least one fitted n-gram."""
        fitted_labels = self.shares.table.select("label").where(
            col("label").isin(*labels)
        )
        return fitted_labels.distinct().count() == len(labels)

    def log_probabilities(self, ngrams: DataFrame) -> DataFrame:
        """Compute the log_probability of the last character given its context, per `label` and `full_gram`."""
        suffixes = ngrams.select(
            "label", "full_gram", _explode_suffixes(self.order)
        ).withColumn("context", _ngram_context())
        weighted = self.escapes.join_to(self.shares.join_to(suffixes, "left"), "left")
        probability = lit(1 / ALPHABET_SIZE)
        for length in range(1, self.order + 2):
            share, escape = (
                F.max(when(F.length("gram") == length, col(name)))
                for name in ("share", "escape")
            )
            probability = (
                coalesce(share, lit(0.0)) + coalesce(escape, lit(1.0)) * probability
            )
        return weighted.groupBy("label", "full_gram").agg(
            log(probability).alias("log_probability")
        )


def extract_ngrams(texts: DataFrame, order: int, *keep: str) -> DataFrame:
    """Return the `keep` columns and a full_gram with `order` context characters per `text` character and end marker."""
    padded_text = concat(lit(_START * order), "text", lit(_END))
    chunk_pattern = lit(
        f"(?s)(?=(.{{{order + 1},{order + _CHUNK_CHARS}}})).{{1,{_CHUNK_CHARS}}}"
    )
    chunks = texts.select(
        *keep, explode(regexp_extract_all(padded_text, chunk_pattern, 1)).alias("piece")
    )
    ngram_starts = chunks.withColumn(
        "start", explode(sequence(lit(1), F.length("piece") - order))
    )
    return ngram_starts.select(
        *keep, substring("piece", col("start"), order + 1).alias("full_gram")
    )


def fit_character_models(examples: DataFrame, order: int) -> CharacterModels:
    """Fit one model per `label` from n-gram counts over the full `text` of every example."""
    with workspace(examples.sparkSession) as store:
        pruned_counts = store(_count_ngrams(examples, order).where(col("count") > 1))
        shares = pruned_counts.select(
            "label", "gram", (col("count") / col("mass")).alias("share")
        )
        escape = (F.max("mass") - F.sum("count")) / F.max("mass")
        escapes = pruned_counts.groupBy("label", _ngram_context().alias("context")).agg(
            escape.alias("escape")
        )
        return CharacterModels(
            order,
            LookupTable.of(shares, ["label", "gram"]),
            LookupTable.of(escapes, ["label", "context"]),
        )


def _count_ngrams(examples: DataFrame, order: int) -> DataFrame:
    """Return each n-gram's count and context mass. A window partition has one row per distinct next character."""
    full_gram_counts = (
        extract_ngrams(examples, order, "label").groupBy("label", "full_gram").count()
    )
    suffixes = full_gram_counts.select("label", "count", _explode_suffixes(order))
    counts = suffixes.groupBy("label", "gram").agg(F.sum("count").alias("count"))
    return counts.withColumn(
        "mass",
        F.sum(col("count") + 1).over(Window.partitionBy("label", _ngram_context())),
    )


def _explode_suffixes(order: int) -> Column:
    suffixes = (
        substring("full_gram", -length, length) for length in range(1, order + 2)
    )
    return explode(array(*suffixes)).alias("gram")


def _ngram_context() -> Column:
    return left("gram", F.length("gram") - 1)
