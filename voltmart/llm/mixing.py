"""Temperature mixing: sample a token budget from the sources of a corpus using smoothed proportions.

A source with a fraction p of the tokens gets a weight proportional to p ** exponent. An exponent of 1 preserves
the natural mix and 0 weights all sources equally. Each source then fills its share of the budget from its
documents, which are hashed into blocks; every pass over a source (an epoch) reads the blocks in a new random order.
"""

import math
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    log,
    pmod,
    shiftright,
    size,
    xxhash64,
    zeroifnull,
)

from voltmart.functions.expressions import alias_columns
from voltmart.llm.columns import pack_columns, group_key, unpack_columns, split_words
from voltmart.llm.workspace import stored
from voltmart.operators.lookup import LookupTable
from voltmart.operators.skew_join import skew_join

# A single aggregation evaluates every midpoint that the next six bisection steps could need.
_BISECTIONS_PER_PASS = 6
_PASSES = 4
_RANGE_BITS = 12


@dataclass(frozen=True)
class MixTarget:
    """Constraints on the mix. If the target entropy needs more repetition than allowed, max_epochs takes precedence.

    entropy: target entropy of the weights, as a fraction of the entropy of uniform weights.
    max_epochs: maximum number of passes over any source's tokens.
    budget: number of tokens to sample, as a multiple of the corpus token count.
    exhaust: treat the budget as a minimum and sample as much as the weights allow within max_epochs.
    """

    entropy: float = 0.98
    max_epochs: float = 4.0
    budget: float = 1.0
    exhaust: bool = False

    def __post_init__(self) -> None:
        if not 0 <= self.entropy <= 1:
            raise ValueError("The target entropy is a fraction between 0 and 1")
        if not 0 < self.budget <= self.max_epochs:
            raise ValueError(
                "The budget must be positive, and no mix can fill one above max_epochs"
            )


def mix_sources(
    documents: DataFrame,
    target: MixTarget = MixTarget(),
    *,
    tokens: Column | None = None,
    block_documents: int = 1024,
    seed: int = 0,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Sample documents (doc_id, text, source), returning one row each time a document is selected.

    Returns the `keep` columns plus n_tokens, epoch (zero-based), position, the source's weight and the exponent.
    The position ranges from 0 to 1 within each source, so sorting by it interleaves the sources proportionally.
    Documents are never truncated, so a source may exceed its budget by less than one document.

    `tokens` is the per-document token count, defaulting to the word count plus one separator. The minimum count
    is one, so null and empty texts are sampled like any others. A null source is treated as its own source, and
    duplicate rows are separate documents. The sample depends on the rows and the seed, not on partitioning.
    Empty input returns an empty result.
    """
    n_tokens = (
        size(split_words("text")) + 1 if tokens is None else greatest(tokens, lit(1))
    )
    sample_hash = xxhash64("doc_id", "text", lit(seed))
    sampling_columns = alias_columns(
        key=group_key("source"), n_tokens=n_tokens.cast("long"), draw=sample_hash
    )
    with_counts = stored(
        documents.select(pack_columns(documents, keep), *sampling_columns)
    )
    sources = stored(
        with_counts.groupBy("key").agg(
            *alias_columns(documents=count("*"), supply=F.sum("n_tokens"))
        )
    )
    budgets = LookupTable.of(compute_source_budgets(sources, target), ["key"])

    with_blocks = budgets.join_to(with_counts).withColumn(
        "block", pmod("draw", ceil(col("documents") / block_documents))
    )
    with_offsets = with_blocks.withColumn(
        "offset", _sum_before("n_tokens", ["key", "block"], ["draw"])
    )
    start = col("block_start") + col("offset")
    sampled = with_offsets.join(
        _compute_block_offsets(with_blocks, seed), ["key", "block"]
    ).where(start < col("budget"))
    return unpack_columns(
        sampled,
        "n_tokens",
        "epoch",
        "weight",
        "exponent",
        position=start / col("budget"),
    )


def compute_source_budgets(sources: DataFrame, target: MixTarget) -> DataFrame:
    """Add exponent, weight and budget (in tokens). Expects one row per source with its token count in `supply`."""
    mix = _bisect_exponent(sources, target)
    weight = F.pow("supply", mix.exponent) / mix.normaliser
    max_tokens = col("supply") * target.max_epochs
    if target.exhaust:
        # The smallest source reaches its limit first, so the other budgets are scaled relative to it.
        budget = max_tokens * F.pow(mix.smallest / col("supply"), 1 - mix.exponent)
    else:
        budget = least(weight * target.budget * mix.tokens, max_tokens)
    rounded_budget = greatest(F.round(budget), lit(1)).cast("long")
    return sources.withColumns(
        {"exponent": lit(mix.exponent), "weight": weight, "budget": rounded_budget}
    )


def _bisect_exponent(sources: DataFrame, target: MixTarget) -> Row:
    """Find the most uniform mix whose entropy and epochs are within the target. Both decrease as the exponent grows."""

    def meets_constraints(mix: Row) -> bool:
        epochs = (
            target.budget
            * mix.tokens
            * mix.smallest ** (mix.exponent - 1)
            / mix.normaliser
        )
        entropy = (
            math.log(mix.normaliser) - mix.exponent * mix.weighted_logs / mix.normaliser
        )
        return (
            epochs <= target.max_epochs
            and entropy <= target.entropy * math.log(mix.sources) + 1e-12
        )

    low, high, steps = 0.0, 1.0, 2**_BISECTIONS_PER_PASS
    best_mix = Row(exponent=1.0, normaliser=1.0, tokens=0, smallest=0)
    for _ in range(_PASSES):
        mixes = _evaluate_exponents(
            sources,
            sorted({low + (high - low) * step / steps for step in range(steps + 1)}),
        )
        if len(mixes) < 2:
            break
        best_idx = bisect_left(mixes, True, hi=len(mixes) - 1, key=meets_constraints)
        best_mix = mixes[best_idx]
        low, high = mixes[max(best_idx - 1, 0)].exponent, best_mix.exponent
    return best_mix


def _evaluate_exponents(sources: DataFrame, exponents: list[float]) -> list[Row]:
    """Aggregate mix statistics across all sources for each candidate exponent."""
    raw_weight = F.pow("supply", "exponent")
    aggs = alias_columns(
        normaliser=F.sum(raw_weight),
        weighted_logs=F.sum(raw_weight * log("supply")),
        tokens=F.sum("supply"),
        smallest=F.min("supply"),
        sources=count("*"),
    )
    return sorted(
        sources.withColumn("exponent", explode(lit(exponents)))
        .groupBy("exponent")
        .agg(*aggs)
        .collect()
    )


def _compute_block_offsets(documents: DataFrame, seed: int) -> DataFrame:
    """Compute each block's offset in its source's token stream, for every epoch in which it starts within budget.

    The running total is computed within ranges of the random sort key and then across ranges, so the blocks of a
    large source never all end up in one task.
    """
    blocks = documents.groupBy("key", "block", "supply", "budget").agg(
        F.sum("n_tokens").alias("tokens")
    )
    epoch_blocks = (
        blocks.withColumn(
            "epoch", explode(expr("sequence(0, int((budget - 1) div supply))"))
        )
        .withColumn("turn", xxhash64("key", "block", "epoch", lit(seed)))
        .withColumn("range", shiftright("turn", 64 - _RANGE_BITS))
    )
    range_keys = ["key", "epoch", "range"]
    ranges = epoch_blocks.groupBy(*range_keys).agg(F.sum("tokens").alias("tokens"))
    range_starts = ranges.select(
        *range_keys,
        _sum_before("tokens", ["key", "epoch"], ["range"]).alias("range_start"),
    )
    start = (
        col("epoch") * col("supply")
        + col("range_start")
        + _sum_before("tokens", range_keys, ["turn", "block"])
    )
    block_offsets = skew_join(epoch_blocks, range_starts, range_keys).withColumn(
        "block_start", start
    )
    return block_offsets.where("block_start < budget").select(
        "key", "block", "epoch", "block_start"
    )


def _sum_before(column: str, partition_by: list[str], order_by: list[str]) -> Column:
    preceding_rows = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return zeroifnull(F.sum(column).over(preceding_rows))
