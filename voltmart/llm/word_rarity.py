"""Order the words of a corpus by approximate frequency, without joining to a vocabulary.

Each token packs a word's frequency level above bits of its hash, so tokens sort rarest first. Words are hashed into
a fixed number of counters. A collision with a common word only makes a rare word sort later than it otherwise would.
"""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    lit,
    log2,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
)

from voltmart.llm.workspace import session_setting

_LEVELS_PER_DOUBLING = 2
_HASH_BITS = 24
_PAGE_BITS = 10
_FAST_MAP_BITS_SETTING = "spark.sql.codegen.aggregate.fastHashMap.capacityBit"


def with_rarity_tokens(df: DataFrame, bits: int) -> DataFrame:
    """Replace the 32-bit word `hashes` column with `tokens` based on word frequencies across all rows.

    The level table holds 2 ** bits integers regardless of corpus size. It is sent to tasks as a scalar subquery.
    Because it is referenced only once, Spark indexes it in place and never copies it into a row.
    """

    def to_token(word_hash: Column) -> Column:
        level = col("levels")[_counter_index(word_hash, bits)]
        # Make the elements non-nullable so that Spark can later sort the array as primitive integers.
        return coalesce(
            level.bitwiseOR(shiftrightunsigned(word_hash, 32 - _HASH_BITS)), lit(0)
        )

    with_levels_df = df.withColumn("levels", _build_level_table(df, bits).scalar())
    return with_levels_df.select(
        *df.drop("hashes").columns, transform("hashes", to_token).alias("tokens")
    )


def fast_hash_map_capacity(
    spark: SparkSession, bits: int
) -> AbstractContextManager[None]:
    """Temporarily resize Spark's fast aggregation hash map (2 ** 16 keys by default) to fit the word counters.

    Capacity is capped at 2 ** 20. Additional counters fall back to the regular map, which is slower but can spill.
    """
    return session_setting(spark, _FAST_MAP_BITS_SETTING, str(min(max(bits, 16), 20)))


def is_rarer_than(token: Column, count: int) -> Column:
    """Check whether the token's words are guaranteed to occur fewer than `count` times."""
    return shiftright(token, _HASH_BITS) < _frequency_level(lit(count))


def _build_level_table(df: DataFrame, bits: int) -> DataFrame:
    """Build a single-row array of counter levels, bit-shifted to their position in a token. Counters start at one."""
    spark = df.sparkSession
    # Each task emits at most one partial count per counter regardless of input size, so use one task per core.
    hash_arrays = df.select("hashes").coalesce(spark.sparkContext.defaultParallelism)
    counter_seeds = spark.range(1 << bits).select(array(col("id").cast("int")))
    # Union first, so that the explode and count fuse into one loop without materializing a row per word.
    hashes = hash_arrays.union(counter_seeds).select(explode("hashes"))
    counts = hashes.groupBy(_counter_index(col("col"), bits).alias("counter")).count()
    level = shiftleft(_frequency_level(col("count")), _HASH_BITS)
    sorted_entries = sort_array(
        collect_list(shiftleft(col("counter").cast("long"), 32) + level)
    )
    levels = transform(sorted_entries, lambda entry: (entry % 2**32).cast("int"))
    pages = counts.groupBy(shiftright("counter", _PAGE_BITS).alias("page")).agg(
        levels.alias("levels")
    )
    return pages.agg(
        flatten(sort_array(collect_list(struct("page", "levels")))["levels"])
    )


def _counter_index(word_hash: Column, bits: int) -> Column:
    return word_hash.bitwiseAND((1 << bits) - 1)


def _frequency_level(count: Column) -> Column:
    return floor(log2(count) * _LEVELS_PER_DOUBLING)
