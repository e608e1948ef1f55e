"""Document-level text statistics, computed without a shuffle."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    col,
    get,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from voltmart.functions.text import null_to_empty
from voltmart.llm.columns import has_word, let, split_words

REPEAT_WINDOW = 8
SYMBOLS = r"[#*$%&|<>]"


def with_text_statistics(df: DataFrame) -> DataFrame:
    """Add statistics computed over the full `text` column. All counts are 0 for null text.

    Adds n_words, n_distinct_words, word_chars (code points in words), n_symbols, n_capitals, n_marks (sentence
    punctuation), n_lines (lines containing a word), n_dup_lines (those that duplicate an earlier line) and
    n_repeat_words (words covered by a repeated eight-word window, including its first occurrence).
    """
    text = null_to_empty("text")
    words = col("_words")
    counts = {
        "n_words": size(words),
        "n_distinct_words": size(array_distinct(words)),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit(SYMBOLS)),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_marks": regexp_count(text, lit("[.,;:!?]")),
        "n_lines": size("_lines"),
        "n_dup_lines": size("_lines") - size(array_distinct("_lines")),
        "n_repeat_words": _count_repeated_words(words),
    }
    split_df = df.withColumns(
        {"_words": split_words(text), "_lines": F.filter(split(text, "\n"), has_word)}
    )
    return split_df.withColumns(
        {name: count.cast("long") for name, count in counts.items()}
    ).drop("_words", "_lines")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows.

    Most texts have no repeats, so windows are only compared when their hashes contain duplicates.
    """

    def map_windows(func: Callable[[Column, Column], Column]) -> Column:
        starts = sequence(lit(1), size(words) - (REPEAT_WINDOW - 1))
        return transform(
            starts,
            lambda start: func(
                array_join(F.slice(words, start, REPEAT_WINDOW), " "), start
            ),
        )

    distinct_hash_count = size(
        array_distinct(map_windows(lambda window, _: xxhash64(window)))
    )
    windows = sort_array(
        map_windows(
            lambda window, start: struct(window.alias("window"), start.alias("start"))
        )
    )
    return (
        when(size(words) <= REPEAT_WINDOW, 0)
        .when(distinct_hash_count == size(words) - (REPEAT_WINDOW - 1), 0)
        .otherwise(let(let(windows, _repeated_window_starts), _count_covered_words))
    )


def _repeated_window_starts(windows: Column) -> Column:
    """Return the start positions of repeated windows in ascending order. `windows` must be sorted."""

    def has_duplicate(entry: Column, index: Column) -> Column:
        prev_window, next_window = (
            get(windows, index + offset)["window"] for offset in (-1, 1)
        )
        return entry["window"].eqNullSafe(prev_window) | entry["window"].eqNullSafe(
            next_window
        )

    return sort_array(F.filter(windows, has_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at the sorted `starts`, counting overlaps once."""
    lengths = transform(
        starts,
        lambda start, index: least(get(starts, index + 1) - start, lit(REPEAT_WINDOW)),
    )
    return aggregate(lengths, lit(0), lambda total, count: total + count)
