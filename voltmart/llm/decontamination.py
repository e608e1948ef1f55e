"""Benchmark decontamination: detect passages from evaluation items in training documents.

Texts are tokenized into words: runs of ASCII letters, digits and any non-ASCII characters, with A-Z lowercased.
Each sliding window of item words is a pattern for a Wu-Manber search. The patterns are shipped to the executors,
so the search doesn't shuffle the documents. Benchmarks above a fixed size are processed one block at a time.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat_ws,
    flatten,
    floor,
    inline,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
    zeroifnull,
)

from voltmart.functions.expressions import evaluate_once, alias_columns
from voltmart.functions.text import null_to_empty
from voltmart.llm.columns import pack_columns, unpack_columns, text_digest
from voltmart.llm.word_stream import (
    build_normalization_table,
    iter_slices,
    lists_by_row,
    expand_run_lengths,
    split_words,
)
from voltmart.llm.workspace import stored
from voltmart.llm.wu_manber import PatternSet
from voltmart.operators.skew_join import skew_join

_NORMALIZATION_TABLE = build_normalization_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)
_HITS_SCHEMA = "n_words long, hit_words array<int>, item_ids array<string>"
_HIT_ARRAY_COLUMNS = ("hit_words", "item_ids")
# Items are hashed into buckets of about this many blocks, and each bucket is split into blocks by a single task.
_BLOCKS_PER_GROUP = 16


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    block_bytes: int = 8 * 1024 * 1024,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Search the full `text` of every document for word windows from the benchmark items (item_id, text).

    Returns the `keep` columns plus n_words, hit_words (zero-based positions of the words covered by any matching
    window), item_ids (ids of the matched items, as sorted strings) and contaminated. An item with fewer than
    `window` words is treated as a single window. A block may exceed `block_bytes` by at most one item.

    Null texts have no words, so such documents are clean and such items match nothing. A null item id is reported
    as ''. Items are deduplicated, while duplicate documents each produce a row. If the benchmark is empty, all
    documents are clean; if there are no documents, the result is empty.
    """
    if window < 1:
        raise ValueError("A window has at least one word")
    search_exprs = (
        _find_window_hits(items, window)
        for items in _iter_benchmark_blocks(benchmark, block_bytes)
    )
    scanned = documents.select(pack_columns(documents, keep), "text").withColumn(
        "hits", evaluate_once(next(search_exprs))
    )
    hit_arrays = {name: col("hits")[name] for name in _HIT_ARRAY_COLUMNS}
    if (remaining_hits := _hits_by_text(documents, search_exprs)) is not None:
        scanned = skew_join(
            scanned.withColumn("digest", text_digest("text")),
            remaining_hits,
            ["digest"],
            "left",
        )
        hit_arrays = {
            name: array_union(values, coalesce(name, array()))
            for name, values in hit_arrays.items()
        }
    return unpack_columns(
        scanned,
        n_words="hits.n_words",
        **{name: sort_array(values) for name, values in hit_arrays.items()},
        contaminated=size(hit_arrays["hit_words"]) > 0,
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield the distinct items in one or more size-bounded blocks, collecting one block at a time."""
    item_columns = alias_columns(
        item_id=null_to_empty(col("item_id").cast("string")), text=null_to_empty("text")
    )
    items = benchmark.select(*item_columns).distinct()
    item_bytes = octet_length("item_id") + octet_length("text") + 1
    (total_bytes,) = (
        benchmark.select(*item_columns).agg(zeroifnull(F.sum(item_bytes))).first()
    )
    if total_bytes <= block_bytes:
        yield items.toArrow()
        return
    bucket = pmod(
        xxhash64("item_id", "text"),
        total_bytes // (block_bytes * _BLOCKS_PER_GROUP) + 1,
    )
    byte_offset = (
        F.sum(item_bytes).over(Window.partitionBy(bucket).orderBy("item_id", "text"))
        - item_bytes
    )
    with_blocks = stored(
        items.withColumn(
            "block", concat_ws("/", bucket, floor(byte_offset / block_bytes))
        )
    )
    for (block,) in with_blocks.select("block").distinct().collect():
        yield with_blocks.where(col("block") == block).toArrow()


def _hits_by_text(
    documents: DataFrame, search_exprs: Iterator[Column]
) -> DataFrame | None:
    """Merge hits by text digest, omitting texts with none. Each search is one scan that materializes only its hits."""
    hits = None
    for search_expr in search_exprs:
        block_hits = documents.select(
            text_digest("text").alias("digest"), inline(array(search_expr))
        )
        block_hits = stored(
            block_hits.where("size(hit_words) > 0").dropDuplicates(["digest"])
        )
        hits = block_hits if hits is None else hits.unionByName(block_hits)
    if hits is None:
        return None
    return hits.groupBy("digest").agg(
        *(flatten(collect_list(name)).alias(name) for name in _HIT_ARRAY_COLUMNS)
    )


def _find_window_hits(items: pa.Table, window: int) -> Column:
    index = _WindowIndex(items, window)

    @arrow_udf(_HITS_SCHEMA)
    def search_benchmark(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([index.hits(batch) for batch in iter_slices(texts)])

    return search_benchmark("text")


class _WindowIndex:
    """Index of the word windows in a block of items. Patterns include surrounding spaces to match whole words only."""

    def __init__(self, items: pa.Table, window: int):
        ids = items["item_id"].combine_chunks().dictionary_encode()
        stream = split_words(items["text"].combine_chunks(), _NORMALIZATION_TABLE)
        item, first, count = stream.windows(window)
        id_codes = ids.indices.to_numpy()[item]
        starts = stream.gaps[first]
        ends = stream.gaps[first + count] + 1
        # Deduplicate windows within each item; otherwise repetitive text would produce many redundant matches.
        keys = (
            (id_code, stream.data[start:end])
            for id_code, start, end in zip(id_codes, starts, ends, strict=True)
        )
        unique_idx = np.fromiter(
            {key: idx for idx, key in enumerate(keys)}.values(), np.int64
        )
        self._ids = ids.dictionary
        self._id_numbers = id_codes[unique_idx]
        self._word_counts = count[unique_idx]
        self._patterns = PatternSet(stream.data, starts[unique_idx], ends[unique_idx])

    def hits(self, texts: pa.Array) -> pa.StructArray:
        stream = split_words(texts, _NORMALIZATION_TABLE)
        positions, patterns = self._patterns.find(stream.data)
        first_word = stream.gaps.searchsorted(positions)
        text_idx = stream.firsts.searchsorted(first_word, side="right") - 1
        within_text = (
            first_word + self._word_counts[patterns] <= stream.firsts[text_idx + 1]
        )
        first_word = first_word[within_text]
        text_idx = text_idx[within_text]
        patterns = patterns[within_text]

        match_idx, offset = expand_run_lengths(self._word_counts[patterns])
        word_idx = np.unique(first_word[match_idx] + offset)
        word_text_idx = stream.firsts.searchsorted(word_idx, side="right") - 1
        hit_words = lists_by_row(
            word_text_idx,
            (word_idx - stream.firsts[word_text_idx]).astype(np.int32),
            len(texts),
        )
        item_text_idx, id_codes = np.divmod(
            np.unique(text_idx << 32 | self._id_numbers[patterns]), 1 << 32
        )
        item_ids = lists_by_row(item_text_idx, self._ids.take(id_codes), len(texts))
        return pa.StructArray.from_arrays(
            [stream.word_counts(), hit_words, item_ids],
            ["n_words", *_HIT_ARRAY_COLUMNS],
        )
