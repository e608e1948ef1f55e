"""Minimax sharding: partition an ordered corpus into contiguous shards, minimizing the largest shard's size.

Documents with identical text form an atomic group, whose sort key (`place`) is its smallest id. A binary search
finds the smallest capacity at which a greedy pass fits all groups into the given number of shards.

The greedy pass only needs individual groups near shard boundaries. It therefore runs on an adaptive histogram
of aggregated key ranges, and Spark splits a range further only when a boundary depends on it.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, shiftright, xxhash64

from voltmart.functions.expressions import first_match, alias_columns
from voltmart.functions.text import null_to_empty
from voltmart.llm.columns import (
    PASSTHROUGH_COLUMN,
    pack_columns,
    unpack_columns,
    text_digest,
)
from voltmart.llm.workspace import workspace
from voltmart.operators.numbering import RowIds
from voltmart.operators.skew_join import skew_join

# A range is split into at most 2 ** 8 subranges.
_SPLIT_BITS = 8


def assign_shards(
    documents: DataFrame, num_shards: int, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Shard documents (integer doc_id, text) and return the `keep` columns plus digest, size, shard and slot.

    Size is the text's UTF-8 byte length plus one for a separator, so null and empty texts have size 1. Slots are
    consecutive from 0 within each shard, ordered by group and then by id. A group larger than the capacity gets
    its own shard, and the rest are balanced independently of it. With too few groups, trailing shards stay empty.

    Null texts form one group. Duplicate rows each get a slot. Groups with the same smallest id stay together,
    and a group with only null ids is ordered by the hash of its text. Empty input returns an empty result.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    size = octet_length(null_to_empty("text")).cast("long") + 1
    metadata_columns = alias_columns(
        id=col("doc_id").cast("long"), digest=text_digest("text"), size=size
    )
    with workspace(documents.sparkSession) as store:
        doc_metadata = store(
            documents.select(pack_columns(documents, keep), *metadata_columns)
        )
        sort_key = coalesce(F.min("id"), xxhash64("digest"))
        groups = store(
            doc_metadata.groupBy("digest").agg(
                *alias_columns(place=sort_key, size=F.sum("size"))
            )
        )
        upper_bounds = lit(minimax_cuts(groups, num_shards)).cast("array<long>")
        shard = F.size(F.filter(upper_bounds, lambda bound: bound < col("place")))
        assigned = skew_join(
            doc_metadata,
            groups.select("digest", "place", shard.alias("shard")),
            ["digest"],
        )
        numbered = RowIds("slot", first=0, within=["shard"]).in_order(
            assigned, ["place", "digest", "id", PASSTHROUGH_COLUMN]
        )
    return unpack_columns(numbered, "digest", "size", "shard", "slot")


def with_texts(assignments: DataFrame, documents: DataFrame) -> DataFrame:
    """Join texts to the `assign_shards` result. Texts are shuffled once, salted to spread duplicates across tasks."""
    salt = xxhash64("doc_id").alias("_copy")
    texts = documents.select(
        text_digest("text").alias("digest"), salt, "text"
    ).dropDuplicates(["digest", "_copy"])
    return (
        assignments.drop("text")
        .select("*", salt)
        .join(texts, ["digest", "_copy"])
        .drop("_copy")
    )


def minimax_cuts(groups: DataFrame, num_shards: int) -> list[int]:
    """Return each shard's last sort key, given groups with a sort key `place` and a positive `size`."""
    histogram = _AdaptiveHistogram(groups, num_shards)
    if not histogram.total:
        return []
    capacity = bisect_left(range(histogram.total), True, key=histogram.fits)
    return histogram.cuts(capacity)


class _GroupRange(NamedTuple):
    """The groups in an inclusive range of sort keys. The range is atomic if `first == last`."""

    first: int
    last: int
    size: int


class _GreedyPassResult(NamedTuple):
    """Cumulative bytes assigned after each shard, and the ranges that need splitting to get exact boundaries."""

    reached: list[int]
    unresolved: set[_GroupRange]


class _AdaptiveHistogram:
    """A histogram of group sizes by sort key, refined only where greedy passes need more resolution."""

    def __init__(self, groups: DataFrame, num_shards: int):
        self._groups, self._shards = groups, num_shards
        self._adopt(self._summed_by(shiftright("place", 63)))

    @property
    def total(self) -> int:
        return self._bounds[-1]

    def fits(self, capacity: int) -> bool:
        """Return whether a greedy pass fits all groups. Pessimistic and optimistic passes bound the exact result."""
        while True:
            pessimistic = self._walk(capacity, bold=False)
            optimistic = self._walk(capacity, bold=True)
            if (
                pessimistic.reached[-1] == self.total
                or optimistic.reached[-1] < self.total
            ):
                return pessimistic.reached[-1] == self.total
            self._split(pessimistic.unresolved | optimistic.unresolved)

    def cuts(self, capacity: int) -> list[int]:
        """Return the last sort key of each shard in the greedy pass."""
        while (result := self._walk(capacity, bold=True)).unresolved:
            self._split(result.unresolved | self._walk(capacity, bold=False).unresolved)
        return [
            self._stretches[bisect_left(self._bounds, offset) - 1].last
            for offset in result.reached
        ]

    def _walk(self, capacity: int, bold: bool) -> _GreedyPassResult:
        """Fill shards greedily. An optimistic (`bold`) pass cuts ranges anywhere; a pessimistic one never does."""
        result, offset = _GreedyPassResult([], set()), 0
        for _ in range(self._shards):
            index = bisect_right(self._bounds, offset + capacity) - 1
            if index == len(self._stretches):
                return _GreedyPassResult(
                    [*result.reached, self.total], result.unresolved
                )
            overflow_range = self._stretches[index]
            next_bound = self._bounds[bisect_right(self._bounds, offset)]
            if overflow_range.first == overflow_range.last:
                offset = max(self._bounds[index], next_bound)
            else:
                result.unresolved.add(overflow_range)
                offset = (
                    max(offset + capacity, next_bound) if bold else self._bounds[index]
                )
            result.reached.append(offset)
        return result

    def _split(self, ranges: set[_GroupRange]) -> None:
        """Split each range on the bits after its common prefix. A range holds all sort keys with that prefix."""
        prefixes_by_shift = defaultdict(list)
        for group_range in ranges:
            suffix_bits = (group_range.first ^ group_range.last).bit_length()
            prefixes_by_shift[suffix_bits].append(group_range.first >> suffix_bits)
        bin_key = first_match(
            (
                shiftright("place", shift).isin(prefixes),
                col("place").bitwiseAND(-1 << max(shift - _SPLIT_BITS, 0)),
            )
            for shift, prefixes in prefixes_by_shift.items()
        )
        self._adopt([*(set(self._stretches) - ranges), *self._summed_by(bin_key)])

    def _summed_by(self, bin_key: Column) -> list[_GroupRange]:
        bins = self._groups.where(bin_key.isNotNull()).groupBy(bin_key.alias("piece"))
        return [
            _GroupRange(*row[1:])
            for row in bins.agg(F.min("place"), F.max("place"), F.sum("size")).collect()
        ]

    def _adopt(self, ranges: list[_GroupRange]) -> None:
        self._stretches = sorted(ranges)
        self._bounds = list(
            accumulate((group_range.size for group_range in self._stretches), initial=0)
        )
