import random
from collections import Counter
from functools import cache

import pytest

from tests.llm.support import (
    create_documents_df,
    records,
    table,
    with_conflicting_columns,
)
from tests.support import LARGE_TABLE_CONF, rows, settings
from voltmart.llm.sharding import assign_shards, minimax_cuts, with_texts


def brute_force_minimax_shard_size(sizes, num_shards):
    """Return the minimum possible size of the largest shard by trying every split point."""

    @cache
    def solve(start, remaining_shards):
        if remaining_shards == 1:
            return sum(sizes[start:])
        return min(
            max(sum(sizes[start:end]), solve(end, remaining_shards - 1))
            for end in range(start, len(sizes) + 1)
        )

    return solve(0, num_shards)


@pytest.mark.parametrize(("spread", "giant"), [(400, 1), (2**20, 30_000), (2**62, 1)])
def test_shard_boundaries_are_optimal_across_position_ranges(spark, spread, giant):
    rng = random.Random(spread)
    positions = sorted({rng.randint(-spread, spread) for _ in range(200)})
    sizes = [
        giant if i == 77 else int(rng.paretovariate(1.5) * 40)
        for i in range(len(positions))
    ]
    boundaries = minimax_cuts(
        table(spark, zip(positions, sizes, strict=True), "place long, size long"), 5
    )
    shard_sizes = Counter()
    for position, size in zip(positions, sizes, strict=True):
        shard_sizes[sum(boundary < position for boundary in boundaries)] += size
    assert set(shard_sizes) <= set(range(5))
    assert max(shard_sizes.values()) == brute_force_minimax_shard_size(sizes, 5)


def test_duplicates_are_grouped_by_lowest_id_and_slots_are_contiguous(spark):
    corpus_df = create_documents_df(
        spark, [(1, "aé"), (2, "bbbbbbb"), (3, "aé"), (4, "ccc"), (5, "ddd")]
    )
    with settings(spark, LARGE_TABLE_CONF):
        assignments = rows(
            assign_shards(corpus_df, 3), "doc_id", "size", "shard", "slot"
        )
    assert assignments == [
        (1, 4, 0, 0),
        (2, 8, 1, 0),
        (3, 4, 0, 1),
        (4, 4, 2, 0),
        (5, 4, 2, 1),
    ]


def test_large_duplicate_group_gets_one_shard_and_other_shards_are_balanced(spark):
    corpus_df = create_documents_df(
        spark,
        [(doc_id, f"{doc_id:04}" if doc_id % 2 else "copy") for doc_id in range(600)],
    )
    assert rows(assign_shards(corpus_df, 4).groupBy("shard").count()) == [
        (0, 300),
        (1, 100),
        (2, 100),
        (3, 100),
    ]


def test_edge_case_rows_get_unique_slots_and_preserve_text(spark):
    edge_cases = [
        (None, None),
        (None, "no id"),
        (1, ""),
        (1, ""),
        (1, "same id"),
        (2, None),
        (3, "x" * 2_000_000),
    ]
    corpus_df = with_conflicting_columns(create_documents_df(spark, edge_cases))
    assignments = records(
        with_texts(
            assign_shards(corpus_df, 16, keep=["doc_id", "size", "place"]), corpus_df
        )
    )
    assert Counter((row["doc_id"], row["text"]) for row in assignments) == Counter(
        edge_cases
    )
    assert all(
        row["size"] == len(row["text"] or "") + 1 and row["place"] == "extra"
        for row in assignments
    )
    assert len({row["shard"] for row in assignments if row["doc_id"] == 1}) == 1
    for shard, count in Counter(row["shard"] for row in assignments).items():
        assert sorted(
            row["slot"] for row in assignments if row["shard"] == shard
        ) == list(range(count))


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(create_documents_df(spark, []), 16).isEmpty()
