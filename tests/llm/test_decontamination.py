import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    create_documents_df,
    make_numbered_words,
    generate_text,
    records,
    table,
    with_conflicting_columns,
)
from tests.support import rows
from voltmart.llm.decontamination import find_contamination
from voltmart.llm.wu_manber import PatternSet

ITEM_SCHEMA = "item_id long, text string"


def tokenize(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower())


def reference_contamination_scan(text, items):
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        pattern = tokenize(item_text)
        ngram_size = min(len(pattern), 10)
        ngrams = {
            tuple(pattern[start : start + ngram_size])
            for start in range(len(pattern) - ngram_size + 1)
        }
        for start in range(len(words) - ngram_size + 1):
            if ngram_size and tuple(words[start : start + ngram_size]) in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                matched_ids.add(str(item_id))
    return {
        "n_words": len(words),
        "hit_words": sorted(hit_positions),
        "item_ids": sorted(matched_ids),
        "contaminated": bool(hit_positions),
    }


@settings(deadline=None, database=None)
@given(seed=st.integers(), lengths=st.lists(st.integers(1, 90), max_size=12))
def test_pattern_set_finds_all_matches_of_variable_length_patterns(seed, lengths):
    rng = random.Random(seed)
    text = bytes(rng.choices(b"aaaaaaab", k=900))
    starts = np.array(
        [rng.randrange(len(text) - length + 1) for length in lengths], np.int64
    )
    patterns = [
        text[start : start + length]
        for start, length in zip(starts, lengths, strict=True)
    ]
    positions, pattern_ids = PatternSet(
        text + bytes(8), starts, starts + np.array(lengths, np.int64)
    ).find(text + bytes(8))
    expected = [
        (pos, i)
        for pos in range(len(text))
        for i, pattern in enumerate(patterns)
        if text.startswith(pattern, pos)
    ]
    assert sorted(zip(positions, pattern_ids, strict=True)) == expected


@pytest.mark.parametrize("block_bytes", [2**20, 600])
def test_hits_match_reference_scan_for_single_and_multiple_blocks(spark, block_bytes):
    rng = random.Random(0)
    items = [
        (i * 7, generate_text(i, length))
        for i, length in enumerate([0, 1, 2, 3, 9, 10, 11, 40, 60, 80])
    ]
    items += [(100, items[-1][1]), (7, "A second text, under one id")]
    texts = []
    for seed in range(150):
        passage = rng.choice(items)[1].split()[rng.randint(0, 2) :][
            : rng.randint(8, 30)
        ]
        texts.append(
            f"{generate_text(1000 + seed, seed % 50)} {rng.choice([' ', ', ', '_']).join(passage)} {seed}"
        )
    actual = find_contamination(
        create_documents_df(spark, enumerate(texts)),
        table(spark, items, ITEM_SCHEMA),
        block_bytes=block_bytes,
    )
    actual = records(actual)
    assert len(actual) == 150 and 50 < sum(row["contaminated"] for row in actual) < 140
    for row in actual:
        assert reference_contamination_scan(row["text"], items).items() <= row.items()


def test_matching_respects_word_and_document_boundaries_and_ignores_only_ascii_case(
    spark,
):
    texts = [
        "xone two",
        "one twox",
        "zero one",
        "two three",
        "ONE—two",
        "(One)--TWO!",
        "École",
        "école",
    ]
    corpus_df = create_documents_df(spark, enumerate(texts)).coalesce(1)
    flagged_df = find_contamination(
        corpus_df, table(spark, [(1, "one two"), (2, "école")], ITEM_SCHEMA)
    )
    assert rows(flagged_df.where("contaminated"), "doc_id") == [(5,), (7,)]


def test_handles_edge_case_documents_and_benchmark_items(spark):
    passage = " ".join(make_numbered_words("p", 10))
    items_df = table(
        spark,
        [
            (None, passage),
            (10, passage),
            (10, passage),
            (9, passage),
            (2, None),
            (3, "?!"),
        ],
        ITEM_SCHEMA,
    )
    edge_case_rows = [
        (None, None),
        (1, ""),
        (1, ""),
        (2, "filler " * 300_000 + passage),
    ]
    flagged_df = find_contamination(
        with_conflicting_columns(create_documents_df(spark, edge_case_rows)),
        with_conflicting_columns(items_df),
    )
    assert rows(flagged_df, "doc_id", "n_words", "hit_words", "item_ids", "hits") == [
        (None, 0, [], [], "extra"),
        (1, 0, [], [], "extra"),
        (1, 0, [], [], "extra"),
        (2, 300_010, list(range(300_000, 300_010)), ["", "10", "9"], "extra"),
    ]


def test_matches_repetitive_item_in_long_repetitive_document(spark):
    flagged_df = find_contamination(
        create_documents_df(spark, [(1, "la " * 200_000)]),
        table(spark, [(1, "la " * 5000)], ITEM_SCHEMA),
    )
    assert rows(flagged_df.selectExpr("size(hit_words)", "item_ids")) == [
        (200_000, ["1"])
    ]


def test_handles_empty_benchmark_and_empty_corpus(spark):
    assert rows(
        find_contamination(
            create_documents_df(spark, [(1, "a")]), table(spark, [], ITEM_SCHEMA)
        ),
        "contaminated",
    ) == [(False,)]
    assert find_contamination(
        create_documents_df(spark, []), table(spark, [(1, "a")], ITEM_SCHEMA)
    ).isEmpty()
