import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    create_documents_df,
    make_numbered_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import LARGE_TABLE_CONF, rows, settings
from voltmart.llm.bag_minhash import Bags, compute_signatures
from voltmart.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes


def make_bags(*bags):
    entries = [
        (bag_id, element, weight)
        for bag_id, bag in enumerate(bags)
        for element, weight in bag.items()
    ]
    bag_ids, elements, weights = np.array(entries).T.copy()
    return Bags(
        len(bags), bag_ids, elements.astype(np.uint64) << np.uint64(20), weights
    )


def weighted_jaccard(left, right):
    return (Counter(left) & Counter(right)).total() / (
        Counter(left) | Counter(right)
    ).total()


def brute_force_clusters(texts):
    tokenized_texts = [text.lower().split() for text in texts]
    bags = [
        Counter(
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )
        for words in tokenized_texts
    ]
    labels = list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        if (
            labels[left] != labels[right]
            and weighted_jaccard(bags[left], bags[right]) >= 0.8
        ):
            min_label, max_label = sorted((labels[left], labels[right]))
            labels = [min_label if label == max_label else label for label in labels]
    return labels


@pytest.mark.parametrize(
    ("left", "right"),
    [
        ({1: 3}, {1: 4}),
        ({1: 1, 2: 9}, {1: 9, 2: 1}),
        ({1: 700_001, 2: 5}, {1: 1_000_000, 3: 250_000}),
        (dict.fromkeys(range(900), 1), dict.fromkeys(range(100, 1000), 1)),
        ({n: n % 7 + 1 for n in range(300)}, {n: n % 5 + 1 for n in range(300)}),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(left, right):
    left_signature, right_signature = compute_signatures(make_bags(left, right), 20_000)
    assert np.mean(left_signature == right_signature) == pytest.approx(
        weighted_jaccard(left, right), abs=0.012
    )


def test_signatures_are_independent_of_batching():
    bags = [{n: n % 4 + 1 for n in range(size)} for size in (1, 2, 30, 50_000)]
    unbatched_signatures = [compute_signatures(make_bags(bag), 160)[0] for bag in bags]
    assert np.array_equal(
        compute_signatures(make_bags(*bags), 160), unbatched_signatures
    )


def test_clusters_match_brute_force(spark):
    rng = random.Random(0)
    texts = []
    for seed in range(12):
        words = generate_text(seed, 120).split()
        for _ in range(8):
            texts.append(" ".join(words))
            for _ in range(rng.randint(0, 4)):
                words[rng.randrange(len(words))] = f"edit{rng.random()}"
    passage = generate_text(99, 100)
    texts += [
        f"{passage} {generate_text(100 + seed, rng.randint(8, 30))}"
        for seed in range(80)
    ]
    rng.shuffle(texts)

    expected = brute_force_clusters(texts)
    with settings(spark, LARGE_TABLE_CONF):
        actual = rows(
            near_duplicate_classes(create_documents_df(spark, enumerate(texts))),
            "doc_id",
            "class_id",
            "class_size",
        )
    assert 30 < len(set(expected)) < 140
    assert actual == [
        (doc_id, label, expected.count(label)) for doc_id, label in enumerate(expected)
    ]


def test_similarity_is_weighted_by_shingle_count_and_threshold_is_inclusive(spark):
    texts = [
        "a b c d e " * 10,
        "a b c d e " * 20,
        "A B C D E\n" * 22,
        " ".join(make_numbered_words("x", 14)),
        " ".join(make_numbered_words("x", 12)),
        " ".join(make_numbered_words("y", 14)),
        " ".join(make_numbered_words("y", 11)),
    ]
    actual = rows(
        near_duplicate_classes(create_documents_df(spark, enumerate(texts))),
        "doc_id",
        "class_id",
        "kept",
    )
    assert actual == [
        (doc_id, label, doc_id == label)
        for doc_id, label in enumerate([0, 1, 1, 3, 3, 5, 6])
    ]


def test_clusters_edge_case_rows_and_keeps_one_row_per_cluster(spark):
    long_text = " ".join(make_numbered_words("w", 200_000))
    edge_case_rows = [
        (None, "Two words"),
        (1, "two  words"),
        (2, None),
        (3, None),
        (4, ""),
        (4, ""),
        (None, "alone"),
    ]
    corpus_df = with_conflicting_columns(
        create_documents_df(
            spark,
            [
                *edge_case_rows,
                (5, long_text + " end"),
                (6, long_text),
                (7, "z" * 10**6),
            ],
        )
    )
    assert rows(
        near_duplicate_classes(corpus_df), "doc_id", "class_id", "class_size", "kept"
    ) == [
        (None, None, 1, True),
        (None, 1, 2, False),
        (1, 1, 2, True),
        (2, 2, 2, True),
        (3, 2, 2, False),
        (4, 4, 2, True),
        (4, 4, 2, True),
        (5, 5, 2, True),
        (6, 5, 2, False),
        (7, 7, 1, True),
    ]
    deduped_rows = rows(drop_near_duplicates(corpus_df), "doc_id", "node")
    assert deduped_rows == [(doc_id, "extra") for doc_id in (None, 1, 2, 4, 5, 7)]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_classes(create_documents_df(spark, [])).isEmpty()
