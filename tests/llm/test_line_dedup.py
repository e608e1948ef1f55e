import random
import re
from fractions import Fraction
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list

from tests.llm.support import (
    create_documents_df,
    make_numbered_words,
    table,
    with_conflicting_columns,
)
from tests.support import LARGE_TABLE_CONF, rows, settings
from voltmart.llm.line_dedup import _prefilter_texts, remove_similar_lines
from voltmart.llm.word_rarity import fast_hash_map_capacity, with_rarity_tokens


def brute_force_removed_lines(texts, threshold):
    seen_word_sets, removed = [], []
    for text in texts:
        removed.append([])
        for line_index, line in enumerate(text.split("\n")):
            if words := set(line.split()):
                if any(
                    Fraction(len(words & other), len(words | other)) >= threshold
                    for other in seen_word_sets
                ):
                    removed[-1].append(line_index)
                seen_word_sets.append(words)
    return removed


def generate_near_duplicate_lines(seed, count):
    """Generate lines of 0 to 300 words from a skewed vocabulary, many of them near duplicates of other lines."""
    rng, lines = random.Random(seed), []

    def sample_word():
        return f"w{int(rng.paretovariate(0.3))}"

    for _ in range(count):
        if lines and rng.random() < 0.6:
            words = [word for word in rng.choice(lines).split() if rng.random() > 0.08]
            words += [sample_word() for _ in range(rng.randint(0, 1 + len(words) // 6))]
        else:
            words = [
                sample_word()
                for _ in range(rng.choice([0, 1, 2, 4, 6, 10, 20, 50, 300]))
            ]
        lines.append(" ".join(words))
    rng.shuffle(lines)
    return lines


@pytest.mark.parametrize(
    ("threshold", "rarity_bits", "crowded"),
    [("0.8", 16, 2**20), ("0.5", 3, 2**20), ("0.8", 16, 16)],
)
def test_removed_lines_match_brute_force(spark, threshold, rarity_bits, crowded):
    lines = generate_near_duplicate_lines(crowded, 800)
    texts = ["\n".join(lines[start : start + 8]) for start in range(0, len(lines), 8)]
    with settings(spark, LARGE_TABLE_CONF), patch(
        "voltmart.llm.line_dedup._CROWDED_WORD", crowded
    ):
        deduped_df = remove_similar_lines(
            create_documents_df(spark, enumerate(texts)),
            float(threshold),
            rarity_bits=rarity_bits,
        )
        actual = rows(deduped_df, "doc_id", "removed_lines")
    assert actual == list(
        enumerate(brute_force_removed_lines(texts, Fraction(threshold)))
    )


def test_threshold_is_inclusive_and_removed_lines_still_match_later_lines(spark):
    texts = [
        "a b c d\n\nx y z",
        " \nd c b a e\nx y z q",
        "a b c d e f\r\nA B C D\nz z y\tx",
    ]
    actual = rows(
        remove_similar_lines(create_documents_df(spark, enumerate(texts))),
        "doc_id",
        "text",
        "n_lines",
        "removed_lines",
    )
    assert actual == [
        (0, texts[0], 3, []),
        (1, " \nx y z q", 3, [1]),
        (2, "A B C D", 3, [0, 2]),
    ]


def test_tokens_sort_rarest_first_and_rarity_lookup_stays_a_subquery(spark, capsys):
    lines_df = table(
        spark, [([1, 2, 3],), *[([1, 2],)] * 3, *[([1],)] * 20], "hashes array<int>"
    )
    tokens_df = with_rarity_tokens(lines_df, 4)
    ((common_token, mid_frequency_token, rare_token),) = rows(
        tokens_df.where("size(tokens) = 3")
    )[0]
    assert rare_token < mid_frequency_token < common_token
    tokens_df.explain()
    assert re.search(r"lambdafunction\(coalesce\(\(Subquery", capsys.readouterr().out)


def test_partial_word_count_runs_in_same_stage_as_explode(spark, capsys):
    with_rarity_tokens(table(spark, [([1, 2, 3],)], "hashes array<int>"), 4).explain()
    plan_fragment = re.search(
        r"partial_count(.*?)Generate explode", capsys.readouterr().out, re.DOTALL
    )[1]
    assert re.findall(r"[+:]- (\w+)", plan_fragment) == ["Project"]


def test_prefilters_texts_only_when_candidates_can_be_broadcast(spark):
    texts_df = spark.range(5).selectExpr(
        "struct(id AS version) AS document", "string(id) AS text"
    )
    candidates_df = spark.range(4).selectExpr(
        "struct(struct(id % 2 AS version) AS document) AS place"
    )
    assert rows(_prefilter_texts(texts_df, candidates_df), "text") == [("0",), ("1",)]
    with settings(spark, LARGE_TABLE_CONF):
        assert rows(_prefilter_texts(texts_df, candidates_df), "text") == rows(
            texts_df, "text"
        )


def test_fast_hash_map_capacity_is_capped_and_restored(spark):
    conf_key = "spark.sql.codegen.aggregate.fastHashMap.capacityBit"
    original_value = spark.conf.get(conf_key)
    with fast_hash_map_capacity(spark, 26):
        assert spark.conf.get(conf_key) == "20"
    assert spark.conf.get(conf_key) == original_value


def test_hash_collisions_do_not_cause_false_matches(spark):
    words_by_hash = (
        spark.range(300_000)
        .selectExpr("md5(string(id)) AS word")
        .groupBy(F.hash("word"))
    )
    first, second = (
        words_by_hash.agg(collect_list("word").alias("twins"))
        .where("size(twins) = 2")
        .first()
        .twins
    )
    texts = [first, second, f"{first} {second} a b", f"{first} {second} a b c"]
    deduped_df = remove_similar_lines(
        create_documents_df(spark, enumerate(texts)), rarity_bits=8
    )
    assert rows(deduped_df.where("text = ''"), "doc_id") == [(3,)]


def test_keeps_one_line_from_large_near_duplicate_cluster(spark):
    template = " ".join(make_numbered_words("w", 20))
    deduped_df = remove_similar_lines(
        create_documents_df(
            spark, [(doc_id, f"{template} {doc_id}") for doc_id in range(5000)]
        )
    )
    assert rows(deduped_df.where("text <> ''"), "doc_id") == [(0,)]


def test_handles_edge_case_rows(spark):
    long_line = " ".join(make_numbered_words("w", 50_000))
    edge_case_rows = [
        (None, "same"),
        (1, None),
        (2, ""),
        (3, "same\nsame"),
        (3, "same\nsame"),
        (4, f"{long_line}\n{long_line} x"),
    ]
    deduped_df = remove_similar_lines(
        with_conflicting_columns(create_documents_df(spark, edge_case_rows))
    )
    assert rows(deduped_df, "doc_id", "text", "n_lines", "removed_lines", "lines") == [
        (None, "", 1, [0], "extra"),
        (1, None, 0, [], "extra"),
        (2, "", 1, [], "extra"),
        (3, "same", 2, [1], "extra"),
        (3, "same", 2, [1], "extra"),
        (4, long_line, 2, [1], "extra"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_similar_lines(create_documents_df(spark, [])).isEmpty()
