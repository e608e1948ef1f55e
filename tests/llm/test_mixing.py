import math
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.llm.support import create_documents_df, records, with_conflicting_columns
from tests.support import LARGE_TABLE_CONF, rows, settings
from voltmart.llm.mixing import MixTarget, mix_sources

# Document count per source. Each document has nine words, which counts as ten tokens.
SOURCE_SIZES = {"large": 900, "middle": 90, "small": 10}


@pytest.fixture(scope="module")
def corpus(spark):
    sources = [source for source, size in SOURCE_SIZES.items() for _ in range(size)]
    return create_documents_df(
        spark,
        [(doc_id, "w " * 9, "en", source) for doc_id, source in enumerate(sources)],
    )


def get_source_weights(sampled_rows):
    return {row["source"]: row["weight"] for row in sampled_rows}


def test_weights_are_temperature_scaled_to_target_entropy(corpus):
    sampled_rows = records(
        mix_sources(corpus, MixTarget(entropy=0.8, max_epochs=100), block_documents=16)
    )
    exponent = sampled_rows[0]["exponent"]
    weights = get_source_weights(sampled_rows)
    normaliser = sum(size**exponent for size in SOURCE_SIZES.values())
    assert weights == pytest.approx(
        {source: size**exponent / normaliser for source, size in SOURCE_SIZES.items()}
    )
    assert -sum(weight * math.log(weight) for weight in weights.values()) / math.log(
        3
    ) == pytest.approx(0.8, abs=1e-6)

    for source, size in SOURCE_SIZES.items():
        source_rows = sorted(
            (row for row in sampled_rows if row["source"] == source),
            key=lambda row: row["position"],
        )
        token_budget = round(weights[source] * 10_000)
        assert [row["position"] * token_budget for row in source_rows] == pytest.approx(
            list(range(0, token_budget, 10))
        )
        assert [row["epoch"] for row in source_rows] == [
            i // size for i in range(len(source_rows))
        ]
        assert len({(row["doc_id"], row["epoch"]) for row in source_rows}) == len(
            source_rows
        )


def test_max_epochs_takes_precedence_over_target_entropy(corpus):
    sampled_rows = records(mix_sources(corpus, MixTarget(entropy=1.0, max_epochs=3)))
    sample_counts = Counter(
        row["doc_id"] for row in sampled_rows if row["source"] == "small"
    )
    assert list(sample_counts.values()) == [3] * SOURCE_SIZES["small"]
    assert get_source_weights(sampled_rows)["small"] == pytest.approx(0.03, rel=1e-5)


def test_shuffle_order_differs_per_epoch_and_depends_only_on_seed(spark, corpus):
    def get_ordered_ids(df, seed):
        mixed_df = mix_sources(
            df.where("source = 'middle'"),
            MixTarget(budget=2),
            block_documents=8,
            seed=seed,
        )
        return [doc_id for _, doc_id in sorted(rows(mixed_df, "position", "doc_id"))]

    baseline_ids = get_ordered_ids(corpus, 1)
    assert baseline_ids[:90] != baseline_ids[90:] and sorted(
        baseline_ids[:90]
    ) == sorted(baseline_ids[90:])
    assert get_ordered_ids(corpus, 2) != baseline_ids
    with settings(spark, LARGE_TABLE_CONF):
        assert get_ordered_ids(corpus.repartition(5), 1) == baseline_ids


def test_edge_case_rows_are_sampled_like_regular_rows(spark):
    edge_case_rows = [
        (None, None, None, None),
        (1, "", "en", "a"),
        (1, "", "en", "a"),
        (2, "w " * 200_000, None, "b"),
    ]
    mixed_df = mix_sources(
        with_conflicting_columns(create_documents_df(spark, edge_case_rows)),
        MixTarget(entropy=0),
    )
    assert rows(mixed_df, "doc_id", "n_tokens", "epoch", "key") == [
        (None, 1, 0, "extra"),
        (1, 1, 0, "extra"),
        (1, 1, 0, "extra"),
        (2, 200_001, 0, "extra"),
    ]


def test_explicit_token_counts_override_word_counts_and_empty_input_returns_no_rows(
    spark,
):
    mixed_df = mix_sources(
        create_documents_df(spark, [(7, "a"), (None, "b")]), tokens=col("doc_id")
    )
    assert rows(mixed_df, "n_tokens") == [(1,), (7,)]
    assert mix_sources(create_documents_df(spark, [])).isEmpty()


def test_rejects_budget_exceeding_max_epochs():
    with pytest.raises(ValueError, match="max_epochs"):
        MixTarget(max_epochs=1, budget=2)
