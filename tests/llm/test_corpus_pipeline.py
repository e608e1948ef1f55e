from collections import Counter

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.support import (
    create_documents_df,
    generate_text,
    records,
    table,
    with_conflicting_columns,
)
from tests.support import values
from voltmart.llm.tables import DOCUMENT_COLUMNS

BENCHMARK_ITEM = generate_text(-1000, 30)


@pytest.fixture
def data_dir(spark, tmp_path):
    table(spark, [(1, BENCHMARK_ITEM)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def create_corpus_df(spark, rows):
    return create_documents_df(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )


def test_pipeline_applies_all_stages(spark, data_dir):
    clean_rows = [
        (doc_id, generate_text(doc_id, 200), "en", "small" if doc_id < 20 else "large")
        for doc_id in range(120)
    ]
    # Synthetic bad input: low-quality text, exact and near duplicates, and benchmark contamination.
    bad_texts = [
        generate_text(500, 200).upper(),
        clean_rows[0][1],
        clean_rows[1][1] + " more",
        f"{generate_text(501, 200)} {BENCHMARK_ITEM}",
        None,
    ]
    rows = clean_rows + [
        (200 + i, text, "en", "small") for i, text in enumerate(bad_texts)
    ]
    create_corpus_df(spark, rows).write.parquet(f"{data_dir}/documents.parquet")

    result = records(corpus_pipeline.run(spark, data_dir))

    assert sorted(row["doc_id"] for row in result if row["source"] == "small") == list(
        range(20)
    )
    assert len({row["doc_id"] for row in result}) == len(result) == 96
    assert all(row["text"] == clean_rows[row["doc_id"]][1] for row in result)
    assert {row["shard"] for row in result} == set(range(16))


@pytest.mark.parametrize(
    ("sizes", "kept"),
    [
        ({"a": 100, "b": 110, "c": 120}, {"a": 100, "b": 110, "c": 120}),
        ({"a": 100}, {"a": 100}),
        # Two sources reach 98% of the maximum entropy at a ratio of 100 to 139.8.
        ({"a": 100, "b": 160}, {"a": 100, "b": 140}),
        # A tiny source can't be balanced, so downsampling the other is capped at 20% of the corpus.
        ({"a": 1, "b": 199}, {"a": 1, "b": 159}),
    ],
)
def test_mixing_downsamples_only_as_weights_require(spark, data_dir, sizes, kept):
    rows = [
        (doc_id, "w " * 9, "en", source)
        for doc_id, source in enumerate(Counter(sizes).elements())
    ]
    mixed_df = corpus_pipeline.mix(spark, create_corpus_df(spark, rows), data_dir)
    assert Counter(values(mixed_df, "source")) == kept


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", [None, 3, 3, 4]),
        ("near_dedup", [None, 1, 2, 3, 4]),
        ("decontamination", [None, 1, 2, 3, 3]),
        ("mixing", [None, 1, 2, 3, 3, 4]),
        ("sharding", [None, 1, 2, 3, 3, 4]),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, data_dir, name, kept):
    stage = dict(corpus_pipeline.STAGES)[name]
    edge_case_rows = [
        (None, generate_text(0, 300), None, None),
        (1, None, "en", "a"),
        (2, "", "en", "b"),
        *[(3, generate_text(3, 300), "en", "c")] * 2,
        (4, f"{generate_text(4, 30_000)} {BENCHMARK_ITEM}", "en", "d"),
    ]
    result_df = stage(
        spark,
        with_conflicting_columns(create_corpus_df(spark, edge_case_rows)),
        data_dir,
    )
    assert values(result_df, "doc_id") == kept
    assert (
        tuple(result_df.columns[: 5 if name == "sharding" else None])
        == DOCUMENT_COLUMNS
    )
    assert stage(spark, create_corpus_df(spark, []), data_dir).isEmpty()
