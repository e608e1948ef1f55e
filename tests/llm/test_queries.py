"""Tests for the predefined queries against the sample tables."""

import hashlib
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.llm.support import records, table
from tests.llm.test_secret_scan import reference_secret_scan
from tests.support import assert_same_table
from voltmart.llm import queries
from voltmart.llm.secret_scan import GENERIC_RULES
from voltmart.plain_sql import plain_sql


@pytest.fixture(scope="module")
def data_dir(sample_data):
    return str(sample_data / "sf0.01")


def index_by_key(rows, key="doc_id"):
    return {row[key]: row for row in rows}


def read_sample_table(data_dir, table_name, key="doc_id"):
    return index_by_key(
        pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist(), key
    )


def test_benchmark_overlap_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as conn:
        for table_name in ("documents", "benchmark"):
            conn.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        expected = conn.sql(plain_sql("benchmark_overlap")).to_arrow_table()
    assert any(expected["contaminated"].to_pylist())
    assert_same_table(queries.benchmark_overlap(spark, data_dir).toArrow(), expected)


def test_secret_findings_counts_and_digests_match_reference(spark, data_dir):
    actual = index_by_key(records(queries.secret_findings(spark, data_dir)))
    assert sum(row["n_assign"] for row in actual.values()) > 0
    for doc_id, document in read_sample_table(data_dir, "documents").items():
        spans = reference_secret_scan(document["text"], GENERIC_RULES)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert (
            actual[doc_id]["base_sha256"]
            == hashlib.sha256(serialized_spans.encode()).hexdigest()
        )
        assert actual[doc_id]["n_hex"] == sum(kind == "hex" for kind, *_ in spans)


def test_assignment_span_starts_at_name_and_min_length_applies_to_value(
    spark, tmp_path
):
    # These credentials are fake test data.
    texts = [
        "😀 my_Token = 'abcdefgh'",
        "password = 'abcdefg'",
        f"secret:{'0f' * 16} apikey=AKIA{'X' * 12}",
        None,
    ]
    table(spark, list(enumerate(texts)), "doc_id long, text string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = index_by_key(records(queries.secret_findings(spark, str(tmp_path))))
    for doc_id, serialized_spans in enumerate(
        ["assign:5:22", "", "assign:0:39,hex:7:39,assign:40:63,access:47:63", ""]
    ):
        assert actual[doc_id] == {
            "doc_id": doc_id,
            **{
                f"n_{kind}": serialized_spans.count(kind)
                for kind in ("assign", "access", "hex")
            },
            "base_sha256": hashlib.sha256(serialized_spans.encode()).hexdigest(),
            "spans": serialized_spans,
        }


def test_quality_verdicts_agree_with_labels(spark, data_dir):
    actual = index_by_key(records(queries.quality_verdicts(spark, data_dir)))
    confusion_matrix = Counter(
        (label["quality"], actual[doc_id]["kept"])
        for doc_id, label in read_sample_table(data_dir, "labels").items()
        if not actual[doc_id]["base_failed"]
    )
    assert confusion_matrix[1, False] <= 0.005 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_shard_imbalance_is_less_than_largest_duplicate_group(spark, data_dir):
    documents = read_sample_table(data_dir, "documents")
    shard_sizes = Counter()
    group_sizes = Counter()
    for row in records(queries.balanced_shards(spark, data_dir)):
        text = documents.pop(row["doc_id"])["text"].encode()
        assert (row["size"], row["text_crc32"]) == (len(text) + 1, zlib.crc32(text))
        shard_sizes[row["shard"]] += row["size"]
        group_sizes[text] += row["size"]
    assert not documents and sorted(shard_sizes) == list(range(16))
    assert max(shard_sizes.values()) < shard_sizes.total() / 16 + max(
        group_sizes.values()
    )


@pytest.mark.parametrize(
    ("query", "table", "key"),
    [
        (queries.temperature_mix, "documents", "doc_id"),
        (queries.near_duplicates, "documents", "doc_id"),
        (queries.deduplicated_lines, "documents", "doc_id"),
        (queries.url_verdicts, "pages", "page_id"),
        (queries.archived_pages, "pages", "page_id"),
    ],
)
def test_query_returns_all_input_keys(spark, data_dir, query, table, key):
    assert (
        index_by_key(records(query(spark, data_dir)), key).keys()
        == read_sample_table(data_dir, table, key).keys()
    )
