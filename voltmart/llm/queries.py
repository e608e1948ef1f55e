"""Queries that run the corpus operators with production settings on full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from voltmart.functions.expressions import alias_columns
from voltmart.functions.text import null_to_empty
from voltmart.llm.decontamination import find_contamination
from voltmart.llm.line_dedup import remove_similar_lines
from voltmart.llm.mixing import MixTarget, mix_sources
from voltmart.llm.near_duplicates import near_duplicate_classes
from voltmart.llm.quality import evaluate_quality
from voltmart.llm.secret_scan import GENERIC_RULES, scan_secrets
from voltmart.llm.sharding import assign_shards
from voltmart.llm.tables import BENCHMARK, DOCUMENTS, PAGES, read_corpus_table
from voltmart.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from voltmart.llm.warc import read_warc, write_warc
from voltmart.sources.scratch import scratch_folder
from voltmart.sources.store import TableStore

MIX = MixTarget(entropy=0.98, max_epochs=4.0, budget=1.5)
SHARDS = 16
URL_RULES = (
    UrlRule(ALLOW, "org"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a mix 1.5 times the corpus size with temperature-scaled source weights, one row per draw."""
    return mix_sources(
        read_corpus_table(spark, data_dir, DOCUMENTS), MIX, keep=["doc_id", "source"]
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all secret spans per document, plus counts and a digest of the generic rules' findings."""
    documents = read_corpus_table(spark, data_dir, DOCUMENTS)
    generic_kinds = [rule.kind for rule in GENERIC_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings,
            lambda finding: concat_ws(
                ":", finding["kind"], finding["start"], finding["end"]
            ),
        )
        return array_join(spans, ",")

    return scan_secrets(documents, TableStore.temporary(spark), keep=["doc_id"]).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        *alias_columns(
            base_sha256=sha2(format_spans(filter_by_kind(*generic_kinds)), 256),
            spans=format_spans(col("findings")),
        ),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked by rule, falling back to the character models."""
    return classify_urls(
        read_corpus_table(spark, data_dir, PAGES), URL_RULES, keep=["page_id"]
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, and flag the one to keep."""
    return near_duplicate_classes(
        read_corpus_table(spark, data_dir, DOCUMENTS), keep=["doc_id"]
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 16 shards of nearly equal byte size."""
    documents = read_corpus_table(spark, data_dir, DOCUMENTS).withColumn(
        "text_crc32", crc32(null_to_empty("text"))
    )
    assignments = assign_shards(documents, SHARDS, keep=["doc_id", "text_crc32"])
    annotated = assignments.withColumns(
        {"law": lit("bytes"), "grown_shard": lit(None).cast("int")}
    )
    return annotated.select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the quality filter for its language and source."""
    return evaluate_quality(
        read_corpus_table(spark, data_dir, DOCUMENTS), keep=["doc_id"]
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives and read back each page's record."""
    archive_dir = f"{scratch_folder(spark)}/archives"
    write_warc(read_corpus_table(spark, data_dir, PAGES), archive_dir)
    return read_warc(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and summarize the matched items."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in (DOCUMENTS, BENCHMARK)
    )
    summary_columns = alias_columns(
        n_hit=size("hit_words").cast("long"),
        n_items=size("item_ids").cast("long"),
        items_sha256=sha2(array_join("item_ids", ","), 256),
    )
    contamination = find_contamination(documents, benchmark, keep=["doc_id"])
    return contamination.select("doc_id", "n_words", *summary_columns, "contaminated")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines from each document that are near duplicates of an earlier line in the corpus."""
    return remove_similar_lines(
        read_corpus_table(spark, data_dir, DOCUMENTS), keep=["doc_id"]
    )
