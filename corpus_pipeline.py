"""Build training shards from raw documents: quality filtering, near-deduplication, decontamination, mixing, sharding.

Each stage takes a SparkSession, the output of the previous stage and the data directory. Every stage except the
last returns only the columns of the documents table and drops any extra columns. All stages return an empty
DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from voltmart.llm.decontamination import find_contamination
from voltmart.llm.mixing import MixTarget, mix_sources
from voltmart.llm.near_duplicates import drop_near_duplicates
from voltmart.llm.quality import evaluate_quality
from voltmart.llm.sharding import assign_shards, with_texts
from voltmart.llm.tables import (
    BENCHMARK,
    DOCUMENT_COLUMNS,
    DOCUMENTS,
    read_corpus_table,
)
from voltmart.llm.workspace import short_lived_results, stored, workspace

# Mixing runs after deduplication, so balance the mix by downsampling large sources, never by upsampling small ones.
# The budget is a lower bound: without it, a few tiny sources would force all others to be downsampled to near their size.
MIX_TARGET = MixTarget(entropy=0.98, max_epochs=1.0, budget=0.8, exhaust=True)
NUM_SHARDS = 16


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, short, repetitive and outlier texts. Duplicate rows are either all kept or all dropped."""
    return (
        evaluate_quality(docs, keep=DOCUMENT_COLUMNS)
        .where("kept")
        .select(*DOCUMENT_COLUMNS)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID (nulls last) in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs, keep=DOCUMENT_COLUMNS)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark passage. Null and empty texts never match."""
    flagged_df = find_contamination(
        docs, read_corpus_table(spark, sf_dir, BENCHMARK), keep=DOCUMENT_COLUMNS
    )
    return flagged_df.where("NOT contaminated").select(*DOCUMENT_COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample the larger sources towards the target entropy, dropping at most 20% of all tokens.

    No documents are dropped if the sources are already balanced enough. A null source is treated as a separate source.
    """
    return mix_sources(docs, MIX_TARGET, keep=DOCUMENT_COLUMNS).select(
        *DOCUMENT_COLUMNS
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add size, shard and slot to every row, including duplicates. Identical texts share a shard, as do null texts."""
    assignments_df = assign_shards(
        docs, NUM_SHARDS, keep=[name for name in DOCUMENT_COLUMNS if name != "text"]
    )
    return with_texts(assignments_df, docs).select(
        *DOCUMENT_COLUMNS, "size", "shard", "slot"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in sf_dir, materializing each stage's output as Parquet for the next to read."""
    docs = read_corpus_table(spark, sf_dir, DOCUMENTS)
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with workspace(spark) as materialize:
        for stage in upstream_stages:
            with short_lived_results(spark):
                docs = materialize(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir))
