"""Cluster near-duplicate documents by the weighted Jaccard similarity of their word shingles.

Exact duplicates are merged first. Distinct texts that match on a band of their BagMinHash signatures share an LSH
bucket, and two such texts get an edge if the similarity of their shingle multisets reaches the threshold. Clusters
(the `class` columns) are the connected components of the resulting graph.

Buckets are never expanded into all pairs. Members are first compared with the bucket's center, so thousands of
near duplicates cost about one comparison each. If several clusters remain, members outside the largest become
pivots: they are verified against the candidates that survive an exact overlap bound, then removed from the bucket.
Bucket size is not capped: the pivot count grows with each iteration until every bucket holds a single cluster.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    isnull,
    pmod,
    size,
    struct,
    xxhash64,
)

from voltmart.functions.expressions import alias_columns
from voltmart.llm.columns import (
    PASSTHROUGH_COLUMN,
    pack_columns,
    unpack_columns,
    text_digest,
)
from voltmart.llm.shingles import band_hashes, shingle_occurrences
from voltmart.llm.workspace import Store, stored, workspace
from voltmart.operators.components import component_roots
from voltmart.operators.skew_join import skew_join

_PIVOT_GROWTH = 512
_PARITY_WORDS = [f"parities_{index}" for index in range(8)]
# Prevents floating-point rounding from dropping pairs exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings. The default bands miss 3 in a million pairs at similarity 0.8."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    rows_per_band: int = 5

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.rows_per_band) < 1
        ):
            raise ValueError(
                "The threshold lies above 0 and up to 1, and all sizes are positive"
            )


def near_duplicate_classes(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Cluster documents (doc_id, text) and return the `keep` columns plus class_id, class_size and kept.

    class_id is the smallest doc_id in the cluster, and that document is marked as kept. Null ids sort last, and
    text digests break ties. Duplicate rows count toward the size and get the same result. A text shorter than a
    shingle is treated as one shingle. Null texts and texts without words only cluster with their exact duplicates.
    Empty input returns an empty result.
    """
    rows = documents.select(
        pack_columns(documents, keep),
        _node(),
        _rank("doc_id", text_digest("text")).alias("rank"),
    )
    clustered = skew_join(rows, _text_classes(documents, config), ["node"])
    return unpack_columns(
        clustered,
        class_id="leader.id",
        class_size="class_size",
        kept=col("rank") == col("leader"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return exactly one row per `near_duplicate_classes` cluster, even if the kept row has duplicates."""
    leaders = (
        _text_classes(documents, config).where("node = leader.node").select("node")
    )
    rows = documents.select(
        pack_columns(documents, keep),
        _node(),
        struct(isnull("doc_id"), "doc_id").alias("rank"),
    )
    first_rows = rows.groupBy("node").agg(
        F.min(struct("rank", PASSTHROUGH_COLUMN))[PASSTHROUGH_COLUMN].alias(
            PASSTHROUGH_COLUMN
        )
    )
    return unpack_columns(first_rows.join(leaders, "node", "left_semi"))


def _node() -> Column:
    return text_digest("text").alias("node")


def _rank(id_column: str, node: Column) -> Column:
    return struct(
        *alias_columns(unnamed=isnull(id_column), id=col(id_column), node=node)
    )


def _text_classes(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the cluster leader's rank and the cluster's row count for each distinct text (node)."""
    bands = band_hashes(
        "text", config.shingle_words, config.bands, config.rows_per_band
    )
    signatures = documents.select(_node(), "doc_id", bands.alias("bands"))
    text_aggs = alias_columns(
        id=F.min("doc_id"), copies=count("*"), bands=first("bands")
    )
    with workspace(documents.sparkSession) as store:
        texts = store(signatures.groupBy("node").agg(*text_aggs))
        members = store(_shared_buckets(texts))
        bags = store(_build_shingle_bags(documents, members, config.shingle_words))
        clustered = _with_class(
            texts, _find_components(members, bags, config.threshold, store)
        )
        cluster_aggs = alias_columns(
            leader=F.min(_rank("id", col("node"))), class_size=F.sum("copies")
        )
        clusters = clustered.groupBy("class").agg(*cluster_aggs)
        return stored(
            skew_join(clustered, clusters, ["class"]).select(
                "node", "leader", "class_size"
            )
        )


def _shared_buckets(texts: DataFrame) -> DataFrame:
    members = texts.select(explode("bands").alias("bucket"), "node")
    return skew_join(
        members, members.groupBy("bucket").count().where("count > 1"), ["bucket"]
    )


def _build_shingle_bags(
    documents: DataFrame, members: DataFrame, shingle_words: int
) -> DataFrame:
    """Build shingle multisets only for texts that share a bucket, since no others are compared."""
    texts = documents.select(_node(), "text").dropDuplicates(["node"])
    candidate_texts = texts.join(members.select("node").distinct(), "node")
    return candidate_texts.select(
        "node", shingle_occurrences("text", shingle_words).alias("bag")
    )


def _find_components(
    members: DataFrame, bags: DataFrame, threshold: float, store: Store
) -> DataFrame:
    """Return the connected components of all similar pairs within buckets, as (node, parent) edges."""
    roots = component_roots(
        store(_verify_pairs(_pairs_with_centers(members), bags, threshold))
    )
    pivots_per_bucket = _PIVOT_GROWTH
    while not (
        members := store(
            _find_unresolved_buckets(
                _with_class(members.select("bucket", "node"), roots)
            )
        )
    ).isEmpty():
        profiled = store(
            skew_join(members, _build_text_profiles(members, bags, threshold), ["node"])
        )
        is_pivot = col("is_minority") & (
            pmod(xxhash64("node"), "minority") < pivots_per_bucket
        )
        edges = store(
            _verify_pairs(
                _find_candidate_pairs(profiled.where(is_pivot), profiled, threshold),
                bags,
                threshold,
            )
        )
        roots = component_roots(roots.unionByName(edges))
        members = profiled.where(~is_pivot)
        if members.where("is_minority").isEmpty():
            break
        pivots_per_bucket *= _PIVOT_GROWTH
    return roots


def _pairs_with_centers(members: DataFrame) -> DataFrame:
    """Pair each member with its bucket's center: the text with the largest total bucket size, likely the original."""
    bucket_size_totals = members.groupBy("node").agg(F.sum("count").alias("company"))
    center = F.max(struct("company", "node"))["node"].alias("other_node")
    return skew_join(
        members,
        skew_join(members, bucket_size_totals, ["node"]).groupBy("bucket").agg(center),
        ["bucket"],
    )


def _verify_pairs(pairs: DataFrame, bags: DataFrame, threshold: float) -> DataFrame:
    """Return an edge for each distinct (node, other_node) pair that meets the similarity threshold."""
    ordered_pairs = pairs.selectExpr(
        "greatest(node, other_node) AS node", "least(node, other_node) AS parent"
    )
    distinct_pairs = ordered_pairs.where("node <> parent").distinct()
    pairs_with_bags = skew_join(
        skew_join(distinct_pairs, bags, ["node"]),
        bags.toDF("parent", "other"),
        ["parent"],
    )
    min_overlap = (
        threshold / (1 + threshold) * (size("bag") + size("other"))
        - _ROUNDING_TOLERANCE
    )
    return pairs_with_bags.where(
        size(array_intersect("bag", "other")) >= min_overlap
    ).select("node", "parent")


def _find_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return members of multi-cluster buckets, with each bucket's count of members outside its largest cluster."""
    cluster_counts = members.groupBy("bucket", "class").count()
    bucket_aggs = alias_columns(
        minority=F.sum("count") - F.max("count"),
        majority=F.max(struct("count", "class"))["class"],
    )
    unresolved = skew_join(
        members,
        cluster_counts.groupBy("bucket").agg(*bucket_aggs).where("minority > 0"),
        ["bucket"],
    )
    return unresolved.selectExpr(
        "bucket", "node", "class", "minority", "class <> majority AS is_minority"
    )


def _build_text_profiles(
    members: DataFrame, bags: DataFrame, threshold: float
) -> DataFrame:
    """Compute each text's size, count of shingles unique to its cluster (`private`) and parity bitmap of the rest.

    Texts with too many private shingles can't match another cluster and are dropped. This prunes, in linear time,
    buckets of unrelated texts that collide on a shared passage.
    """
    texts = bags.join(members.select("node", "class").distinct(), "node")
    shingles = texts.select(
        "node", "class", size("bag").alias("size"), explode("bag").alias("shingle")
    )
    shared_shingles = (
        shingles.select("shingle", "class")
        .distinct()
        .groupBy("shingle")
        .count()
        .where("count > 1")
    )
    bit_index = pmod(F.hash("shingle"), 64 * len(_PARITY_WORDS))
    shingle_bits = skew_join(
        shingles.drop("class"), shared_shingles, ["shingle"], "left_semi"
    ).withColumn("bit", bit_index)
    parities = (
        expr(f"bit_xor(if(bit div 64 = {index}, shiftleft(1L, bit % 64), 0)) AS {name}")
        for index, name in enumerate(_PARITY_WORDS)
    )
    profiles = shingle_bits.groupBy("node", "size").agg(
        (col("size") - count("*")).alias("private"), *parities
    )
    return profiles.where(
        col("private") <= (1 - threshold) * col("size") + _ROUNDING_TOLERANCE
    )


def _find_candidate_pairs(
    pivots: DataFrame, members: DataFrame, threshold: float
) -> DataFrame:
    """Find cross-cluster candidates, pruning on a distance lower bound: private shingles plus differing parity bits."""
    renamed_pivots = pivots.withColumnsRenamed(
        {name: f"other_{name}" for name in pivots.columns if name != "bucket"}
    )
    hamming_terms = (f"bit_count({name} ^ other_{name})" for name in _PARITY_WORDS)
    min_difference = expr(
        f"greatest(abs(size - other_size), private + other_private + {' + '.join(hamming_terms)})"
    )
    max_allowed = (1 - threshold) / (1 + threshold) * expr(
        "size + other_size"
    ) + _ROUNDING_TOLERANCE
    return skew_join(members, renamed_pivots, ["bucket"]).where(
        expr("class <> other_class") & (min_difference <= max_allowed)
    )


def _with_class(df: DataFrame, roots: DataFrame) -> DataFrame:
    return (
        skew_join(df, roots, ["node"], "left")
        .withColumn("class", coalesce("parent", "node"))
        .drop("parent")
    )
