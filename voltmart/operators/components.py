"""Connected components for graphs of any diameter.

Each iteration runs the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
and Beyond" (2014), which converge in O(log^2 n) iterations and never increase the edge count. Between
iterations, each task also compresses paths within its own partition, which eliminates most of those iterations.
"""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, struct, to_json

from voltmart.operators.lookup import lookup
from voltmart.operators.materialize import materialize
from voltmart.operators.skew_join import skew_join

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COMPONENT = "component"
_LINKS_PER_CHUNK = 1_000_000


def with_components(
    df: DataFrame,
    entity: Sequence[str],
    token: Sequence[str],
    memberships: DataFrame | None = None,
) -> DataFrame:
    """Add a `component` label that identifies entities connected transitively by shared tokens.

    `memberships` maps entities to tokens and defaults to `df`. Entities that share a token are linked to a
    single hub entity rather than pairwise, so there are never more edges than memberships.
    """
    node_id = to_json(struct(*entity))
    node_tokens = (df if memberships is None else memberships).select(
        node_id.alias("node"), *token
    )
    hubs = node_tokens.groupBy(*token).agg(
        F.min("node").alias("parent"), F.max("node").alias("last")
    )
    edges = lookup(node_tokens, hubs.where("parent <> last").drop("last"), token)
    roots = component_roots(edges.select("node", "parent"))
    labelled_df = lookup(df.withColumn("node", node_id), roots, ["node"], "left")
    return labelled_df.withColumn(COMPONENT, coalesce("parent", "node")).drop(
        "node", "parent"
    )


def component_roots(edges: DataFrame) -> DataFrame:
    """Rewrite (`node`, `parent`) edges until every parent is the smallest node in its component.

    Nodes may be numeric, string or binary. The root of a component has no row of its own.
    """
    schema = edges.schema.toNullable()
    while True:
        edges = materialize(
            edges.where("node <> parent")
            .distinct()
            .mapInArrow(_compress_paths_in_chunks, schema)
        )
        if _has_converged(edges):
            return edges
        edges = _small_star(materialize(_large_star(edges)))


def _has_converged(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.selectExpr(
        "stack(2, node, 1, 0, parent, 0, 1) AS (node, parents, children)"
    )
    degrees = endpoints.groupBy("node").agg(
        expr("sum(parents) + max(children) AS degree")
    )
    return degrees.where("degree > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its smallest parent."""
    min_parents = edges.groupBy(col("node").alias("via")).agg(
        F.min("parent").alias("smallest")
    )
    joined_df = skew_join(
        edges.withColumnRenamed("parent", "via"), min_parents, ["via"], "left"
    )
    return joined_df.selectExpr("node", "coalesce(smallest, via) AS parent")


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its smallest parent."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("smallest"))
    return skew_join(edges, min_parents, ["node"]).selectExpr(
        "if(parent = smallest, node, parent) AS node", "smallest AS parent"
    )


def _compress_paths_in_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Apply path compression to a partition's edges in chunks of bounded size."""
    chunk = []
    for batch in batches:
        chunk.append(batch)
        if sum(map(len, chunk)) >= _LINKS_PER_CHUNK:
            yield from _compress_paths(pa.Table.from_batches(chunk)).to_batches()
            chunk = []
    if chunk:
        yield from _compress_paths(pa.Table.from_batches(chunk)).to_batches()


def _compress_paths(edges: pa.Table) -> pa.Table:
    """Link each node directly to the smallest node reachable through `edges`."""
    node_ids = (
        pa.chunked_array([*edges["node"].chunks, *edges["parent"].chunks])
        .unique()
        .sort()
    )
    left, right = (pc.index_in(column, node_ids).to_numpy() for column in edges.columns)
    root = np.arange(len(node_ids))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, root[root]):
            root = root[root]
        roots_differ = root[left] != root[right]
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
    children = np.flatnonzero(root != np.arange(len(node_ids)))
    return pa.table(
        {"node": node_ids.take(children), "parent": node_ids.take(root[children])}
    )
