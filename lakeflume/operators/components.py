"""Connected components by iterative graph contraction.

At each level the edges are shuffled by node, and every task merges the nodes connected by its
local edges. A node seen by several tasks links their merged nodes, and these links form the next,
much smaller graph. The root of each merge is chosen by hash, so that even a long chain
shrinks by a constant factor per level.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeflume.operators.joins import lookup_join
from lakeflume.scratch import materialize

# Maximum number of edges a task holds in memory at a time.
EDGES_PER_CHUNK = 2_000_000


def build_star_edges(
    members: DataFrame, group_keys: Sequence[str], node_col: str
) -> DataFrame:
    """Connect each member to its group's minimum node, instead of generating all pairs."""
    hubs = (
        members.groupBy(*group_keys)
        .agg(F.min(node_col).alias("target"), F.max(node_col).alias("_greatest"))
        .filter(F.col("target") < F.col("_greatest"))
        .drop("_greatest")
    )
    return (
        lookup_join(
            members.select(*group_keys, node_col), materialize(hubs, "hubs"), group_keys
        )
        .filter(F.col(node_col) != F.col("target"))
        .select(F.col(node_col).alias("source"), "target")
    )


def connected_components(
    nodes: DataFrame, edges: DataFrame, chunk_edges: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Label every node with its component's minimum node id and size.

    ``nodes`` has one column of 64-bit ids, possibly with duplicates, and ``edges`` has ``source``
    and ``target`` id columns. Returns ``node``, ``component`` and ``component_size``.
    """
    levels = []
    while not levels or not edges.isEmpty():
        contracted = materialize(
            _contract_edges(edges, len(levels), chunk_edges), "contraction"
        )
        levels.append(contracted.select("node", "root"))
        edges = contracted.select(F.explode("other_roots"), "root").toDF(
            "source", "target"
        )

    roots = levels.pop()
    while levels:
        final_roots = roots.toDF("root", "final_root")
        resolved = lookup_join(levels.pop(), final_roots, ["root"], "left")
        roots = materialize(
            resolved.select("node", F.coalesce("final_root", "root").alias("root")),
            "roots",
        )

    components = roots.groupBy("root").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return (
        nodes.toDF("node")
        .distinct()
        .join(lookup_join(roots, components, ["root"]), "node", "left")
        .select(
            "node",
            F.coalesce("component", "node").alias("component"),
            F.coalesce("component_size", F.lit(1)).alias("component_size"),
        )
    )


def _contract_edges(edges: DataFrame, level: int, chunk_edges: int) -> DataFrame:
    """Return one row per node with its ``root`` and the ``other_roots`` from other chunks."""
    ranks = [
        F.xxhash64(endpoint, F.lit(level)).alias(f"{endpoint}_rank")
        for endpoint in ("source", "target")
    ]

    def merge_within_partitions(df: DataFrame) -> DataFrame:
        # Sort so that a retried task produces the same chunks and therefore the same roots.
        ranked = df.sortWithinPartitions("source", "target").select(
            "source", "target", *ranks
        )
        return ranked.mapInArrow(
            _make_chunk_merger(chunk_edges), "node long, root long"
        )

    def make_edge(source: str, target: str) -> Column:
        return F.struct(F.col(source).alias("source"), F.col(target).alias("target"))

    # Also merge before the shuffle to spread a hot node's edges over a different root per chunk.
    edges_by_node = (
        merge_within_partitions(edges)
        .filter(F.col("node") != F.col("root"))
        .select(F.inline(F.array(make_edge("node", "root"), make_edge("root", "node"))))
        .hint("rebalance", "source")
    )
    min_root = F.array_min("roots")
    return (
        merge_within_partitions(edges_by_node)
        .groupBy("node")
        .agg(F.collect_set("root").alias("roots"))
        .select(
            "node",
            min_root.alias("root"),
            F.array_remove("roots", min_root).alias("other_roots"),
        )
    )


def _make_chunk_merger(
    chunk_edges: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the ``mapInArrow`` function as a closure, so executors don't need this package."""

    def merge_chunk(batches):
        source, target, *ranks = (
            c.to_numpy() for c in pa.Table.from_batches(batches).columns
        )
        endpoints = np.concatenate([source, target])
        nodes, first_indices, endpoints = np.unique(
            endpoints, return_index=True, return_inverse=True
        )
        rank_order = np.argsort(np.concatenate(ranks)[first_indices])
        nodes = nodes[rank_order]
        endpoints = np.argsort(rank_order)[endpoints].reshape(2, -1)
        root = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(root, root[root]):
                root = root[root]
            endpoints = root[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        return pa.record_batch({"node": nodes, "root": nodes[root]})

    def merge_chunks(batches):
        chunk, num_edges = [], 0
        for batch in batches:
            chunk.append(batch)
            num_edges += batch.num_rows
            if num_edges >= chunk_edges:
                yield merge_chunk(chunk)
                chunk, num_edges = [], 0
        if num_edges:
            yield merge_chunk(chunk)

    return merge_chunks
