"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lagcast.llm.arrays import rebatch_by_group
from lagcast.session import materialize

EDGE_SCHEMA = "node long, parent long"


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component, given undirected ``node``-``parent`` edges.

    Root nodes are omitted from the result. Each iteration merges the parents of each node into one tree, along with
    any other nodes connected within the task, then applies pointer jumping to halve long chains. Edges are partitioned
    by their larger endpoint, so the centre of a huge star only appears as a skewed join key, which Spark can split.
    """
    node, parent = F.col("node"), F.col("parent")
    forest = edges.select(
        F.greatest(node, parent).alias("node"), F.least(node, parent).alias("parent")
    )
    while True:
        forest = materialize(
            forest.repartition("node")
            .sortWithinPartitions("node", "parent")
            .mapInArrow(_merge_local_components, EDGE_SCHEMA)
        )
        parent_bounds = materialize(
            forest.groupBy(node.alias("middle")).agg(
                F.min(parent).alias("root"), F.max(parent).alias("highest")
            )
        )
        with_grandparents = forest.join(
            parent_bounds, parent == F.col("middle"), "left"
        )
        multi_parent_nodes = parent_bounds.filter(F.col("root") != F.col("highest"))
        if (
            not multi_parent_nodes.select("root")
            .union(with_grandparents.select("root").dropna())
            .count()
        ):
            return parent_bounds.select(F.col("middle").alias("node"), "root")
        forest = with_grandparents.select(
            node, F.coalesce("root", parent).alias("parent")
        )


def find_component_roots(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a spanning forest that pairs each non-root node with the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    src = endpoints[: len(left)]
    dst = endpoints[len(left) :]
    root = np.arange(len(nodes))
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        unmerged = root[src] != root[dst]
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
    is_child = root != np.arange(len(nodes))
    return nodes[is_child], nodes[root[is_child]]


def _merge_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for edges, _ in rebatch_by_group(batches, ["node"]):
        nodes, parents = find_component_roots(
            edges["node"].to_numpy(), edges["parent"].to_numpy()
        )
        yield pa.record_batch({"node": nodes, "parent": parents})
