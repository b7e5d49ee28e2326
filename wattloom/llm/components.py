"""Distributed connected components using alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each node's minimum neighbour is
computed by partial aggregation and joined back, so no task has to collect all neighbours of a high-degree node.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, when

from wattloom.sources.scratch import materialize


def spanning_stars(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a batch of edges to one per non-root node, pointing to the minimum node of its component in the batch."""
    nodes, endpoints = np.unique(np.stack([left, right]), return_inverse=True)
    root = np.arange(len(nodes))
    while ((endpoint_roots := root[endpoints])[0] != endpoint_roots[1]).any():
        np.minimum.at(root, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    has_parent = root != np.arange(len(nodes))
    return nodes[has_parent], nodes[root[has_parent]]


def _min_parent_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = edges.join(materialize(_min_parent_per_node(edges), "least"), "node")
    node = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    return joined.select(node.alias("node"), col("least").alias("parent"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour, flagging changed edges as ``moved``."""
    grandparents = materialize(_min_parent_per_node(edges), "least").withColumnRenamed(
        "node", "parent"
    )
    return (
        edges.join(grandparents, "parent", "left")
        .groupBy("node", coalesce("least", "parent").alias("parent"))
        .agg(bool_or(col("least").isNotNull()).alias("moved"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``root``, the minimum node of its component.

    Input edges run from ``node`` to a smaller ``parent``. Root nodes have no output row. Every step is materialised
    to shared storage, so losing an executor only requires recomputing one step.
    """
    edges = materialize(edges, "links")
    while True:
        edges = materialize(_large_star(_small_star(edges)), "links")
        unconverged_nodes = (
            edges.groupBy("node")
            .agg((bool_or("moved") | (count("*") > 1)).alias("open"))
            .filter("open")
        )
        if unconverged_nodes.isEmpty():
            return edges.select("node", col("parent").alias("root"))
