"""Distributed connected components for graphs of any size, without collecting the edges on one machine."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.operators.joins import join_dimensions
from plaudit.runtime.scratch import materialise

EDGES_PER_TASK = 1_000_000


def connected_components(
    input_edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component, given materialised edges `a`-`b`.

    Edges are partitioned by their larger endpoint, and each task contracts its local components to their smallest
    node. Pointer jumping then redirects every edge to its root's root, which halves long chains. This repeats until
    the graph is a star forest.
    """
    num_partitions = max(1, math.ceil(input_edges.count() / links_per_task))
    edges = input_edges.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    # Hash both endpoints at first to avoid skew from high-degree nodes. Contraction leaves a node at most one outgoing
    # edge per task.
    partition_key = F.xxhash64("node", "root")
    while True:
        grouped = edges.withColumn(
            "part", F.pmod(partition_key, F.lit(num_partitions))
        ).groupBy("part")
        edges = materialise(
            grouped.applyInArrow(_contract_to_stars, "node bigint, root bigint"),
            "components",
        )
        if num_partitions == 1 or _is_star_forest(edges):
            return (
                edges
                if num_partitions == 1
                else materialise(edges.distinct(), "components")
            )
        min_roots = edges.groupBy(F.col("node").alias("via")).agg(
            F.min("root").alias("onward")
        )
        joined = join_dimensions(
            edges.withColumnRenamed("root", "via"), "left", via=min_roots
        )
        edges = joined.select("node", F.coalesce("onward", "via").alias("root"))
        partition_key = F.xxhash64("node")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root points to another node."""
    by_node = edges.union(edges.select("root", "root")).groupBy("node")
    return (
        by_node.agg((F.min("root") != F.max("root")).alias("disputed"))
        .filter("disputed")
        .isEmpty()
    )


def _contract_to_stars(edges: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        [edges["node"].to_numpy(), edges["root"].to_numpy()], return_inverse=True
    )
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_leaf = nodes != nodes[roots]
    return pa.table({"node": nodes[is_leaf], "root": nodes[roots][is_leaf]})
