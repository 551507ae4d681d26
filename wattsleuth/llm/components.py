"""Local (in-memory) and distributed connected components."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from wattsleuth.llm.frames import compact_checkpoint


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, for nodes 0 to `num_nodes` - 1."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return roots


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given (`node`, `root`) edges.

    Component roots have no output row. Each iteration sets a node's parent to its smallest
    neighbour, shortcuts to its grandparent, and moves its other edges to their endpoints' parents
    (Liu and Tarjan, 2019). The edge count never grows, no adjacency lists are collected, and each
    iteration halves the length of a chain.
    """
    edges = _canonicalize_edges(edges, col("node"), col("root"), lit(True))
    while not edges.filter("moved").isEmpty():
        parents = compact_checkpoint(
            edges.groupBy("node").agg(F.min("root").alias("parent"))
        )
        edges_with_parents = edges.join(parents, "node").join(
            parents.toDF("root", "above"), "root", "left"
        )
        is_parent_edge = col("root") == col("parent")
        edges = _canonicalize_edges(
            edges_with_parents,
            when(is_parent_edge, col("node")).otherwise(col("parent")),
            coalesce("above", "root"),
            ~is_parent_edge | col("above").isNotNull(),
        )
    return edges.drop("moved")


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `component_id`, the smallest `first_id` in each node's connected component."""
    components = connected_components(edges)
    ids = nodes.select("node", "first_id")
    roots = components.select(col("root").alias("node"), "root").distinct()
    members = compact_checkpoint(components.unionByName(roots).join(ids, "node"))
    component_ids = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    assignments = members.join(compact_checkpoint(component_ids), "root").select(
        "node", "component_id"
    )
    return nodes.join(assignments, "node", "left").withColumn(
        "component_id", coalesce("component_id", "first_id")
    )


def _canonicalize_edges(
    df: DataFrame, src: Column, dst: Column, changed: Column
) -> DataFrame:
    """Drop self-loops, point each edge at its smaller endpoint, and deduplicate."""
    endpoints = greatest(src, dst).alias("node"), least(src, dst).alias("root")
    edges = df.filter(src != dst).groupBy(*endpoints).agg(F.max(changed).alias("moved"))
    return compact_checkpoint(edges)
