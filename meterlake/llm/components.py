"""Distributed connected components for corpus-scale graphs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.sources.workspace import Stage


def connected_components(edges: DataFrame, stage: Stage) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    Each edge points from a ``node`` to a smaller ``parent``. Every iteration repoints each node from
    its minimum parent to that parent's minimum parent, and rewrites its other edges to connect the
    parents of their endpoints (the connect, shortcut and alter steps of Liu and Tarjan, 2019). The
    edge count never grows, and path lengths halve. Only min aggregations and joins are used, so no
    task has to hold an entire component.
    """
    edges = stage(edges.select("node", "parent").distinct())
    while True:
        min_parents = stage(edges.groupBy("node").agg(F.min("parent").alias("root")))
        new_dst = F.coalesce("above", "parent")
        new_src = F.when(F.col("parent") == F.col("root"), F.col("node")).otherwise(
            F.col("root")
        )
        updated_edges = (
            edges.join(min_parents, "node")
            .join(min_parents.toDF("parent", "above"), "parent", "left")
            .select(
                F.greatest(new_src, new_dst).alias("node"),
                F.least(new_src, new_dst).alias("parent"),
                ((new_src != F.col("node")) | (new_dst != F.col("parent"))).alias(
                    "has_moved"
                ),
            )
        )
        updated_edges = stage(updated_edges.filter(F.col("node") != F.col("parent")))
        if updated_edges.filter("has_moved").isEmpty():
            return min_parents
        edges = updated_edges.drop("has_moved")


def merge_components(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the components of each ``left``/``right`` row pair within a single task.

    ``labels`` holds the lowest row index of each row's component and is updated in place.
    """
    while True:
        left, right = labels[left], labels[right]
        needs_merge = left != right
        if not needs_merge.any():
            return
        left = left[needs_merge]
        right = right[needs_merge]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := labels[labels], labels):
            labels[:] = compressed


def min_node_per_component(nodes: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """For each row, return the smallest node among the rows with the same label."""
    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, labels, nodes)
    return min_nodes[labels]
