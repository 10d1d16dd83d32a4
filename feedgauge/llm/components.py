"""Connected components, using union-find within a task and pointer jumping across tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from feedgauge.llm.frames import join_aggregate, checkpoint_and_cleanup


def merge_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the pairs in place, so ``roots`` maps each index to the smallest in its component."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots[:] = grandparents


def find_roots(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges`` has ``node`` and ``other`` columns, and each edge is stored as a pointer to its smaller
    endpoint. In each iteration, a node keeps only its smallest parent and links its other parents
    to that one, and all pointers jump to the grandparent, halving path lengths. No task holds a
    node's full adjacency list, however high its degree.
    """
    pointers = checkpoint_and_cleanup(
        _to_parent_pointers(edges.withColumn("moved", lit(True)))
    )
    while not pointers.filter("moved").isEmpty():
        min_parents = pointers.groupBy("node").agg(F.min("parent").alias("least"))
        grandparents = min_parents.select(
            col("node").alias("parent"), col("least").alias("grandparent")
        )
        joined = join_aggregate(pointers, min_parents, ["node"], "left")
        joined = join_aggregate(joined, grandparents, ["parent"], "left")
        is_extra_parent = col("parent") != col("least")
        next_edges = joined.select(
            when(is_extra_parent, col("least")).otherwise(col("node")).alias("node"),
            coalesce("grandparent", "parent").alias("other"),
            (is_extra_parent | col("grandparent").isNotNull()).alias("moved"),
        )
        pointers = checkpoint_and_cleanup(_to_parent_pointers(next_edges))
    return pointers.select("node", col("parent").alias("root"))


def with_component_ids(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id`` to ``members``: the smallest member ``id`` in each ``node``'s component.

    It is null only if every id in the component is null.
    """
    nodes = members.groupBy("node").agg(F.min("id").alias("id"))
    node_roots = nodes.join(find_roots(edges), "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    component_ids = node_roots.groupBy("root").agg(F.min("id").alias("component_id"))
    node_components = join_aggregate(
        node_roots, component_ids, ["root"], "left"
    ).select("node", "component_id")
    return join_aggregate(members, node_components, ["node"], "left")


def _to_parent_pointers(edges: DataFrame) -> DataFrame:
    endpoints = [
        greatest("node", "other").alias("node"),
        least("node", "other").alias("parent"),
    ]
    return (
        edges.filter("node != other")
        .groupBy(*endpoints)
        .agg(F.max("moved").alias("moved"))
    )
