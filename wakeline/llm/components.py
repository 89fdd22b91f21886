"""Connected components, computed without materialising the full edge list.

Each task compares two blocks of nodes and keeps the edges local. It emits one row per linked node: the total weight
of its neighbours (``reach``) and the smallest node in its task-local component (``root``). These rows have the same
connected components as the edges, but their count scales with the number of nodes rather than pairs.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    greatest,
    least,
    posexplode,
    when,
)

from wakeline.sources.scratch import materialise

LINK_STATS_SCHEMA = "node long, reach long, root long"


class LinkAccumulator:
    """Task-local union-find that also sums neighbour weights. Rows need ``node`` and ``weight``, sorted by node."""

    def __init__(self, rows: pa.Table):
        self._nodes = rows["node"].to_numpy()
        self._weights = rows["weight"].to_numpy()
        self._reach = np.zeros(len(rows), np.int64)
        self._roots = np.arange(len(rows))

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Add edges between the given row indices. Each edge must be added exactly once, in either direction."""
        np.add.at(self._reach, left, self._weights[right])
        np.add.at(self._reach, right, self._weights[left])
        while (roots_differ := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[roots_differ]]
            right = self._roots[right[roots_differ]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                self._roots, grandparents := self._roots[self._roots]
            ):
                self._roots = grandparents

    def table(self) -> pa.Table:
        columns = {
            "node": self._nodes,
            "reach": self._reach,
            "root": self._nodes[self._roots],
        }
        return pa.table(columns).filter(self._reach > 0)


def merge_link_stats(link_stats: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each linked ``node`` with its total ``reach`` and its component's minimum ``first`` as ``group_first``."""
    link_stats = materialise(link_stats)
    linked_nodes = materialise(
        link_stats.groupBy("node")
        .agg(F.sum("reach").alias("reach"))
        .join(
            connected_components(
                link_stats.select("node", col("root").alias("parent"))
            ),
            "node",
            "left",
        )
        .join(nodes.select("node", "first"), "node")
        .select("node", "reach", "first", coalesce("parent", "node").alias("component"))
    )
    component_minimums = materialise(
        linked_nodes.groupBy("component").agg(F.min("first").alias("group_first"))
    )
    return linked_nodes.join(component_minimums, "component").select(
        "node", "reach", "group_first"
    )


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given (``node``, ``parent``) edges, return each non-root node with its component's smallest node as ``parent``.

    Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), which converge in few iterations even on long chains. Each step is an aggregation and a join, so
    no task collects the neighbours of a high-degree node. Each step is also materialised, so losing an executor
    requires recomputing only part of one step.
    """
    edges = _canonicalise_edges(input_edges, col("node"), col("parent"))
    while not _is_star_forest(edges):
        grandparents = edges.groupBy(col("node").alias("parent")).agg(
            F.min("parent").alias("lowest")
        )
        edges = edges.join(materialise(grandparents), "parent", "left")
        edges = _canonicalise_edges(edges, col("node"), coalesce("lowest", "parent"))
        if _is_star_forest(edges):
            break
        edges = edges.join(
            materialise(edges.groupBy("node").agg(F.min("parent").alias("lowest"))),
            "node",
        )
        reparented_node = when(col("parent") == col("lowest"), col("node")).otherwise(
            col("parent")
        )
        edges = _canonicalise_edges(edges, reparented_node, col("lowest"))
    return edges


def _canonicalise_edges(rows: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = greatest(src, dst).alias("node"), least(src, dst).alias("parent")
    return materialise(rows.filter(src != dst).select(*endpoints).distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every child node appears in exactly one edge."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "node")
    )
    is_unconverged = expr("max(is_child) = 1 AND count(*) > 1 AS is_unsettled")
    return (
        endpoints.groupBy("node").agg(is_unconverged).filter("is_unsettled").isEmpty()
    )
