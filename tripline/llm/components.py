"""Connected components, contracted locally in each task and then merged across the cluster."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.operators.graph_algorithms import connected_components
from tripline.session import configure, scratch_table


class UnionFind:
    """Task-local union-find, used to emit one edge per row instead of every matching pair."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union the rows pairwise, setting each root to the smallest index in its component."""
        while True:
            left, right = self.roots[left], self.roots[right]
            is_disjoint = left != right
            if not is_disjoint.any():
                return
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                self.roots, grandparents := self.roots[self.roots]
            ):
                self.roots = grandparents


def with_component_leaders(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``leader`` column with the minimum ``candidate`` in each node's connected component.

    ``nodes`` must be materialized and keyed by ``node``; ``edges`` has ``src`` and ``dst`` columns.
    Components can be any size: leaders are computed with partial aggregation over only the nodes
    that have edges, and the session is configured to split skewed joins.
    """
    configure(nodes.sparkSession)
    members = connected_components(edges).withColumnRenamed("key", "node")
    leaders = (
        members.join(nodes.select("node", "candidate"), "node")
        .groupBy("component")
        .agg(F.min("candidate").alias("leader"))
    )
    node_leaders = members.join(scratch_table(leaders), "component").select(
        "node", "leader"
    )
    return nodes.join(node_leaders, "node", "left").withColumn(
        "leader", F.coalesce("leader", "candidate")
    )
