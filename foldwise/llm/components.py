"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.llm.frames import Materializer
from foldwise.operators.joins import Lookup


def connected_components(edges: DataFrame, materialize: Materializer) -> Lookup:
    """Return a lookup from each non-root `node` to its `root`, the smallest node in its component.

    `edges` is a materialized table of (node, parent) with parent < node. Each iteration shortcuts the edge from a node
    to its minimum parent by pointer jumping, and relinks its other parents to that minimum (Liu and Tarjan, 2019).
    The edge count never grows, long chains halve, and high-degree nodes are only used as lookup or aggregation keys.
    """
    while True:
        min_parents = Lookup.of(
            edges.groupBy("node").agg(F.min("parent").alias("root")), ["node"], 8
        )
        grandparents = min_parents.renamed({"node": "parent", "root": "above"})
        updated = grandparents.attach(
            min_parents.attach(edges, ["parent"]), ["node"], "left", counted_in=edges
        ).selectExpr(
            "IF(parent = root, node, parent) AS node",
            "IF(parent = root, coalesce(above, parent), root) AS parent",
            "parent != root OR above IS NOT NULL AS has_moved",
        )
        if updated.filter("has_moved").isEmpty():
            return min_parents
        edges = materialize(updated.select("node", "parent").distinct())
