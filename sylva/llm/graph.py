"""Connected components with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylva.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node that ``edges`` (columns ``a``, ``b``) links to another.

    Returns ``node`` and ``component``, the smallest node of its component; nodes without
    links are absent. Every round hangs each node below its smallest neighbour, shortcuts
    to the grandparent and contracts the edges, so at least half of the linked nodes go.
    A node with very many links only meets partial aggregates and joins that split skewed
    keys. Null ends, loops and repeated edges are ignored; no edges give an empty table.
    """
    edges, labels = stored(_contracted(edges.select("a", "b")), "edges"), None
    while not edges.isEmpty():
        ends = edges.union(edges.select("b", "a")).toDF("node", "other")
        parent = ends.groupBy("node").agg(F.min("other").alias("other")).select("node", F.least("node", "other").alias("parent"))
        upper = parent.toDF("parent", "component")
        moved = stored(parent.join(upper, "parent").select("node", "component"), "moved")
        if labels is None:
            labels = moved
        else:
            onward = moved.toDF("component", "onward")
            labels = labels.join(onward, "component", "left").select("node", F.coalesce("onward", "component").alias("component"))
            labels = stored(labels, "labels")
        edges = edges.join(moved.toDF("a", "new_a"), "a").join(moved.toDF("b", "new_b"), "b")
        edges = stored(_contracted(edges.select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))), "edges")
    return edges.toDF("node", "component") if labels is None else labels


def _contracted(edges: DataFrame) -> DataFrame:
    low, high = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.where("a <> b").select(low, high).distinct()
