"""Accuracy of a trained tree cut at each depth.

Cutting a path-keyed tree at depth ``d`` keeps the nodes of depth ``d`` and
above; an internal node at depth ``d`` becomes a leaf labelled with the
majority class of the training rows that reached it (ties to the smaller
label text, as in training). Evaluating every cut at once shows where extra
levels stop improving held-out accuracy.

Rows are first compressed to one weighted row per distinct ``(attributes,
target)`` combination, with partial aggregation, so a hot value never lands
in one task and routing joins only touch a table bounded by the number of
distinct combinations. Each routed row then needs only two things: the
majority of its ancestor at every depth above the node where it stopped, and
its own stop node's verdict for every deeper cut. The first comes from a
join with the node table's ancestor pairs; the second is a running sum over
depth of per-depth totals, a table with one row per tree level.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sylva.operators.joins import bounded_broadcast
from sylva.plans.id3 import q
from sylva.plans.routing import route_by_path, text_values

_TARGET = "_target"
_N = "_n"


def _compressed(rows: DataFrame, attributes: Sequence[str], target: str, groups: list[str]) -> DataFrame:
    """One row per distinct ``(groups, attributes as text, target as text)`` with its row count."""
    return (
        rows.where(q(target).isNotNull())
        .select(
            *[q(g) for g in groups],
            *[q(a).cast("string").alias(a) for a in attributes],
            q(target).cast("string").alias(_TARGET),
        )
        .groupBy(*groups, *attributes, _TARGET)
        .agg(F.count(F.lit(1)).alias(_N))
    )


def node_ancestors(nodes: DataFrame, max_depth: int, group_cols: Sequence[str] = ()) -> DataFrame:
    """``groups..., path, ancestor_path, ancestor_depth`` for every node; a node is its own ancestor.

    Follows ``parent_path`` links over the node table, one hop per step, for
    ``max_depth`` steps (a bound on the tree's depth), within each group's tree.
    """
    g = list(group_cols)
    links = nodes.select(*g, F.col("path").alias("ancestor_path"), F.col("parent_path").alias("_up"))
    frontier = nodes.select(*g, "path", F.col("path").alias("ancestor_path"))
    out = frontier
    for _ in range(max_depth):
        frontier = (
            frontier.join(links, [*g, "ancestor_path"])
            .where(F.col("_up").isNotNull())
            .select(*g, "path", F.col("_up").alias("ancestor_path"))
        )
        out = out.unionByName(frontier)
    depths = nodes.select(*g, F.col("path").alias("ancestor_path"), F.col("depth").alias("ancestor_depth"))
    return out.join(depths, [*g, "ancestor_path"])


def accuracy_by_depth(
    train: DataFrame,
    test: DataFrame,
    nodes: DataFrame,
    attributes: Sequence[str],
    target: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Per tree and cut depth: ``groups..., depth, n_leaves, n_rows, n_scored, n_correct, accuracy``.

    ``nodes`` is a path-keyed node table trained on ``train``, one tree per
    value of ``group_cols``; test rows of a group without a tree are left
    out, as there is no tree to cut. Rows with a NULL target are left out of
    both sides. ``n_rows`` counts the test rows,
    ``n_scored`` those that reach a leaf of the cut tree (a row whose value
    names no branch stops at an internal node and gets no prediction, as in
    full-tree scoring) and ``n_correct`` those whose prediction equals their
    target; ``accuracy`` is ``n_correct / n_rows``.
    """
    g = list(group_cols)
    max_depth = len(attributes)
    nodes = bounded_broadcast(nodes.select(*g, "path", "parent_path", "depth", "split_attribute", "label"))
    ancestors = bounded_broadcast(node_ancestors(nodes, max_depth, g).withColumnRenamed("path", "node_path"))
    values = text_values(attributes)
    depth_of = nodes.select(*g, F.col("path").alias("node_path"), F.col("depth").alias("stop_depth"))

    # Majority training label of every node, from per-stop-node class counts
    # credited to all ancestors of the stop node.
    trained = route_by_path(_compressed(train, attributes, target, g), nodes, values, max_depth, g)
    at_stop = trained.groupBy(*g, "node_path", _TARGET).agg(F.sum(_N).alias(_N))
    per_node = (
        at_stop.join(ancestors, [*g, "node_path"])
        .groupBy(*g, "ancestor_path", _TARGET)
        .agg(F.sum(_N).alias(_N))
    )
    majority = per_node.groupBy(*g, "ancestor_path").agg(
        F.min_by(_TARGET, F.struct(-F.col(_N), F.col(_TARGET))).alias("majority")
    )

    tested = (
        route_by_path(_compressed(test, attributes, target, g), nodes, values, max_depth, g)
        .groupBy(*g, "node_path", "at_leaf", "node_label", _TARGET)
        .agg(F.sum(_N).alias(_N))
        .join(depth_of, [*g, "node_path"])
    )
    # Cuts above the stop node: the ancestor at the cut depth is internal in
    # the full tree, so the cut makes it a leaf with its majority label.
    above = (
        tested.join(ancestors, [*g, "node_path"])
        .where(F.col("ancestor_depth") < F.col("stop_depth"))
        .join(majority, [*g, "ancestor_path"])
        .groupBy(*g, F.col("ancestor_depth").alias("depth"))
        .agg(
            F.sum(_N).alias("above_rows"),
            F.sum(F.when(F.col("majority") == F.col(_TARGET), F.col(_N)).otherwise(0)).alias("above_correct"),
        )
    )
    # Cuts at or below the stop node: the stop node decides, as in the full tree.
    stopped = tested.groupBy(*g, F.col("stop_depth").alias("depth")).agg(
        F.sum(_N).alias("stop_rows"),
        F.sum(F.when(F.col("at_leaf"), F.col(_N)).otherwise(0)).alias("stop_scored"),
        F.sum(F.when(F.col("at_leaf") & (F.col("node_label") == F.col(_TARGET)), F.col(_N)).otherwise(0)).alias(
            "stop_correct"
        ),
    )
    levels = nodes.groupBy(*g, "depth").agg(
        F.count_if(F.col("split_attribute").isNull()).alias("leaves"),
        F.count_if(F.col("split_attribute").isNotNull()).alias("internal"),
    )
    # One row per tree and level (at most one more level than attributes), so
    # the running sums over depth run on a handful of rows per tree.
    upto = Window.partitionBy(*g).orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    zero = F.lit(0).cast("bigint")
    table = levels.join(above, [*g, "depth"], "left").join(stopped, [*g, "depth"], "left").fillna(
        0, subset=["above_rows", "above_correct", "stop_rows", "stop_scored", "stop_correct"]
    )
    n_rows = (F.col("above_rows") + F.sum("stop_rows").over(upto)).cast("bigint")
    n_correct = (F.col("above_correct") + F.sum("stop_correct").over(upto)).cast("bigint")
    return table.select(
        *g,
        F.col("depth").cast("int").alias("depth"),
        (F.sum("leaves").over(upto) + F.col("internal")).cast("bigint").alias("n_leaves"),
        n_rows.alias("n_rows"),
        (F.col("above_rows") + F.sum("stop_scored").over(upto)).cast("bigint").alias("n_scored"),
        n_correct.alias("n_correct"),
        F.when(n_rows > zero, n_correct / n_rows).alias("accuracy"),
    )
