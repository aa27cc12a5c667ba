"""Routing rows through multiway trees, level by level, with joins.

A row starts at its tree's root. At an internal node it moves to the child
whose ``branch_value`` equals the row's value of the node's
``split_attribute`` (as text); it stops at a leaf or where no child matches.
Each level is one equi-join of the rows with the node table, which is small
and bounded by the tree size, so Spark broadcasts it after checking its size
and the rows never shuffle. The loop runs once per tree level.

Two node-table shapes are supported:

* trained trees keyed by ``path`` (as written by ``sylva.plans.id3``), with
  optional group columns that select each row's tree;
* saved trees keyed by ``model_id`` and ``node_id`` with ``parent_id`` links,
  where every row is routed through every model.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sylva.operators.joins import bounded_broadcast
from sylva.plans.id3 import child_path, q

def _lookup(key: Column, columns: Mapping[str, Column]) -> Column:
    out = None
    for name, col in columns.items():
        out = F.when(key == F.lit(name), col) if out is None else out.when(key == F.lit(name), col)
    return out if out is not None else F.lit(None).cast("string")


def text_values(attributes: Sequence[str]) -> dict[str, Column]:
    """Each attribute's value as text (digits, 'true'/'false', strings as they are)."""
    return {a: q(a).cast("string") for a in attributes}


def route_by_path(
    rows: DataFrame,
    nodes: DataFrame,
    values: Mapping[str, Column],
    max_depth: int,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``node_path``, ``at_leaf`` and ``node_label`` for the node where each row stops.

    ``nodes`` is a trained node table (group columns, ``path``,
    ``split_attribute``, ``label``); ``values`` maps each attribute to the
    text of the row's value; ``max_depth`` bounds the number of levels.
    """
    groups = list(group_cols)
    nodes = bounded_broadcast(nodes)
    internal = nodes.where(F.col("split_attribute").isNotNull()).select(
        *groups, F.col("path").alias("_path"), F.col("split_attribute").alias("_split")
    )
    known = nodes.select(*groups, F.col("path").alias("_next"), F.lit(True).alias("_exists"))
    state = rows.withColumn("_path", F.lit(""))
    for _ in range(max_depth):
        state = state.join(internal, [*groups, "_path"], "left")
        step = child_path(F.col("_path"), F.col("_split"), _lookup(F.col("_split"), values))
        state = state.withColumn("_next", step).join(known, [*groups, "_next"], "left")
        state = state.withColumn("_path", F.when(F.col("_exists"), F.col("_next")).otherwise(F.col("_path")))
        state = state.drop("_split", "_next", "_exists")
    final = nodes.select(
        *groups,
        F.col("path").alias("_path"),
        F.col("split_attribute").isNull().alias("at_leaf"),
        F.col("label").alias("node_label"),
    )
    return state.join(final, [*groups, "_path"], "left").withColumnRenamed("_path", "node_path")


def predict_by_path(
    rows: DataFrame,
    nodes: DataFrame,
    attributes: Sequence[str],
    group_cols: Sequence[str] = (),
    label_type: str = "boolean",
    name: str = "prediction",
) -> DataFrame:
    """Add ``name``: the reached leaf's label cast to ``label_type``, NULL when routing stops early."""
    routed = route_by_path(rows, nodes, text_values(attributes), len(attributes), group_cols)
    label = F.col("node_label")
    if label_type == "boolean":
        label = label == F.lit("true")
    elif label_type != "string":
        label = label.cast(label_type)
    return routed.withColumn(name, F.when(F.col("at_leaf"), label)).drop("node_path", "at_leaf", "node_label")


# -- saved trees keyed by node id ------------------------------------------

def route_saved(
    rows: DataFrame,
    nodes: DataFrame,
    values: Mapping[str, Column],
    keep: Sequence[str],
) -> DataFrame:
    """Route every row through every model: ``keep..., model_id, node_id, at_leaf, label``.

    ``nodes`` is a saved node table (``model_id, node_id, parent_id,
    branch_value, split_attribute, label``). Without a root there are no rows.
    """
    depth = nodes.agg(F.max("depth")).first()[0]
    nodes = bounded_broadcast(nodes)
    internal = nodes.where(F.col("split_attribute").isNotNull()).select(
        "model_id", "node_id", F.col("split_attribute").alias("_split")
    )
    edges = (
        nodes.where(F.col("parent_id").isNotNull())
        .groupBy("model_id", F.col("parent_id").alias("node_id"), F.col("branch_value").alias("_value"))
        .agg(F.min("node_id").alias("_child"))
    )
    final = nodes.select("model_id", "node_id", F.col("split_attribute").isNull().alias("at_leaf"), "label")
    base = rows.select(*keep, *[v.alias(f"_v_{i}") for i, v in enumerate(values.values())])
    lookup = {name: F.col(f"_v_{i}") for i, name in enumerate(values)}
    # All roots, two short values per model, reach the rows as one scalar.
    roots = nodes.where(F.col("parent_id").isNull()).agg(F.collect_list(F.struct("model_id", "node_id")).alias("roots"))
    state = base.withColumn("_roots", roots.scalar()).select(*base.columns, F.inline("_roots"))
    for _ in range(int(depth or 0)):
        state = state.join(internal, ["model_id", "node_id"], "left").withColumn("_value", _lookup(F.col("_split"), lookup))
        state = state.join(edges, ["model_id", "node_id", "_value"], "left")
        state = state.withColumn("node_id", F.coalesce(F.col("_child"), F.col("node_id"))).drop("_split", "_value", "_child")
    return state.join(final, ["model_id", "node_id"], "left").select(*keep, "model_id", "node_id", "at_leaf", "label")


def ancestors(nodes: DataFrame) -> DataFrame:
    """Every ``(model_id, node_id, ancestor_id, ancestor_depth)``, a node being its own ancestor.

    Built by following parent links over the small node table, one hop per
    step, until no link is left; the recorded depths only size the first
    steps, so a table with wrong depths is still walked to its roots, and a
    cycle of links stops after as many steps as there are nodes.
    """
    stats = nodes.agg(F.max("depth").alias("d"), F.count(F.lit(1)).alias("n")).first()
    depth, n_nodes = int(stats["d"] or 0), int(stats["n"])
    links = nodes.select("model_id", F.col("node_id").alias("ancestor_id"), F.col("parent_id").alias("_up"))
    frontier = nodes.select("model_id", "node_id", F.col("node_id").alias("ancestor_id"))
    out = frontier
    hops = 0
    while hops < n_nodes and (hops < depth or not frontier.isEmpty()):
        frontier = (
            frontier.join(links, ["model_id", "ancestor_id"])
            .where(F.col("_up").isNotNull())
            .select("model_id", "node_id", F.col("_up").alias("ancestor_id"))
        )
        out = out.unionByName(frontier)
        hops += 1
    info = nodes.select("model_id", F.col("node_id").alias("ancestor_id"), F.col("depth").alias("ancestor_depth"))
    return out.join(info, ["model_id", "ancestor_id"], "left")
