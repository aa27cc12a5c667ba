"""Reduced-error pruning of trained trees.

An internal node becomes a leaf when answering with its majority label makes no more
errors on held-out rows than its subtree, as pruned so far. Nodes are judged one level
at a time from the bottom up, over a node table; rows are only counted per node.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylva.operators.stats import WEIGHT
from sylva.plans.depth_cut import node_ancestors
from sylva.plans.id3 import NODE_COLUMNS
from sylva.plans.routing import route_by_path, text_values
from sylva.session import written


def prune_tree(nodes: DataFrame, growing: DataFrame, pruning: DataFrame, attributes: Sequence[str], target: str) -> DataFrame:
    """``nodes``, a path-keyed tree grown on ``growing``, without the branches that do not help on ``pruning``.

    Both row tables hold the attributes, the ``target`` and in ``n_rows`` how many rows each
    row stands for. A row whose value names no branch counts as an error of the subtree it
    stops in. Majority ties go to the smaller label text.
    """
    depth = len(attributes)
    ancestors = written(node_ancestors(nodes, depth), "ancestors")

    def stopped(rows: DataFrame) -> DataFrame:
        routed = route_by_path(rows, nodes, text_values(attributes), depth)
        seen = F.col(target).cast("string").alias("seen")
        return routed.groupBy(F.col("node_path").alias("path"), "at_leaf", seen).agg(F.sum(WEIGHT).alias("n"))

    def reached(stops: DataFrame) -> DataFrame:
        """Rows per node and label, counted at every node on their way."""
        passed = stops.join(ancestors, "path").groupBy(F.col("ancestor_path").alias("path"), "seen")
        return passed.agg(F.sum("n").alias("n"))

    majority = reached(stopped(growing)).groupBy("path").agg(F.min_by("seen", F.struct(-F.col("n"), "seen")).alias("majority"))
    tested = written(stopped(pruning), "pruning_rows")
    stuck = tested.where(~F.col("at_leaf")).groupBy("path").agg(F.sum("n").alias("stuck"))
    answers = nodes.join(majority, "path", "left").withColumn("answer", F.coalesce("label", "majority"))
    wrong = reached(tested).join(answers.select("path", "answer"), "path").where("seen <> answer")
    wrong = wrong.groupBy("path").agg(F.sum("n").alias("as_leaf"))
    facts = answers.join(wrong, "path", "left").join(stuck, "path", "left").fillna(0, ["as_leaf", "stuck"])
    facts = written(facts, "node_errors")

    judged = below = None
    for level in reversed(range(depth + 1)):
        here = facts.where(F.col("depth") == level)
        if below is None:
            here = here.withColumn("subtree", F.col("stuck"))
        else:
            errors = below.groupBy(F.col("parent_path").alias("path")).agg(F.sum("errors").alias("deeper"))
            here = here.join(errors, "path", "left").withColumn("subtree", F.col("stuck") + F.coalesce("deeper", F.lit(0))).drop("deeper")
        here = here.withColumn("cut", F.col("split_attribute").isNotNull() & (F.col("as_leaf") <= F.col("subtree")))
        leaf = F.col("cut") | F.col("split_attribute").isNull()
        below = written(here.withColumn("errors", F.when(leaf, F.col("as_leaf")).otherwise(F.col("subtree"))), "pruned_level")
        judged = below if judged is None else judged.unionByName(below)

    cut = judged.where("cut").select(F.col("path").alias("ancestor_path"))
    gone = ancestors.where("path <> ancestor_path").join(cut, "ancestor_path", "left_semi").select("path")
    kept = judged.join(gone, "path", "left_anti")
    split = F.when(~F.col("cut"), F.col("split_attribute")).alias("split_attribute")
    label = F.when(F.col("cut"), F.col("answer")).otherwise(F.col("label")).alias("label")
    return kept.select(*[{"split_attribute": split, "label": label}.get(c, F.col(c)) for c in NODE_COLUMNS])
