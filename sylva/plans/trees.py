"""Inspecting, validating and measuring saved tree models.

A saved node table holds many models (``model_id``); nodes link to their
parent by ``parent_id``. Everything here is a DataFrame job over that small
table, or over the rows routed through it by ``sylva.plans.routing``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylva.functions.entropy import entropy_from_sums, xlog2x
from sylva.operators.stats import WEIGHT
from sylva.plans.routing import ancestors


def model_dataset(model_id: str = "model_id"):
    """The dataset a model belongs to: its id up to the first '_'."""
    return F.substring_index(F.col(model_id), "_", 1)


def tree_summary(nodes: DataFrame) -> DataFrame:
    """Per model: node and leaf counts, empty leaves, depth and root split."""
    leaf = F.col("split_attribute").isNull()
    return nodes.groupBy("model_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_nodes"),
        F.count_if(leaf).cast("bigint").alias("n_leaves"),
        F.count_if(leaf & (F.col("n_rows") == 0)).cast("bigint").alias("n_empty_leaves"),
        F.max("depth").cast("int").alias("max_depth"),
        F.max(F.when(F.col("parent_id").isNull(), F.col("split_attribute"))).alias("root_attribute"),
    )


def tree_rules(nodes: DataFrame) -> DataFrame:
    """One readable rule per leaf: ``attr = value AND ...`` from the root down."""
    anc = ancestors(nodes)
    parent = nodes.select(
        "model_id", F.col("node_id").alias("parent_id"), F.col("split_attribute").alias("parent_split")
    )
    steps = (
        anc.join(nodes.select("model_id", F.col("node_id").alias("ancestor_id"), "parent_id", "branch_value"), ["model_id", "ancestor_id"])
        .where(F.col("parent_id").isNotNull())
        .join(parent, ["model_id", "parent_id"], "left")
        .select(
            "model_id",
            "node_id",
            # A step under a parent without a split attribute has no condition.
            F.struct("ancestor_depth", F.concat("parent_split", F.lit(" = "), "branch_value").alias("term")).alias("step"),
        )
    )
    rules = steps.groupBy("model_id", "node_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("step")), lambda s: s["term"]), " AND ").alias("rule")
    )
    leaves = nodes.where(F.col("split_attribute").isNull()).select("model_id", "node_id", "label", "n_rows")
    return leaves.join(rules, ["model_id", "node_id"], "left").select(
        "model_id", "node_id", F.coalesce("rule", F.lit("")).alias("rule"), "label", "n_rows"
    )


def validate_tree_model(nodes: DataFrame, domains: DataFrame) -> DataFrame:
    """Per model: ``n_roots``, ``n_faulty`` nodes and ``is_valid``.

    A node is faulty when its parent is not a node of the same model, its
    depth is not 0 at a root or parent depth + 1 below, it has both or
    neither of split attribute and label, its children's branch values are
    not exactly the declared values of its split attribute (each once), or
    its split attribute already occurs among its ancestors. ``domains``
    holds ``dataset, attribute, value``.
    """
    n = nodes.select("model_id", "node_id", "parent_id", "depth", "branch_value", "split_attribute", "label")
    parents = n.select("model_id", F.col("node_id").alias("parent_id"), F.col("depth").alias("parent_depth"))
    with_parent = n.join(parents, ["model_id", "parent_id"], "left")
    bad_parent = F.col("parent_id").isNotNull() & F.col("parent_depth").isNull()
    bad_depth = F.when(F.col("parent_id").isNull(), F.col("depth") != 0).otherwise(
        F.col("parent_depth").isNull() | (F.col("depth") != F.col("parent_depth") + 1)
    )
    bad_kind = F.col("split_attribute").isNull() == F.col("label").isNull()

    declared = domains.select(
        F.col("dataset"), F.col("attribute").alias("split_attribute"), F.col("value").alias("branch_value")
    ).distinct()
    declared_size = declared.groupBy("dataset", "split_attribute").agg(F.count(F.lit(1)).alias("n_declared"))
    children = n.where(F.col("parent_id").isNotNull()).select(
        "model_id", F.col("parent_id").alias("node_id"), F.col("node_id").alias("child_id"), F.col("branch_value").alias("child_value")
    )
    internal = n.where(F.col("split_attribute").isNotNull()).select(
        "model_id", "node_id", "split_attribute", model_dataset().alias("dataset")
    )
    child_check = (
        internal.join(children, ["model_id", "node_id"], "left")
        .join(
            declared.withColumnRenamed("branch_value", "child_value").withColumn("_declared", F.lit(True)),
            ["dataset", "split_attribute", "child_value"],
            "left",
        )
        .groupBy("model_id", "node_id", "dataset", "split_attribute")
        .agg(
            F.count("child_id").alias("n_children"),
            F.count_distinct("child_value").alias("n_distinct"),
            F.count_if(F.col("_declared")).alias("n_matching"),
        )
        .join(declared_size, ["dataset", "split_attribute"], "left")
        .select(
            "model_id",
            "node_id",
            (
                (F.col("n_children") != F.coalesce(F.col("n_declared"), F.lit(0)))
                | (F.col("n_distinct") != F.col("n_children"))
                | (F.col("n_matching") != F.col("n_children"))
            ).alias("bad_children"),
        )
    )
    anc = ancestors(nodes).where(F.col("ancestor_id") != F.col("node_id"))
    repeats = (
        anc.join(
            n.select("model_id", F.col("node_id").alias("ancestor_id"), F.col("split_attribute").alias("ancestor_split")),
            ["model_id", "ancestor_id"],
        )
        .join(n.select("model_id", "node_id", "split_attribute"), ["model_id", "node_id"])
        .where(F.col("ancestor_split") == F.col("split_attribute"))
        .select("model_id", "node_id")
        .distinct()
        .withColumn("bad_repeat", F.lit(True))
    )
    checked = (
        with_parent.join(child_check, ["model_id", "node_id"], "left")
        .join(repeats, ["model_id", "node_id"], "left")
        .select(
            "model_id",
            F.col("parent_id").isNull().alias("is_root"),
            (bad_parent | bad_depth | bad_kind | F.coalesce("bad_children", F.lit(False)) | F.coalesce("bad_repeat", F.lit(False))).alias("faulty"),
        )
    )
    return checked.groupBy("model_id").agg(
        F.count_if("is_root").cast("bigint").alias("n_roots"),
        F.count_if("faulty").cast("bigint").alias("n_faulty"),
    ).withColumn("is_valid", (F.col("n_roots") == 1) & (F.col("n_faulty") == 0))


def leaf_coverage(routed: DataFrame) -> DataFrame:
    """Per model: all routed rows, those ending at a leaf and those stuck at an internal node.

    ``routed`` says in ``n_rows`` how many rows each of its rows stands for.
    """
    at_leaf = F.sum(F.when(F.col("at_leaf"), F.col(WEIGHT)).otherwise(0))
    return routed.groupBy("model_id").agg(
        F.sum(WEIGHT).alias(WEIGHT), at_leaf.alias("n_at_leaf"), (F.sum(WEIGHT) - at_leaf).alias("n_stuck")
    )


def node_statistics(routed: DataFrame, nodes: DataFrame, target: str = "target") -> DataFrame:
    """Per node: rows reaching it, those with a true target, and the target's entropy.

    ``routed`` says in ``n_rows`` how many rows each of its rows stands for.
    They are first counted per stopping node (a small table), then those
    counts are added to every ancestor of the stopping node, so only the
    small counts table is expanded, never the rows.
    """
    stopped = routed.groupBy("model_id", "node_id").agg(
        F.sum(WEIGHT).alias("n"), F.sum(F.when(F.col(target), F.col(WEIGHT)).otherwise(0)).alias("t")
    )
    anc = ancestors(nodes).select("model_id", "node_id", "ancestor_id")
    reached = (
        stopped.join(anc, ["model_id", "node_id"])
        .groupBy("model_id", F.col("ancestor_id").alias("node_id"))
        .agg(F.sum("n").alias("n"), F.sum("t").alias("t"))
    )
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    t = F.coalesce(F.col("t"), F.lit(0)).cast("bigint")
    ent = entropy_from_sums(n, xlog2x(t) + xlog2x(n - t))
    return nodes.select("model_id", "node_id").join(reached, ["model_id", "node_id"], "left").select(
        "model_id", "node_id", n.alias("n_rows"), t.alias("n_true"), ent.alias("entropy")
    )
