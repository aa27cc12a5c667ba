"""Trees in which rows with missing values count everywhere they might belong.

At a split, a row without a value for the attribute goes down every edge, in parts: each
edge gets the share that it has among the rows with a value. Gains are measured on the rows
with a value and scaled by their part of the node. Rows to predict go down in the same way,
so each of them reaches leaves with parts that add up to 1.

Rows with equal attributes always move alike. The table that moves from level to level holds
distinct combinations of attributes, with the part of each one at a node.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sylva.functions.entropy import xlog2x
from sylva.operators.joins import bounded_broadcast
from sylva.plans.id3 import child_path
from sylva.session import written

DIGITS = 9  # weights are compared and reported to so many decimals


def fit_with_missing_values(
    combinations: DataFrame, attributes: Sequence[str], domains: DataFrame, min_rows: float = 2
) -> tuple[DataFrame, DataFrame]:
    """Grow a tree and score all ``combinations`` with it.

    ``combinations`` has distinct values of ``attributes`` with ``n`` training rows, ``yes`` of
    them with a true target; n is 0 where only rows to predict have them. NULL and values that
    are not in ``domains`` (``attribute``, ``value``) are missing.

    Returns the combinations as texts with ``helpful_share``, the weighted mean of the share of
    true targets over the leaves reached (0 in a leaf without training rows), and the node
    table: ``path``, ``depth``, ``split_attribute`` (NULL for a leaf), ``weight`` and ``yes``.
    A node is a leaf with a weight below ``min_rows``, one target only, or no attribute left
    of which a row has a value.
    """
    names = [f"value_{i}" for i in range(len(attributes))]
    rows = combinations.select(*(F.col(a).cast("string").alias(n) for a, n in zip(attributes, names, strict=True)), "n", "yes")
    rows = rows.withColumn("combination", F.monotonically_increasing_id())
    rows = keyed = written(rows, "combinations")
    for a, n in zip(attributes, names, strict=True):
        declared = domains.where(F.col("attribute") == a).select(F.col("value").alias(n)).distinct().withColumn("declared", F.lit(True))
        rows = rows.join(F.broadcast(declared), n, "left").withColumn(n, F.when(F.col("declared"), F.col(n))).drop("declared")
    rows = rows.select("combination", "n", "yes", *names, F.lit("").alias("path"), F.lit(1.0).alias("part"), F.array().cast("array<int>").alias("used"))
    rows, depth, levels, scores = written(rows, "declared"), 0, [], []
    while not levels or not rows.isEmpty():
        nodes, edges = _decided(rows, names, attributes, domains, min_rows)
        nodes = written(nodes.withColumn("depth", F.lit(depth)), "nodes")
        levels.append(nodes)
        placed = rows.join(bounded_broadcast(nodes.select("path", "position", "weight", F.col("yes").alias("true_weight"))), "path")
        share = F.coalesce(F.try_divide("true_weight", "weight"), F.lit(0.0))
        scores.append(placed.where("position IS NULL").select("combination", (F.col("part") * share).alias("share")))
        value = reduce(lambda other, i: F.when(F.col("position") == i, F.col(names[i])).otherwise(other), range(len(names)), F.lit(None).cast("string"))
        moving = placed.where("position IS NOT NULL").withColumn("own", value).select(*rows.columns, "own", "position")
        edges = bounded_broadcast(written(edges, "edges"))
        moved = moving.join(edges, "path").where("own IS NULL OR own = value")
        moved = moved.withColumn("part", F.col("part") * F.when(F.col("own").isNull(), F.col("edge_share")).otherwise(F.lit(1.0)))
        moved = moved.withColumn("used", F.array_append("used", F.col("position"))).withColumn("path", F.col("child"))
        rows, depth = written(moved.where("part > 0").select(rows.columns), "routed"), depth + 1
    shares = reduce(DataFrame.union, scores).groupBy("combination").agg(F.sum("share").alias("helpful_share"))
    scored = keyed.join(shares, "combination").select(*(F.col(n).alias(a) for a, n in zip(attributes, names, strict=True)), "helpful_share")
    split = F.get(F.array(*map(F.lit, attributes)), F.col("position")).alias("split_attribute")
    return scored, reduce(DataFrame.union, levels).select("path", "depth", split, *(F.round(c, DIGITS).alias(c) for c in ("weight", "yes")))


def _decided(rows: DataFrame, names: Sequence[str], attributes: Sequence[str], domains: DataFrame, min_rows: float) -> tuple[DataFrame, DataFrame]:
    """The nodes that ``rows`` are at, with the ``position`` of the best attribute, and the edges below them."""
    rows = rows.withColumn("weight", F.col("n") * F.col("part")).withColumn("yes", F.col("yes") * F.col("part"))
    entries = F.array(*(F.struct(F.lit(i).alias("position"), F.col(n).alias("value")) for i, n in enumerate(names)))
    cells = rows.select("path", "used", "weight", "yes", F.inline(entries)).where(~F.array_contains("used", F.col("position")))
    cells = cells.where("value IS NOT NULL AND weight > 0").groupBy("path", "position", "value").agg(F.sum("weight").alias("weight"), F.sum("yes").alias("yes"))

    def impurity(n: Column, yes: Column) -> Column:
        return xlog2x(n) - xlog2x(yes) - xlog2x(n - yes)

    weight, yes = F.col("weight"), F.col("yes")
    gains = cells.groupBy("path", "position").agg(
        F.sum("weight").alias("known"), (impurity(F.sum("weight"), F.sum("yes")) - F.sum(impurity(weight, yes))).alias("gain")
    )
    nodes = rows.groupBy("path").agg(F.sum("weight").alias("weight"), F.sum("yes").alias("yes"))
    # The gain among known rows times their share of the node: their number cancels out.
    gains = gains.join(nodes, "path").withColumn("gain", F.round(F.greatest(F.col("gain") / weight, F.lit(0.0)), DIGITS))
    best = gains.groupBy("path").agg(F.max_by(F.struct("position", "known"), F.struct("gain", -F.col("position"))).alias("best"))
    splits = (F.round(weight, DIGITS) >= min_rows) & (F.round(yes, DIGITS) > 0) & (F.round(weight - yes, DIGITS) > 0)
    nodes = nodes.join(best, "path", "left").withColumn("best", F.when(splits, F.col("best")))

    order = F.array_position(F.array(*map(F.lit, attributes)), F.col("attribute")).cast("int") - 1
    declared = domains.select("attribute", "value").distinct().where(order >= 0).withColumn("position", order)
    edges = nodes.where("best IS NOT NULL").select("path", "best.*").join(F.broadcast(declared), "position")
    edges = edges.join(cells.select("path", "position", "value", "weight"), ["path", "position", "value"], "left")
    edge_share = (F.coalesce("weight", F.lit(0.0)) / F.col("known")).alias("edge_share")
    edges = edges.select("path", "value", edge_share, child_path("path", "attribute", "value").alias("child"))
    return nodes.select("path", "weight", "yes", F.col("best.position").alias("position")), edges
