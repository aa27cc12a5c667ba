"""Trees that split an attribute's values in two, at cut points learned from the data.

Numbers are cut between two of their values. The values of a text attribute are first put in
order of their share of true targets; the best cut of that order is the best of all ways to
divide them in two. So for either kind, running sums over the ordered values give the gain
of every cut, and one window per node and attribute finds the best.

Rows are compressed to distinct combinations of attributes first. All nodes of a level are
decided together, and each level is written before the next one starts. Sums are taken
before values are ordered, so a task holds the distinct values of an attribute, never rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sylva.functions.entropy import xlog2x
from sylva.operators.joins import bounded_broadcast
from sylva.session import written

NODES = "path string, split_attribute string, cut bigint, left_categories array<string>, label string, n_rows bigint"


def _impurity(n: Column, yes: Column) -> Column:
    """Entropy of ``n`` rows with ``yes`` true targets, times ``n``."""
    return xlog2x(n) - xlog2x(yes) - xlog2x(n - yes)


def fit_two_way_tree(rows: DataFrame, attributes: Sequence[str], target: str, min_rows: int = 2) -> DataFrame:
    """Grow a tree for the boolean ``target``; one row per node, with the columns of ``NODES``.

    An attribute is a number or a text; NULL counts as 0 or as the empty text. A node with at
    least ``min_rows`` rows and both targets splits on the cut with the highest information gain
    rounded to 9 decimals, even 0; ties go to the earlier attribute, then the earlier value.
    The attribute is not used below. Other nodes, and those whose attributes all have one value,
    are leaves with their most frequent target (``false`` on a tie or without rows).

    ``path`` adds ``L`` or ``R`` per step. Left go numbers up to ``cut``, or ``left_categories``.
    """
    texts = [a for a, kind in rows.select(*attributes).dtypes if kind == "string"]
    values = [F.coalesce(F.col(a), F.lit("")) if a in texts else F.coalesce(F.col(a).cast("long"), F.lit(0)) for a in attributes]
    names = [f"value_{i}" for i in range(len(attributes))]
    rows = rows.where(F.col(target).isNotNull()).select(target, *(v.alias(n) for v, n in zip(values, names, strict=True)))
    rows = rows.groupBy(*names).agg(F.count("*").alias("n"), F.count_if(F.col(target)).alias("yes"))
    rows = written(rows.select("*", F.lit("").alias("path"), F.array().cast("array<int>").alias("used")), "combinations")

    entries = F.array(*(
        F.struct(
            F.lit(i).alias("position"),
            (F.lit(None) if a in texts else F.col(n)).cast("long").alias("number"),
            (F.col(n) if a in texts else F.lit(None)).cast("string").alias("category"),
        )
        for i, (a, n) in enumerate(zip(attributes, names, strict=True))
    ))
    levels: list[DataFrame] = []
    while not levels or not rows.isEmpty():
        nodes = written(_decided(rows, entries, attributes, min_rows), "level")
        levels.append(nodes)
        splits = bounded_broadcast(nodes.where("position IS NOT NULL").select("path", "position", "cut", "left_categories"))
        sides = [F.array_contains("left_categories", F.col(n)) if a in texts else F.col(n) <= F.col("cut") for a, n in zip(attributes, names, strict=True)]
        left = reduce(lambda other, i: F.when(F.col("position") == i, sides[i]).otherwise(other), range(len(sides)), F.lit(False))
        moved = rows.join(splits, "path").withColumn("path", F.concat("path", F.when(left, "L").otherwise("R")))
        moved = moved.withColumn("used", F.array_append("used", F.col("position")))
        rows = written(moved.groupBy(*names, "path", "used").agg(F.sum("n").alias("n"), F.sum("yes").alias("yes")), "routed")
    found = reduce(DataFrame.union, levels).drop("position")
    return rows.sparkSession.createDataFrame([("", None, None, None, "false", 0)], NODES) if found.isEmpty() else found


def _decided(rows: DataFrame, entries: Column, attributes: Sequence[str], min_rows: int) -> DataFrame:
    """All nodes that ``rows`` are at, each with its best split (and its ``position``) or its label."""
    cells = rows.select("path", "used", "n", "yes", F.inline(entries)).where(~F.array_contains("used", F.col("position")))
    cells = cells.groupBy("path", "position", "number", "category").agg(F.sum("n").alias("n"), F.sum("yes").alias("yes"))
    all_values = Window.partitionBy("path", "position")
    share = F.when(F.col("category").isNotNull(), F.col("yes") / F.col("n"))
    in_order = all_values.orderBy(share, "number", "category")
    upto = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cells = cells.select(
        "path", "position", "number", "category", F.row_number().over(in_order).alias("place"),
        *(F.sum(c).over(w).alias(f"{c}_{side}") for c in ("n", "yes") for side, w in (("left", upto), ("all", all_values))),
    )
    n, yes, n_left, yes_left = (F.col(c) for c in ("n_all", "yes_all", "n_left", "yes_left"))
    gain = (_impurity(n, yes) - _impurity(n_left, yes_left) - _impurity(n - n_left, yes - yes_left)) / n
    order = F.struct(F.round(F.greatest(gain, F.lit(0.0)), 9), -F.col("position"), -F.col("place"))
    best = cells.where("n_left < n_all").groupBy("path").agg(F.max_by(F.struct("position", "number", "place"), order).alias("best"))

    nodes = rows.groupBy("path").agg(F.sum("n").alias("n_rows"), F.sum("yes").alias("yes")).join(best, "path", "left")
    splits = F.col("best").isNotNull() & (F.col("n_rows") >= min_rows) & (F.col("yes") > 0) & (F.col("yes") < F.col("n_rows"))
    nodes = nodes.withColumn("best", F.when(splits, F.col("best")))
    chosen = nodes.where("best IS NOT NULL").select("path", F.col("best.position").alias("position"), F.col("best.place").alias("last"))
    lefts = cells.where("category IS NOT NULL").join(chosen, ["path", "position"]).where("place <= last")
    lefts = lefts.groupBy("path").agg(F.array_sort(F.collect_list("category")).alias("left_categories"))
    return nodes.join(lefts, "path", "left").select(
        "path",
        F.get(F.array(*map(F.lit, attributes)), F.col("best.position")).alias("split_attribute"),
        F.col("best.number").alias("cut"),
        "left_categories",
        F.when(F.col("best").isNull(), (2 * F.col("yes") > F.col("n_rows")).cast("string")).alias("label"),
        "n_rows",
        F.col("best.position").alias("position"),
    )
