"""How much an attribute would seem to tell about a label that has nothing to do with it.

Dealing the labels to the rows at random leaves each value's number of rows as it is, so the
deals are drawn on the values' counts instead of the rows. The values of an attribute are
spread over the leaves of a binary tree. Each inner node splits its positive labels between
its two halves by a hypergeometric draw from a generator that is seeded by the node. Tasks
that work on different leaves therefore repeat the same draws on the way down, and agree on
how many positive labels each leaf gets without any exchange.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sylva.functions.entropy import xlog2x
from sylva.session import written

VALUES_PER_LEAF = 500
EXACT = 10**9  # beyond this many rows, a draw is taken from the normal distribution instead


def _exact_sum(column: Column) -> Column:
    """A sum that does not depend on the order of its rows."""
    return F.sum(column.cast("decimal(38,15)")).cast("double")


def _bits(counts: np.ndarray) -> np.ndarray:
    return counts * np.log2(np.maximum(counts, 1))


def split_positives(rng: np.random.Generator, left: int, right: int, positives: np.ndarray) -> np.ndarray:
    """Positive labels that ``left`` of ``left + right`` rows get, for each number of positives in all."""
    rows = left + right
    if rows < EXACT:
        return rng.hypergeometric(positives, rows - positives, left)
    share = positives / rows
    spread = np.sqrt(left * share * (1 - share) * (right / (rows - 1)))
    drawn = np.rint(rng.normal(left * share, spread)).astype(np.int64)
    return np.clip(drawn, np.maximum(0, positives - right), np.minimum(left, positives))


def _leaf_bits(position: int, leaf: int, path: list, sizes: list, positives: int, draws: int, seed: int) -> np.ndarray:
    """Per draw, the sum of ``n log2 n`` over both labels of all values in one leaf."""
    given = np.full(draws, positives, np.int64)
    for level, left, right in sorted(path):
        node = leaf >> (len(path) - level)
        on_left = split_positives(np.random.default_rng([seed, position, level, node]), left, right, given)
        given = given - on_left if leaf >> (len(path) - level - 1) & 1 else on_left
    rng, rest, total = np.random.default_rng([seed, position, len(path), leaf, 1]), sum(sizes), np.zeros(draws)
    for size in sorted(sizes):
        rest -= size
        own = split_positives(rng, size, rest, given)
        given = given - own
        total += _bits(own) + _bits(size - own)
    return total


def gain_by_chance(values: DataFrame, draws: int = 2000, seed: int = 0) -> DataFrame:
    """Gain of each attribute, its mean over random deals of the labels, and how often a deal gains as much.

    ``values`` has one row per attribute and value: ``attribute, position, value, n_rows,
    n_true``. Gains that are equal to nine decimals count as equal. An attribute with one value
    gains nothing, by chance either. Equal input and seed give equal results.
    """
    values = written(values, "values")
    impurity = xlog2x("n_rows") - xlog2x("n_true") - xlog2x(F.col("n_rows") - F.col("n_true"))
    sums = values.groupBy("attribute", "position").agg(
        F.count("*").alias("n_values"), F.sum("n_rows").alias("n"), F.sum("n_true").alias("yes"),
        _exact_sum(impurity).alias("inside"), _exact_sum(xlog2x("n_rows")).alias("value_bits"),
    )
    whole = (xlog2x("n") - xlog2x("yes") - xlog2x(F.col("n") - F.col("yes"))).alias("whole")
    depth = F.ceil(F.log2(F.greatest(F.col("n_values") / VALUES_PER_LEAF, F.lit(1.0)))).cast("int").alias("depth")
    sums = written(sums.select("*", whole, depth), "sums")  # one row per attribute

    place = F.shiftrightunsigned(F.xxhash64("value"), 1).bitwiseAND(F.expr("shiftleft(1L, depth) - 1"))
    placed = values.join(F.broadcast(sums.select("position", "depth", "yes")), "position").withColumn("leaf", place)
    leaves = placed.groupBy("position", "depth", "yes", "leaf").agg(F.sum("n_rows").alias("n"), F.collect_list("n_rows").alias("sizes"))
    leaves = written(leaves, "leaves")
    steps = leaves.where("depth > 0").select("position", "depth", "leaf", "n", F.explode(F.expr("sequence(0, depth - 1)")).alias("level"))
    steps = steps.withColumn("node", F.expr("shiftright(leaf, depth - level)"))
    right = F.expr("shiftright(leaf, depth - level - 1) & 1") == 1
    nodes = steps.groupBy("position", "level", "node").agg(
        F.sum(F.when(~right, F.col("n")).otherwise(0)).alias("left"), F.sum(F.when(right, F.col("n")).otherwise(0)).alias("right")
    )
    paths = steps.join(nodes, ["position", "level", "node"]).groupBy("position", "leaf")
    paths = paths.agg(F.collect_list(F.struct("level", "left", "right")).alias("path"))
    work = leaves.join(paths, ["position", "leaf"], "left").withColumn("path", F.coalesce("path", F.array()))

    def drawn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                path = [(step["level"], step["left"], step["right"]) for step in row.path]
                bits = _leaf_bits(row.position, row.leaf, path, list(row.sizes), row.yes, draws, seed)
                yield pd.DataFrame({"position": row.position, "draw": range(draws), "leaf": row.leaf, "bits": bits})

    work = work.select("position", "leaf", "path", "sizes", "yes").repartition("position", "leaf")
    deals = work.mapInPandas(drawn, "position int, draw int, leaf bigint, bits double").groupBy("position", "draw").agg(_exact_sum(F.col("bits")).alias("bits"))
    gain = F.greatest((F.col("whole") - F.col("inside")) / F.col("n"), F.lit(0.0))
    by_chance = F.greatest((F.col("whole") - F.col("value_bits") + F.col("bits")) / F.col("n"), F.lit(0.0))
    deals = deals.join(F.broadcast(sums), "position").select("attribute", "position", "n_values", gain.alias("gain"), by_chance.alias("chance"))
    as_good = F.col("chance") > F.col("gain") - 1e-9
    several = F.col("n_values") > 1
    return deals.groupBy("attribute", "position", "gain").agg(
        (_exact_sum(F.when(several, F.col("chance")).otherwise(0.0)) / draws).alias("chance_gain"),
        F.avg(F.when(~several | as_good, 1.0).otherwise(0.0)).alias("p_value"),
    )
