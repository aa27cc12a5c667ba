"""A forest of review trees that vote, judged on the reviews that each tree never saw."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.jobs.reviews import split_features
from sylva.jobs.trees import REVIEW_DEFAULT_LABEL
from sylva.operators import features as Fe
from sylva.operators.joins import bounded_broadcast
from sylva.operators.stats import WEIGHT
from sylva.plans.id3 import Id3Spec, fit_id3
from sylva.plans.routing import predict_by_path
from sylva.session import job_dir, written
from sylva.sources.tables import read_domains

ATTRS, TARGET = Fe.REVIEW_ATTRIBUTES, Fe.REVIEW_TARGET
# Probability that a row is drawn at most 0, 1, 2, ... times in as many draws as there are rows.
AT_MOST = list(accumulate(math.exp(-1) / math.factorial(k) for k in range(16)))


def times_drawn(review: Column, tree: Column, seed: int) -> Column:
    """How often a tree's random draw with replacement holds a review.

    Follows from the review's id, the tree's number and the seed alone, so that every task and
    every run finds the same number without storing it.
    """
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), tree.cast("int"), review), 11) / F.lit(float(1 << 53))
    return F.aggregate(F.array(*map(F.lit, AT_MOST)), F.lit(0), lambda n, least: n + (chance >= least).cast("int"))


def train_review_forest(
    spark: SparkSession, data_dir: str, output: str | None = None, trees: int = 100, choices: int = 2, seed: int = 0
) -> DataFrame:
    """Votes of ``trees`` random trees on every current review.

    Each tree trains on its own draw of the training reviews, and each node chooses between
    ``choices`` random attributes. All trees grow together as groups of one training run, over
    weighted combinations of features. A training review is judged only by the ``n_trees`` trees
    that did not draw it, a test review by all. The trees are written to ``output/nodes``, and
    the share of wrong answers on training reviews to ``output/out_of_bag``.
    """
    path = output or job_dir(spark, "review_forest")
    rows = written(split_features(spark, data_dir).select("review_id", "split", *ATTRS, TARGET), "forest_reviews")
    numbers = F.sequence(F.lit(0), F.lit(trees - 1))

    drawn = rows.where("split = 'train'").withColumn("tree", F.explode(numbers))
    drawn = drawn.withColumn("times", times_drawn(F.col("review_id"), F.col("tree"), seed)).where("times > 0")
    spec = Id3Spec(
        ATTRS, TARGET, read_domains(spark, data_dir, "reviews"), group_cols=("tree",), default_label=REVIEW_DEFAULT_LABEL,
        weight="times", choices=choices, seed=seed,
    )
    nodes = fit_id3(drawn, spec, path, source=data_dir)

    asked = rows.select(*ATTRS).distinct().withColumn("tree", F.explode(numbers))
    votes = predict_by_path(asked, nodes, ATTRS, group_cols=["tree"]).groupBy(*ATTRS)
    votes = votes.agg(F.collect_list(F.when(F.col("prediction"), F.col("tree"))).alias("helpful"))

    def judges(found: Column) -> Column:
        unseen = F.filter(found, lambda tree: times_drawn(F.col("review_id"), tree, seed) == 0)
        return F.size(F.when(F.col("split") == "train", unseen).otherwise(found))

    judged = rows.join(bounded_broadcast(votes), ATTRS, "left")
    judged = judged.select("review_id", "split", TARGET, judges(numbers).alias("n_trees"), judges(F.col("helpful")).alias("n_helpful"))
    judged = written(judged.withColumn("prediction", F.when(F.col("n_trees") > 0, 2 * F.col("n_helpful") > F.col("n_trees"))), "forest_votes")
    wrong = F.avg((F.col("prediction") != F.col(TARGET)).cast("int")).alias("error")
    judged.where("split = 'train'").agg(F.count("prediction").alias(WEIGHT), wrong).write.mode("overwrite").parquet(f"{path}/out_of_bag")
    return judged
