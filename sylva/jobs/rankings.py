"""What matters most: attributes without overlap, words, dominating values, and reviews of each product."""

from __future__ import annotations

from itertools import combinations as pairs_of

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sylva.functions.encoders import label_helpful_ratio, lenient_int
from sylva.functions.entropy import xlog2x
from sylva.jobs.reviews import split_features
from sylva.jobs.trees import review_tree
from sylva.operators import current as C
from sylva.operators import features as Fe
from sylva.operators.frequent import frequent_values
from sylva.operators.joins import bounded_broadcast
from sylva.operators.stats import WEIGHT, unpivot_attributes
from sylva.plans.chance import gain_by_chance
from sylva.plans.routing import route_by_path, text_values
from sylva.session import written
from sylva.sources.tables import REVIEW_FILE_COLUMNS, read_reviews

ATTRS, TARGET = Fe.REVIEW_ATTRIBUTES, Fe.REVIEW_TARGET
NEGLIGIBLE = 1e-9


def _shared_sums(rows: DataFrame, columns: list[str]) -> dict[tuple[str, str], float]:
    """``sum of n log2 n`` over the joint values of every pair of columns, and of each column alone."""
    pairs = [*pairs_of(columns, 2), *((c, c) for c in columns)]
    entries = [F.struct(F.lit(k).alias("pair"), F.col(a).alias("one"), F.col(b).alias("other")) for k, (a, b) in enumerate(pairs)]
    joint = rows.select("n", F.inline(F.array(*entries))).groupBy("pair", "one", "other").agg(F.sum("n").alias("n"))
    sums = {r["pair"]: r["s"] for r in joint.groupBy("pair").agg(F.sum(xlog2x("n")).alias("s")).collect()}
    return {end: sums.get(k, 0.0) for k, (a, b) in enumerate(pairs) for end in ((a, b), (b, a))}


def rank_attributes_without_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order attributes by what each tells about the label beyond those ranked before it.

    ``gain`` is an attribute's information gain and ``overlap`` its mean mutual information with
    the attributes before it; the greatest difference comes next. All pairs of attributes are
    counted in one pass over the training reviews, and only one number per pair is collected.
    """
    candidates = [*ATTRS, "product_category", "marketplace"]
    rows = split_features(spark, data_dir, ["product_category", "marketplace"], only="train")
    rows = rows.groupBy(*(F.col(c).cast("string").alias(c) for c in [*candidates, TARGET])).agg(F.count("*").alias("n"))
    rows = written(rows, "combinations")
    sums, n = _shared_sums(rows, [*candidates, TARGET]), rows.agg(F.sum("n"), F.sum("n") * F.log2(F.sum("n"))).first()

    def shared(one: str, other: str) -> float:
        return max(0.0, (n[1] + sums[one, other] - sums[one, one] - sums[other, other]) / n[0]) if n[0] else 0.0

    ranked: list[tuple[str, int, float, float]] = []
    while len(ranked) < len(candidates):
        open_ = [c for c in candidates if c not in {r[0] for r in ranked}]
        overlap = {c: sum(shared(c, r[0]) for r in ranked) / max(len(ranked), 1) for c in open_}
        best = max(open_, key=lambda c: (round(shared(c, TARGET) - overlap[c], 9), -candidates.index(c)))
        values = [0.0 if x < NEGLIGIBLE else x for x in (shared(best, TARGET), overlap[best])]
        ranked.append((best, len(ranked) + 1, *values))
    return spark.createDataFrame(ranked, "attribute string, rank int, gain double, overlap double")


def information_gain_by_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Information gain of each attribute beside what it would be if labels were dealt at random.

    Identifiers with many values seem to tell much about any label; ``p_value`` is the
    probability that a random deal of the labels to the current reviews gains at least as much.
    """
    identifiers = ["product_category", "product_id", "customer_id"]
    rows = split_features(spark, data_dir, identifiers)
    values = unpivot_attributes(rows, [*ATTRS, *identifiers], [TARGET]).groupBy("attribute", "position", "value")
    values = values.agg(F.count("*").alias("n_rows"), F.count_if(TARGET).alias("n_true"))
    return gain_by_chance(values).select("attribute", "gain", "chance_gain", "p_value")


def top_reviews_per_product(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """The reviews of each product that the main tree expects to be most helpful.

    Reviews go down the tree of the train split; their leaf's share of helpful training reviews
    orders them, then their helpful votes, then their id. Each task keeps ``top`` rows per
    product before rows move, so a popular product is no burden.
    """
    features = [c.alias(n) for n, c in Fe.review_feature_columns().items() if n != "helpful_votes"]
    flag = Fe.review_feature_columns()["helpful_votes"].alias("helpful_votes")
    votes = F.coalesce(lenient_int("helpful_votes"), F.lit(0)).alias("votes")
    rows = read_reviews(spark, data_dir).select("review_id", "exported_at", "product_id", votes, flag, *features)
    rows = written(C.latest_per_key(rows).withColumn("train", C.keyed_split() == "train"), "reviews")

    seen = written(rows.groupBy(*ATTRS, TARGET).agg(F.count_if("train").alias(WEIGHT)), "combinations")
    tree = review_tree(spark, data_dir, "review_tree", ATTRS, rows=seen.where(f"{WEIGHT} > 0"), weight=WEIGHT)
    placed = written(route_by_path(seen, tree, text_values(ATTRS), len(ATTRS)), "placed")
    leaves = placed.groupBy("node_path").agg(F.try_divide(F.sum(F.when(F.col(TARGET), F.col(WEIGHT)).otherwise(0)), F.sum(WEIGHT)).alias("share"))
    share = F.when(F.col("at_leaf"), F.coalesce("share", F.lit(0.0))).alias("helpful_share")
    shares = placed.join(leaves, "node_path").select(*ATTRS, share).distinct()

    order = Window.partitionBy("product_id").orderBy(F.desc_nulls_last("helpful_share"), F.desc("votes"), "review_id")
    scored = rows.join(bounded_broadcast(shares), ATTRS, "left").withColumn("rank", F.row_number().over(order))
    return scored.where(F.col("rank") <= top).select("product_id", "rank", "review_id", "helpful_share")


def frequent_column_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values that hold about one row in a hundred or more of a raw review column."""
    return frequent_values(read_reviews(spark, data_dir), REVIEW_FILE_COLUMNS)


def word_information_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word, how much its presence in a review tells about the label.

    Words are the distinct pieces of a body between single spaces. Each review counts a word once.
    """
    target = label_helpful_ratio("helpful_votes", "total_votes").alias(TARGET)
    words = F.array_remove(F.array_distinct(F.split("review_body", " ", -1)), "").alias("words")
    rows = written(C.latest_per_key(read_reviews(spark, data_dir).select("review_id", "exported_at", target, words)).select(TARGET, "words"), "words")
    total = rows.agg(F.count("*").alias("n"), F.count_if(TARGET).alias("yes")).first()
    counts = rows.select(TARGET, F.explode("words").alias("word")).groupBy("word")
    counts = counts.agg(F.count("*").alias("n_reviews"), F.count_if(TARGET).alias("n_helpful"))

    def impurity(n: Column, yes: Column) -> Column:
        return xlog2x(n) - xlog2x(yes) - xlog2x(n - yes)

    n, yes = F.lit(total["n"]), F.lit(total["yes"])
    inside = impurity(F.col("n_reviews"), F.col("n_helpful"))
    outside = impurity(n - F.col("n_reviews"), yes - F.col("n_helpful"))
    gain = (impurity(n, yes) - inside - outside) / n
    return counts.withColumn("gain", F.when(gain < NEGLIGIBLE, 0.0).otherwise(gain))
