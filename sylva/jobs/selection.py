"""Choosing, checking and pruning review trees, and predicting reviews without votes.

Reviews are compressed to weighted combinations of features before any tree sees them, so
growing several trees costs one pass over the reviews.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.functions.encoders import lenient_number, word_count
from sylva.jobs.reviews import current_features
from sylva.jobs.trees import combinations, held_out_accuracy, review_training_rows, review_tree
from sylva.operators import current as C
from sylva.operators import features as Fe
from sylva.operators import quality as Qu
from sylva.operators.joins import bounded_broadcast
from sylva.operators.stats import WEIGHT
from sylva.plans.pruning import prune_tree
from sylva.plans.routing import predict_by_path, route_by_path, text_values
from sylva.session import job_dir, written
from sylva.sources.tables import read_domains, read_reviews

ATTRS, TARGET = Fe.REVIEW_ATTRIBUTES, Fe.REVIEW_TARGET
FOLDS = 10
# Training reviews whose key digest is below this text (four fifths of all digests) grow the
# tree before pruning; the others prune it.
GROWING_BELOW = "cccccccc"


def compare_attribute_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test accuracy of the main tree, without star rating, with category, and with length quartiles.

    The quartiles of the body's word count come from the training reviews alone.
    """
    words = F.when(F.col("review_body").isNotNull(), word_count("review_body")).alias("words")
    features = [c.alias(n) for n, c in Fe.review_feature_columns().items()]
    rows = read_reviews(spark, data_dir).select("review_id", "exported_at", "product_category", words, *features)
    rows = C.latest_per_key(rows).withColumn("split", C.keyed_split())
    rows = written(combinations(rows, "split", "product_category", "words", *ATTRS), "attribute_sets")
    lengths = rows.where("split = 'train' AND words IS NOT NULL").select(F.col("words").alias("w"), WEIGHT)
    quartile = Qu.length_bucket(F.col("words"), written(Qu.weighted_quartiles(lengths), "quartiles"))

    domains = read_domains(spark, data_dir, "reviews").select("attribute", "value")
    buckets = spark.createDataFrame([("review_body", f"Q{i}") for i in range(1, 5)], "attribute string, value string")
    sets = {
        "base": (rows, ATTRS, {}),
        "no_rating": (rows, Fe.REVIEW_ATTRIBUTES_NO_RATING, {}),
        "with_category": (rows, [*ATTRS, "product_category"], {"infer": ("product_category",)}),
        "quartile_length": (
            rows.withColumn("review_body", quartile), ATTRS, {"domains": domains.where("attribute <> 'review_body'").union(buckets)}
        ),
    }
    found = None
    for name, (table, attributes, settings) in sets.items():
        train, test = table.where("split = 'train'"), table.where("split = 'test'")
        tree = review_tree(spark, data_dir, f"tree_{name}", attributes, rows=train, weight=WEIGHT, **settings)
        one = held_out_accuracy(tree, test, attributes).select(F.lit(name).alias("attribute_set"), "*")
        found = one if found is None else found.union(one)
    return found


def cross_validate_review_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the main tree on each tenth of the current reviews, trained on the other nine.

    The ten trees grow together, as groups of one training run.
    """
    fold = (F.conv(C.key_digest(), 16, 10).cast("long") % FOLDS).cast("int")
    rows = written(combinations(current_features(spark, data_dir).withColumn("fold", fold), "fold", *ATTRS), "folds")
    others = F.explode(F.expr(f"filter(sequence(0, {FOLDS - 1}), f -> f <> own)"))
    train = rows.withColumnRenamed("fold", "own").withColumn("fold", others)
    trees = review_tree(spark, data_dir, "fold_trees", ATTRS, rows=train, weight=WEIGHT, group_cols=("fold",))
    scored = predict_by_path(rows, trees, ATTRS, group_cols=["fold"])

    def count(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(WEIGHT)).otherwise(0))

    tested = scored.groupBy("fold").agg(
        F.sum(WEIGHT).alias("n_test"), count(F.col("prediction") == F.col(TARGET)).alias("right"), count(~F.col(TARGET)).alias("unhelpful")
    )
    total = rows.agg(F.coalesce(F.sum(WEIGHT), F.lit(0))).first()[0]
    n_test = F.coalesce("n_test", F.lit(0))
    # A tree without training rows is one leaf that answers 'not helpful'.
    n_correct = F.coalesce(F.when(n_test == total, F.col("unhelpful")).otherwise(F.col("right")), F.lit(0))
    folds = spark.range(FOLDS).select(F.col("id").cast("int").alias("fold")).join(tested, "fold", "left")
    folds = folds.select("fold", (F.lit(total) - n_test).alias("n_train"), n_test.alias("n_test"), n_correct.alias("n_correct"))
    return folds.withColumn("accuracy", F.try_divide("n_correct", "n_test"))


def predict_unvoted_reviews(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Whether reviews without votes are helpful, by a tree trained on all reviews with votes.

    ``helpful_share`` is the share of helpful reviews among the leaf's training rows. The
    predictions are written to ``output``.
    """
    attributes = [a for a in ATTRS if a != "helpful_votes"]
    votes, total = lenient_number("helpful_votes"), lenient_number("total_votes")
    voted = F.coalesce(votes.isNotNull() & (total != 0), F.lit(False)).alias("voted")
    features = [c.alias(n) for n, c in Fe.review_feature_columns().items() if n != "helpful_votes"]
    rows = read_reviews(spark, data_dir).select("review_id", "exported_at", voted, *features)
    rows = written(C.latest_per_key(rows).drop("exported_at"), "votes")

    train = written(combinations(rows.where("voted"), *attributes), "voted")
    tree = review_tree(spark, data_dir, "voted_tree", attributes, rows=train, weight=WEIGHT)
    helpful = F.sum(F.when(F.col(TARGET), F.col(WEIGHT)).otherwise(0))
    shares = route_by_path(train, tree, text_values(attributes), len(attributes))
    shares = shares.groupBy("node_path").agg((helpful / F.sum(WEIGHT)).alias("share"))

    # Reviews with equal features get equal answers, so each combination is routed once.
    asked = rows.where("NOT voted")
    answers = route_by_path(asked.select(*attributes).distinct(), tree, text_values(attributes), len(attributes))
    answers = answers.join(shares, "node_path", "left").select(
        *attributes,
        F.when(F.col("at_leaf"), F.col("node_label") == "true").alias("prediction"),
        F.when(F.col("at_leaf"), F.col("share")).alias("helpful_share"),
    )
    scored = asked.join(bounded_broadcast(answers), attributes, "left").select("review_id", "prediction", "helpful_share")
    path = output or job_dir(spark, "unvoted_predictions")
    scored.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def prune_review_tree(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The main tree, grown on four fifths of its training reviews and pruned on the others.

    The pruned node table is written to ``output/nodes``.
    """
    growing = (C.key_digest() < GROWING_BELOW).alias("growing")
    rows = review_training_rows(spark, data_dir, only="train").select("*", growing)
    rows = written(combinations(rows, "growing", *ATTRS), "growing_and_pruning")
    grow, prune = rows.where("growing"), rows.where("NOT growing")
    tree = review_tree(spark, data_dir, "unpruned_tree", ATTRS, rows=grow, weight=WEIGHT)
    path = f"{output or job_dir(spark, 'pruned_tree')}/nodes"
    prune_tree(tree, grow, prune, ATTRS, TARGET).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
