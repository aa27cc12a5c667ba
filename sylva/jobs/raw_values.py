"""Review trees on the values as landed: learned cut points, and missing values kept as missing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.functions.encoders import clean_star_rating, flag_yes, label_helpful_ratio, lenient_int, word_count
from sylva.operators import current as C
from sylva.operators import features as Fe
from sylva.operators.joins import bounded_broadcast
from sylva.plans.missing_values import DIGITS, fit_with_missing_values
from sylva.plans.two_way import fit_two_way_tree
from sylva.session import job_dir, written
from sylva.sources.tables import read_domains, read_reviews

TWO_WAY_ATTRIBUTES = ["star_rating", "votes", "vine", "verified_purchase", "words", "product_category"]


def _target() -> Column:
    return label_helpful_ratio("helpful_votes", "total_votes").alias(Fe.REVIEW_TARGET)


def train_two_way_review_tree(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """A review tree on vote counts, body lengths and categories, each cut in two where the data says.

    Trained on the current version of the reviews of the train split. The node table is written
    to ``output/nodes``.
    """
    columns = {
        "star_rating": clean_star_rating("star_rating"),
        "votes": lenient_int("helpful_votes"),
        "vine": flag_yes("vine").cast("int"),
        "verified_purchase": flag_yes("verified_purchase").cast("int"),
        "words": F.when(F.col("review_body").isNotNull(), word_count("review_body")),
        "product_category": F.col("product_category"),
    }
    rows = read_reviews(spark, data_dir).where(C.keyed_split() == "train")
    rows = C.latest_per_key(rows.select("review_id", "exported_at", _target(), *(c.alias(n) for n, c in columns.items())))
    path = f"{output or job_dir(spark, 'two_way_tree')}/nodes"
    fit_two_way_tree(rows, TWO_WAY_ATTRIBUTES, Fe.REVIEW_TARGET).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def features_with_missing() -> dict[str, Column]:
    """The training encoding of the review attributes, with NULL for what is absent or cannot be read."""
    rating, votes = lenient_int("star_rating"), lenient_int("helpful_votes")

    def flag(name: str) -> Column:
        return F.when(F.col(name).isin("Y", "N"), F.col(name) == "Y")

    encoded = Fe.review_feature_columns()
    return {
        "star_rating": F.when(rating > 0, rating),
        "helpful_votes": F.when(votes.isNotNull(), encoded["helpful_votes"]),
        "vine": flag("vine"),
        "verified_purchase": flag("verified_purchase"),
        "review_body": F.when(F.col("review_body").isNotNull(), encoded["review_body"]),
    }


def predict_reviews_with_missing_values(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Helpfulness of every test review by a tree in which missing values count for every branch.

    ``helpful_share`` is the weighted share of helpful training reviews in the leaves that the
    review reaches. The predictions are written to ``output/predictions`` and the tree to ``output/nodes``.
    """
    rows = read_reviews(spark, data_dir).select("review_id", "exported_at", _target(), *(c.alias(n) for n, c in features_with_missing().items()))
    rows = written(C.latest_per_key(rows).withColumn("train", C.keyed_split() == "train"), "reviews")
    attributes, target = Fe.REVIEW_ATTRIBUTES, F.col(Fe.REVIEW_TARGET)
    texts = [F.col(a).cast("string").alias(a) for a in attributes]
    combinations = rows.groupBy(*texts).agg(F.count_if("train").alias("n"), F.count_if(F.col("train") & target).alias("yes"))
    domains = read_domains(spark, data_dir, "reviews").select("attribute", "value")
    shares, nodes = fit_with_missing_values(combinations, attributes, domains)

    folder = output or job_dir(spark, "missing_values")
    nodes.write.mode("overwrite").parquet(f"{folder}/nodes")
    tests = rows.where("NOT train").select("review_id", Fe.REVIEW_TARGET, *texts).alias("r")
    same = [F.col(f"r.{a}").eqNullSafe(F.col(f"s.{a}")) for a in attributes]
    scored = tests.join(bounded_broadcast(shares).alias("s"), same)
    prediction = (F.round("helpful_share", DIGITS) > 0.5).alias("prediction")
    scored.select("review_id", Fe.REVIEW_TARGET, "helpful_share", prediction).write.mode("overwrite").parquet(f"{folder}/predictions")
    return spark.read.parquet(f"{folder}/predictions")
