"""Row-wise feature transforms over review rows.

Each transform is a single ``select`` of built-in expressions, so Catalyst
prunes the scan to the raw columns it reads and the whole transform runs in
one code-generated stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sylva.functions import encoders as E

# Attribute order of the review tree: the order breaks gain ties.
REVIEW_ATTRIBUTES = ["star_rating", "helpful_votes", "vine", "verified_purchase", "review_body"]
REVIEW_ATTRIBUTES_NO_RATING = ["helpful_votes", "vine", "verified_purchase", "review_body"]
REVIEW_TARGET = "target"

# Raw modelling columns of a review row.
RAW_MODEL_COLUMNS = ["star_rating", "helpful_votes", "total_votes", "vine", "verified_purchase", "review_body"]


def review_feature_columns(include_rating: bool = True) -> dict[str, Column]:
    """The training encoding of the five review attributes and the label."""
    cols = {}
    if include_rating:
        cols["star_rating"] = E.clean_star_rating("star_rating")
    cols["helpful_votes"] = E.flag_helpful_votes("helpful_votes")
    cols["vine"] = E.flag_yes("vine")
    cols["verified_purchase"] = E.flag_yes("verified_purchase")
    cols["review_body"] = E.bucket_word_count("review_body")
    # The label reads the raw vote counts, before helpful_votes is encoded.
    cols[REVIEW_TARGET] = E.label_helpful_ratio("helpful_votes", "total_votes")
    return cols


def featurize_reviews(reviews: DataFrame, keep: list[str] | None = None, include_rating: bool = True) -> DataFrame:
    """Encode raw review rows into categorical features and the helpfulness label.

    ``keep`` lists raw columns carried through unchanged before the features
    (by default ``review_id`` and ``exported_at``).
    """
    keep = ["review_id", "exported_at"] if keep is None else keep
    features = review_feature_columns(include_rating)
    return reviews.select(*keep, *[c.alias(n) for n, c in features.items()])


def featurize_no_rating(reviews: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The four-feature encoding without star rating."""
    return featurize_reviews(reviews, keep, include_rating=False)


def extract_attributes(reviews: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The strict alternative encoding of the five attributes, without a label."""
    keep = ["review_id", "exported_at"] if keep is None else keep
    return reviews.select(
        *keep,
        E.encode_rating("star_rating").alias("star_rating"),
        E.encode_helpful("helpful_votes").alias("helpful_votes"),
        E.encode_yes_no("vine").alias("vine"),
        E.encode_yes_no("verified_purchase").alias("verified_purchase"),
        E.bucket_char_length("review_body").alias("review_body"),
    )


def select_columns(reviews: DataFrame) -> DataFrame:
    """Project review rows to their id and the six raw modelling columns."""
    return reviews.select("review_id", *RAW_MODEL_COLUMNS)


def filter_branch(df: DataFrame, attribute: str, value) -> DataFrame:
    """Rows whose ``attribute`` equals ``value``; NULL never matches."""
    return df.where(F.col(attribute) == F.lit(value))


def preview_rows(df: DataFrame, order: list[str], n: int = 1) -> DataFrame:
    """The first ``n`` rows in a fixed order (a top-n, not a full sort)."""
    return df.orderBy(*[F.col(c).asc() for c in order]).limit(n)
