"""Jobs over the landed review table: encoding, statistics and data quality.

Every job reads ``product_reviews.parquet`` under ``data_dir`` with a fixed
schema and returns a DataFrame; statistics are computed from one compressed
count table, so the input is scanned once per job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.functions import sql_fragments as Q
from sylva.functions import encoders as E
from sylva.operators import current as C
from sylva.operators import features as Fe
from sylva.operators import quality as Qu
from sylva.operators import stats as S
from sylva.sources.tables import REVIEW_FILE_COLUMNS, read_domains, read_reviews

ATTRS = Fe.REVIEW_ATTRIBUTES
TARGET = Fe.REVIEW_TARGET
ROW_KEY = ["review_id", "exported_at"]


def features(spark: SparkSession, data_dir: str, keep: list[str] | None = None) -> DataFrame:
    return Fe.featurize_reviews(read_reviews(spark, data_dir), keep)


def current_features(spark: SparkSession, data_dir: str, keep: list[str] | None = None) -> DataFrame:
    """Features of the current version of each review (latest ``exported_at``)."""
    keep = ["review_id", "exported_at"] + [c for c in (keep or []) if c not in ("review_id", "exported_at")]
    return C.latest_per_key(features(spark, data_dir, keep))


def split_features(
    spark: SparkSession, data_dir: str, keep: list[str] | None = None, only: str | None = None, seed: int = C.SPLIT_SEED
) -> DataFrame:
    """Current review features with their keyed 'train'/'test' split.

    The split depends on the review id alone, so every version of a review
    shares it; ``only`` keeps one split before the current version is picked,
    which shuffles only that split's rows.
    """
    keep = ["review_id", "exported_at"] + [c for c in (keep or []) if c not in ("review_id", "exported_at")]
    rows = features(spark, data_dir, keep).withColumn("split", C.keyed_split(seed=seed))
    if only is not None:
        rows = rows.where(F.col("split") == only)
    return C.latest_per_key(rows)


# -- encoders ----------------------------------------------------------------

def _encoded(spark, data_dir, raw: list[str], out: dict) -> DataFrame:
    return read_reviews(spark, data_dir).select(*ROW_KEY, *raw, *[c.alias(n) for n, c in out.items()])


def featurize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return features(spark, data_dir)


def featurize_no_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return Fe.featurize_no_rating(read_reviews(spark, data_dir))


def extract_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return Fe.extract_attributes(read_reviews(spark, data_dir))


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return Fe.select_columns(read_reviews(spark, data_dir))


def filter_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    return Fe.filter_branch(features(spark, data_dir), "review_body", "Long")


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return Fe.preview_rows(extract_attributes(spark, data_dir), ROW_KEY, 1)


def label_helpful_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return _encoded(spark, data_dir, ["helpful_votes", "total_votes"], {"target": E.label_helpful_ratio("helpful_votes", "total_votes")})


def clean_star_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return _encoded(spark, data_dir, ["star_rating"], {"star_rating_clean": E.clean_star_rating("star_rating")})


def flag_helpful_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _encoded(spark, data_dir, ["helpful_votes"], {"helpful_flag": E.flag_helpful_votes("helpful_votes")})


def flag_yes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _encoded(
        spark, data_dir, ["vine", "verified_purchase"],
        {"vine_flag": E.flag_yes("vine"), "verified_flag": E.flag_yes("verified_purchase")},
    )


def bucket_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return _encoded(spark, data_dir, ["review_body"], {"body_bucket": E.bucket_word_count("review_body")})


def encode_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return _encoded(spark, data_dir, ["star_rating"], {"rating": E.encode_rating("star_rating")})


def encode_helpful(spark: SparkSession, data_dir: str) -> DataFrame:
    return _encoded(spark, data_dir, ["helpful_votes"], {"helpful": E.encode_helpful("helpful_votes")})


def encode_yes_no(spark: SparkSession, data_dir: str) -> DataFrame:
    return _encoded(
        spark, data_dir, ["vine", "verified_purchase"],
        {"vine_yes_no": E.encode_yes_no("vine"), "verified_yes_no": E.encode_yes_no("verified_purchase")},
    )


def bucket_char_length(spark: SparkSession, data_dir: str) -> DataFrame:
    return _encoded(spark, data_dir, ["review_body"], {"body_bucket": E.bucket_char_length("review_body")})


# -- statistics --------------------------------------------------------------

def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    n = F.count(F.lit(1)).cast("bigint")
    return read_reviews(spark, data_dir).agg(n.alias("n_rows"), (n == 0).alias("is_empty"))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.value_counts(features(spark, data_dir, []), [*ATTRS, TARGET])


def contingency_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    c = S.contingency_counts(features(spark, data_dir, []), ATTRS, TARGET)
    return c.select("attribute", "value", TARGET, S.WEIGHT)


def entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.entropy(features(spark, data_dir, []), TARGET)


def entropy_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.entropy_terms(features(spark, data_dir, []), TARGET)


def _gains(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.information_gain(features(spark, data_dir, []), ATTRS, TARGET)


def conditional_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    return _gains(spark, data_dir).select("attribute", "position", "conditional_entropy")


def information_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    return _gains(spark, data_dir).select("attribute", "position", "gain")


def information_gain_current_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gains over current versions only: repeats and superseded exports removed."""
    g = S.information_gain(current_features(spark, data_dir), ATTRS, TARGET)
    return g.select("attribute", "position", S.WEIGHT, "gain")


def best_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.best_attribute(_gains(spark, data_dir))


def majority_label(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = S.class_counts(features(spark, data_dir, []), TARGET, ["review_body"])
    return S.majority_label(counts, TARGET, ["review_body"]).select("review_body", S.WEIGHT, "label")


def expand_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.expand_branches(features(spark, data_dir, []), ATTRS, read_domains(spark, data_dir, "reviews"))


def stop_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.stop_test(features(spark, data_dir, []), ["star_rating", "vine", "review_body"], TARGET)


def entropy_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.entropy(features(spark, data_dir, ["product_category"]), TARGET, ["product_category"])


def information_gain_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    g = S.information_gain(features(spark, data_dir, ["product_category"]), ATTRS, TARGET, ["product_category"])
    return g.select("product_category", "attribute", S.WEIGHT, "gain")


def class_balance_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current_features(spark, data_dir, ["product_category"])
    out = cur.groupBy("product_category").agg(
        F.count(F.lit(1)).cast("bigint").alias(S.WEIGHT), F.count_if(TARGET).cast("bigint").alias("n_helpful")
    )
    return out.withColumn("share_helpful", F.col("n_helpful") / F.col(S.WEIGHT))


# -- data quality --------------------------------------------------------------

def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return Qu.missing_value_report(read_reviews(spark, data_dir))


def approx_attribute_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    return Qu.approx_cardinality(read_reviews(spark, data_dir), REVIEW_FILE_COLUMNS)


def body_length_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return Qu.exact_quartiles(Qu.body_word_lengths(read_reviews(spark, data_dir)))


def approx_body_length_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return Qu.approx_quartiles(Qu.body_word_lengths(read_reviews(spark, data_dir)))


def quartile_length_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews = read_reviews(spark, data_dir)
    return Qu.quartile_buckets(reviews, Qu.exact_quartiles(Qu.body_word_lengths(reviews)), ROW_KEY)


# -- splits --------------------------------------------------------------------

def keyed_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    ids = read_reviews(spark, data_dir).select("review_id").distinct()
    return ids.select("review_id", C.keyed_split().alias("split"))


def random_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    ids = read_reviews(spark, data_dir).select("review_id").distinct()
    return ids.select("review_id", C.random_split().alias("split"))


def dedupe_review_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.dedupe_rows(read_reviews(spark, data_dir))


# -- reference SQL (DuckDB, tables as views under their names) ----------------

_KEY = "review_id, exported_at"


def _encoded_sql(raw: str, out: str) -> str:
    return f"SELECT {_KEY}, {raw}, {out} FROM product_reviews"


FEATURIZE_REVIEWS_SQL = f"SELECT {Q.review_features()} FROM product_reviews"
FEATURIZE_NO_RATING_SQL = (
    f"SELECT {_KEY}, {Q.flag_helpful_votes()} AS helpful_votes, {Q.flag_yes('vine')} AS vine, "
    f"{Q.flag_yes('verified_purchase')} AS verified_purchase, {Q.bucket_word_count()} AS review_body, "
    f"{Q.label_helpful_ratio()} AS target FROM product_reviews"
)
EXTRACT_ATTRIBUTES_SQL = (
    f"SELECT {_KEY}, {Q.strict_int('star_rating')} AS star_rating, {Q.encode_helpful()} AS helpful_votes, "
    f"{Q.encode_yes_no('vine')} AS vine, {Q.encode_yes_no('verified_purchase')} AS verified_purchase, "
    f"{Q.bucket_char_length()} AS review_body FROM product_reviews"
)
SELECT_COLUMNS_SQL = (
    "SELECT review_id, star_rating, helpful_votes, total_votes, vine, verified_purchase, review_body FROM product_reviews"
)
FILTER_BRANCH_SQL = f"WITH {Q.features_cte()} SELECT * FROM feat WHERE review_body = 'Long'"
PREVIEW_ROWS_SQL = f"SELECT * FROM ({EXTRACT_ATTRIBUTES_SQL}) ORDER BY review_id, exported_at LIMIT 1"
LABEL_HELPFUL_RATIO_SQL = _encoded_sql("helpful_votes, total_votes", f"{Q.label_helpful_ratio()} AS target")
CLEAN_STAR_RATING_SQL = _encoded_sql("star_rating", f"{Q.clean_star_rating()} AS star_rating_clean")
FLAG_HELPFUL_VOTES_SQL = _encoded_sql("helpful_votes", f"{Q.flag_helpful_votes()} AS helpful_flag")
FLAG_YES_SQL = _encoded_sql(
    "vine, verified_purchase", f"{Q.flag_yes('vine')} AS vine_flag, {Q.flag_yes('verified_purchase')} AS verified_flag"
)
BUCKET_WORD_COUNT_SQL = _encoded_sql("review_body", f"{Q.bucket_word_count()} AS body_bucket")
ENCODE_RATING_SQL = _encoded_sql("star_rating", f"{Q.strict_int('star_rating')} AS rating")
ENCODE_HELPFUL_SQL = _encoded_sql("helpful_votes", f"{Q.encode_helpful()} AS helpful")
ENCODE_YES_NO_SQL = _encoded_sql(
    "vine, verified_purchase",
    f"{Q.encode_yes_no('vine')} AS vine_yes_no, {Q.encode_yes_no('verified_purchase')} AS verified_yes_no",
)
BUCKET_CHAR_LENGTH_SQL = _encoded_sql("review_body", f"{Q.bucket_char_length()} AS body_bucket")

ROW_COUNT_SQL = "SELECT count(*) AS n_rows, count(*) = 0 AS is_empty FROM product_reviews"
VALUE_COUNTS_SQL = (
    f"WITH {Q.features_cte('')}, {Q.long_cte([*Q.ATTRIBUTES, 'target'], extra='')} "
    "SELECT attribute, value, count(*) AS n_rows FROM long GROUP BY attribute, value"
)
CONTINGENCY_COUNTS_SQL = (
    f"WITH {Q.features_cte('')}, {Q.long_cte()} "
    "SELECT attribute, value, target, count(*) AS n_rows FROM long GROUP BY attribute, value, target"
)
_CLASS_COUNTS = f"WITH {Q.features_cte('')}, c AS (SELECT target, count(*) AS n FROM feat GROUP BY target)"
ENTROPY_SQL = (
    f"{_CLASS_COUNTS} SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS n_rows, "
    "coalesce(-sum((n / t) * log2(n / t)), 0.0) AS entropy FROM c, (SELECT sum(n) AS t FROM c)"
)
ENTROPY_TERMS_SQL = (
    f"{_CLASS_COUNTS} SELECT target AS label, n AS n_rows, (n / t) * log2(n / t) AS term FROM c, (SELECT sum(n) AS t FROM c)"
)
_GAINS = f"WITH {Q.features_cte('')}, {Q.gains_sql()}"
CONDITIONAL_ENTROPY_SQL = f"{_GAINS} SELECT attribute, position, conditional_entropy FROM gains"
INFORMATION_GAIN_SQL = f"{_GAINS} SELECT attribute, position, gain FROM gains"
INFORMATION_GAIN_CURRENT_REVIEWS_SQL = (
    f"WITH {Q.current_features_cte()}, {Q.gains_sql()} SELECT attribute, position, n_rows, gain FROM gains"
)
BEST_ATTRIBUTE_SQL = f"{_GAINS} SELECT attribute, gain FROM gains ORDER BY round(gain, 9) DESC, position LIMIT 1"
MAJORITY_LABEL_SQL = (
    f"WITH {Q.features_cte('')}, c AS (SELECT review_body, target, count(*) AS n FROM feat GROUP BY ALL) "
    "SELECT review_body, sum(n) AS n_rows, arg_min(target, (-n, target)) AS label FROM c GROUP BY review_body"
)
EXPAND_BRANCHES_SQL = (
    f"WITH {Q.features_cte('')}, {Q.long_cte(extra='')}, c AS (SELECT attribute, value, count(*) AS n FROM long GROUP BY ALL) "
    "SELECT d.attribute, d.position, d.value, CAST(coalesce(c.n, 0) AS BIGINT) AS n_rows "
    "FROM feature_domains d LEFT JOIN c ON c.attribute = d.attribute AND c.value = d.value WHERE d.dataset = 'reviews'"
)
STOP_TEST_SQL = (
    f"WITH {Q.features_cte('')} SELECT star_rating, vine, review_body, count(*) AS n_rows, "
    "count(DISTINCT target) AS n_classes, count(*) < 2 OR count(DISTINCT target) = 1 AS is_leaf "
    "FROM feat GROUP BY star_rating, vine, review_body"
)
ENTROPY_BY_CATEGORY_SQL = (
    f"WITH {Q.features_cte('product_category')}, c AS (SELECT product_category, target, count(*) AS n FROM feat GROUP BY ALL), "
    "t AS (SELECT product_category, sum(n) AS t FROM c GROUP BY ALL) "
    "SELECT product_category, CAST(max(t) AS BIGINT) AS n_rows, -sum((n / t) * log2(n / t)) AS entropy "
    "FROM c JOIN t USING (product_category) GROUP BY product_category"
)
INFORMATION_GAIN_BY_CATEGORY_SQL = (
    f"WITH {Q.features_cte('product_category')}, {Q.gains_sql('product_category')} "
    "SELECT product_category, attribute, n_rows, gain FROM gains"
)
CLASS_BALANCE_BY_CATEGORY_SQL = (
    f"WITH {Q.current_features_cte('review_id, exported_at, product_category')} "
    "SELECT product_category, count(*) AS n_rows, count_if(target) AS n_helpful, "
    "count_if(target) / count(*) AS share_helpful FROM feat GROUP BY product_category"
)
MISSING_VALUE_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS n_rows, count_if({c} IS NULL) AS n_null, count_if({c} = '') AS n_empty, "
    f"count_if({c} IS NOT NULL AND {c} <> '' AND NOT ({ok})) AS n_malformed FROM product_reviews"
    for c, ok in [
        ("marketplace", "regexp_full_match(marketplace, '[A-Z]{2}')"),
        ("star_rating", "star_rating IN ('1', '2', '3', '4', '5')"),
        ("helpful_votes", "regexp_full_match(helpful_votes, '[0-9]+')"),
        ("total_votes", "regexp_full_match(total_votes, '[0-9]+')"),
        ("vine", "vine IN ('Y', 'N')"),
        ("verified_purchase", "verified_purchase IN ('Y', 'N')"),
        ("review_body", "true"),
        (
            "review_date",
            "regexp_full_match(review_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(review_date, '%Y-%m-%d') IS NOT NULL",
        ),
    ]
)
_LENGTHS = (
    f"WITH w AS (SELECT {Q.word_count()} AS w FROM product_reviews WHERE review_body IS NOT NULL), "
    "h AS (SELECT w, count(*) AS c FROM w GROUP BY w), "
    "cum AS (SELECT w, sum(c) OVER (ORDER BY w) AS cum, sum(c) OVER () AS n FROM h), "
    "q AS (SELECT CAST(max(n) AS BIGINT) AS n_rows, "
    "CAST(min(w) FILTER (WHERE cum * 4 >= n) AS INTEGER) AS q1, "
    "CAST(min(w) FILTER (WHERE cum * 2 >= n) AS INTEGER) AS q2, "
    "CAST(min(w) FILTER (WHERE cum * 4 >= 3 * n) AS INTEGER) AS q3 FROM cum)"
)
BODY_LENGTH_QUARTILES_SQL = f"{_LENGTHS} SELECT coalesce(n_rows, 0) AS n_rows, q1, q2, q3 FROM q"
QUARTILE_LENGTH_BUCKETS_SQL = (
    f"{_LENGTHS}, r AS (SELECT review_id, exported_at, CAST({Q.word_count()} AS INTEGER) AS words FROM product_reviews) "
    "SELECT review_id, exported_at, words, CASE WHEN words IS NULL THEN NULL WHEN words <= q1 THEN 'Q1' "
    "WHEN words <= q2 THEN 'Q2' WHEN words <= q3 THEN 'Q3' ELSE 'Q4' END AS bucket FROM r, q"
)
KEYED_TRAIN_TEST_SPLIT_SQL = (
    "SELECT review_id, CASE WHEN substr(md5(review_id || ':42'), 1, 8) < 'e6666666' THEN 'train' ELSE 'test' END AS split "
    "FROM (SELECT DISTINCT review_id FROM product_reviews)"
)
DEDUPE_REVIEW_ROWS_SQL = "SELECT DISTINCT * FROM product_reviews"
