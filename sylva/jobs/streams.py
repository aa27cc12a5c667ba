"""Streaming jobs over the landed tables, run until they have caught up.

Each run gets its own checkpoint and output folder under the session's
checkpoint directory; pass the same folders again to resume a stopped run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sylva.functions import sql_fragments as Q
from sylva.session import job_dir
from sylva.sources.tables import table_path
from sylva.streaming import reviews as R


def _folders(spark: SparkSession, name: str, checkpoint: str | None, output: str | None) -> tuple[str, str]:
    if checkpoint and output:
        return checkpoint, output
    base = job_dir(spark, name)
    return checkpoint or f"{base}/checkpoint", output or f"{base}/output"


def _source(data_dir: str, table: str) -> str:
    return R.as_stream_path(table_path(data_dir, table))


def stream_class_counts(spark: SparkSession, data_dir: str, checkpoint: str | None = None, output: str | None = None) -> DataFrame:
    return R.stream_class_counts(spark, _source(data_dir, "product_reviews"), *_folders(spark, "stream_class_counts", checkpoint, output))


def stream_category_class_counts(spark: SparkSession, data_dir: str, checkpoint: str | None = None, output: str | None = None) -> DataFrame:
    return R.stream_category_class_counts(spark, _source(data_dir, "product_reviews"), *_folders(spark, "stream_category_counts", checkpoint, output))


def stream_daily_class_counts(spark: SparkSession, data_dir: str, checkpoint: str | None = None, output: str | None = None) -> DataFrame:
    return R.stream_daily_class_counts(spark, _source(data_dir, "product_reviews"), *_folders(spark, "stream_daily_counts", checkpoint, output))


def stream_value_counts(spark: SparkSession, data_dir: str, checkpoint: str | None = None, output: str | None = None) -> DataFrame:
    return R.stream_value_counts(spark, _source(data_dir, "product_reviews"), *_folders(spark, "stream_value_counts", checkpoint, output))


def stream_information_gain(spark: SparkSession, data_dir: str, checkpoint: str | None = None, output: str | None = None) -> DataFrame:
    return R.stream_information_gain(spark, _source(data_dir, "product_reviews"), *_folders(spark, "stream_gain", checkpoint, output))


def stream_ingest_reviews(spark: SparkSession, data_dir: str, checkpoint: str | None = None, output: str | None = None) -> DataFrame:
    return R.stream_ingest_reviews(spark, _source(data_dir, "product_reviews"), *_folders(spark, "stream_ingest", checkpoint, output))


def stream_encode_review_lines(spark: SparkSession, data_dir: str, checkpoint: str | None = None, output: str | None = None) -> DataFrame:
    return R.stream_encode_review_lines(spark, _source(data_dir, "review_lines"), *_folders(spark, "stream_lines", checkpoint, output))


# -- reference SQL (DuckDB, tables as views under their names) ----------------

STREAM_CLASS_COUNTS_SQL = (
    f"WITH {Q.features_cte('')}, c AS (SELECT target, count(*) AS n FROM feat GROUP BY target), "
    "t AS (SELECT sum(n) AS t FROM c) "
    "SELECT target, n AS n_rows, CAST(t AS BIGINT) AS n_total, (SELECT -sum((n / t) * log2(n / t)) FROM c, t) AS entropy FROM c, t"
)
STREAM_CATEGORY_CLASS_COUNTS_SQL = (
    f"WITH {Q.features_cte('product_category')} SELECT product_category, count(*) AS n_rows, "
    "count_if(target) AS n_helpful FROM feat GROUP BY product_category"
)
STREAM_INGEST_REVIEWS_SQL = (
    f"WITH {Q.current_features_cte()} SELECT review_id, star_rating, helpful_votes, vine, verified_purchase, "
    "review_body, target, exported_at FROM feat"
)
