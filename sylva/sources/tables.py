"""Readers for the Parquet tables the jobs consume.

Every reader applies a fixed schema, so a file with extra columns or a
different column order cannot change what a job sees, and Spark never has to
infer types. Only the columns a job selects are read from disk: projections
and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 15 columns of a review landing file, in file order.
REVIEW_FILE_COLUMNS = [
    "marketplace",
    "customer_id",
    "review_id",
    "product_id",
    "product_parent",
    "product_title",
    "product_category",
    "star_rating",
    "helpful_votes",
    "total_votes",
    "vine",
    "verified_purchase",
    "review_headline",
    "review_body",
    "review_date",
]

REVIEW_FILE_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in REVIEW_FILE_COLUMNS])

# Landed review rows: the file columns plus the landing file and export time.
REVIEW_SCHEMA = T.StructType(
    list(REVIEW_FILE_SCHEMA.fields)
    + [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("exported_at", T.TimestampType(), True),
    ]
)

LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("value", T.StringType(), True),
    ]
)

WEATHER_SCHEMA = T.StructType(
    [
        T.StructField("day_id", T.LongType(), True),
        T.StructField("station", T.StringType(), True),
        T.StructField("observed_on", T.DateType(), True),
        T.StructField("outlook", T.StringType(), True),
        T.StructField("temperature", T.StringType(), True),
        T.StructField("humidity", T.StringType(), True),
        T.StructField("wind", T.StringType(), True),
        T.StructField("play_baseball", T.StringType(), True),
    ]
)

DOMAIN_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType(), True),
        T.StructField("attribute", T.StringType(), True),
        T.StructField("position", T.IntegerType(), True),
        T.StructField("value", T.StringType(), True),
    ]
)

TREE_NODE_SCHEMA = T.StructType(
    [
        T.StructField("model_id", T.StringType(), True),
        T.StructField("node_id", T.LongType(), True),
        T.StructField("parent_id", T.LongType(), True),
        T.StructField("depth", T.IntegerType(), True),
        T.StructField("branch_value", T.StringType(), True),
        T.StructField("split_attribute", T.StringType(), True),
        T.StructField("label", T.StringType(), True),
        T.StructField("n_rows", T.LongType(), True),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_reviews", REVIEW_SCHEMA)


def read_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "review_lines", LINE_SCHEMA)


def read_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_days", WEATHER_SCHEMA)


def read_domains(spark: SparkSession, data_dir: str, dataset: str | None = None) -> DataFrame:
    """Declared attribute values; ``dataset`` keeps one dataset's rows."""
    df = read_table(spark, data_dir, "feature_domains", DOMAIN_SCHEMA)
    if dataset is not None:
        df = df.where(df.dataset == dataset).select("attribute", "position", "value")
    return df


def read_tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tree_nodes", TREE_NODE_SCHEMA)
