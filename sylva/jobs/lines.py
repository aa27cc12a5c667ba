"""Jobs over raw landing lines (``review_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sylva.functions import sql_fragments as Q
from sylva.operators import lines as L
from sylva.session import job_dir
from sylva.sources.tables import read_review_lines


def filter_header_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.filter_header_lines(read_review_lines(spark, data_dir))


def parse_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.parse_review_lines(read_review_lines(spark, data_dir))


def malformed_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.malformed_line_report(read_review_lines(spark, data_dir))


def encode_review_lines(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Drop headers, parse and encode every landing line; the rows are written to ``output``."""
    out = output or job_dir(spark, "encoded_lines")
    L.encode_review_lines(read_review_lines(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# -- reference SQL (DuckDB, tables as views under their names) ----------------

_FIELDS = "string_split(value, chr(9))"
FILTER_HEADER_LINES_SQL = "SELECT file_name, line_no, value FROM review_lines WHERE NOT starts_with(value, 'marketplace')"
PARSE_REVIEW_LINES_SQL = (
    f"SELECT file_name, line_no, {_FIELDS}[8] AS star_rating, {_FIELDS}[9] AS helpful_votes, {_FIELDS}[11] AS vine, "
    f"{_FIELDS}[12] AS verified_purchase, {_FIELDS}[14] AS review_body FROM review_lines"
)
ENCODE_REVIEW_LINES_SQL = (
    f"SELECT file_name, line_no, {Q.strict_int('star_rating')} AS star_rating, {Q.encode_helpful()} AS helpful_votes, "
    f"{Q.encode_yes_no('vine')} AS vine, {Q.encode_yes_no('verified_purchase')} AS verified_purchase, "
    f"{Q.bucket_char_length()} AS review_body FROM ({PARSE_REVIEW_LINES_SQL} WHERE NOT starts_with(value, 'marketplace'))"
)
MALFORMED_LINE_REPORT_SQL = (
    "SELECT file_name, count(*) AS n_lines, count_if(h) AS n_header, count_if(value = '') AS n_blank, "
    "count_if(NOT h AND value <> '' AND f < 15) AS n_short, count_if(NOT h AND value <> '' AND f > 15) AS n_long, "
    "count_if(ends_with(value, chr(13))) AS n_crlf "
    f"FROM (SELECT *, starts_with(value, 'marketplace') AS h, len({_FIELDS}) AS f FROM review_lines) GROUP BY file_name"
)
