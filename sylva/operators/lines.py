"""Raw landing lines: header removal, positional parsing and delivery checks.

Lines are split at tab characters with every empty piece kept; a field past
the end of a short line is NULL rather than an error. Carriage returns are
ordinary characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sylva.functions import encoders as E
from sylva.sources.tables import REVIEW_FILE_COLUMNS

HEADER_PREFIX = "marketplace"
FIELD_COUNT = 15
# Positions of the five modelling fields in a landing line.
LINE_FIELDS = {"star_rating": 7, "helpful_votes": 8, "vine": 10, "verified_purchase": 11, "review_body": 13}


def is_header(value: Column | str = "value") -> Column:
    v = F.col(value) if isinstance(value, str) else value
    return v.startswith(HEADER_PREFIX)


def filter_header_lines(lines: DataFrame) -> DataFrame:
    """Drop every header line, wherever it occurs (case-sensitive prefix)."""
    return lines.where(~is_header())


def fields(value: Column | str = "value") -> Column:
    v = F.col(value) if isinstance(value, str) else value
    return F.split(v, "\t", -1)


def parse_review_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The five modelling fields by position, as raw strings ('' stays '', missing is NULL)."""
    keep = ["file_name", "line_no"] if keep is None else keep
    parts = fields()
    return lines.select(*keep, *[F.get(parts, i).alias(name) for name, i in LINE_FIELDS.items()])


def review_records(lines: DataFrame) -> DataFrame:
    """Every line but headers and blank ones as a full review record; missing fields are empty text.

    Blank lines hold nothing but spaces, tabs and carriage returns. Fields past the last column are ignored.
    """
    records = filter_header_lines(lines).where(~F.col("value").rlike(r"^[ \t\r]*\z"))
    columns = [F.coalesce(F.get(fields(), i), F.lit("")).alias(name) for i, name in enumerate(REVIEW_FILE_COLUMNS)]
    return records.select(*columns)


def encode_parsed_lines(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The strict alternative encoding of parsed line fields."""
    keep = ["file_name", "line_no"] if keep is None else keep
    return parsed.select(
        *keep,
        E.encode_rating("star_rating").alias("star_rating"),
        E.encode_helpful("helpful_votes").alias("helpful_votes"),
        E.encode_yes_no("vine").alias("vine"),
        E.encode_yes_no("verified_purchase").alias("verified_purchase"),
        E.bucket_char_length("review_body").alias("review_body"),
    )


def encode_review_lines(lines: DataFrame) -> DataFrame:
    """Drop header lines, parse fields by position and encode them."""
    return encode_parsed_lines(parse_review_lines(filter_header_lines(lines)))


def malformed_line_report(lines: DataFrame) -> DataFrame:
    """Per landing file: all, header, blank, short, long and carriage-return lines."""
    header = is_header()
    blank = F.col("value") == ""
    body = ~header & ~blank
    n_fields = F.size(fields())

    def count(cond: Column) -> Column:
        return F.count_if(cond).cast("bigint")

    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_lines"),
        count(header).alias("n_header"),
        count(blank).alias("n_blank"),
        count(body & (n_fields < FIELD_COUNT)).alias("n_short"),
        count(body & (n_fields > FIELD_COUNT)).alias("n_long"),
        count(F.col("value").endswith("\r")).alias("n_crlf"),
    )
