"""Values that hold a large share of a column, without counting every value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylva.session import written

TRACKED = 10_000  # values that a sketch follows; estimates are off by at most 0.03% of the rows
SHORT = 100  # longer values are followed by their digest, which keeps sketches small
DIGEST_MARK = "\x00"


def frequent_values(df: DataFrame, columns: Sequence[str], share: float = 0.01) -> DataFrame:
    """Per text column, the values with about ``share`` of all rows or more: ``column_name, value, approx_rows``.

    One mergeable sketch per column sees every row, whatever the number of distinct values.
    A value with ``share`` of the rows is never missed and one below 0.9 of it never listed;
    those between may appear. NULL is no value, but its rows count.
    """
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]
    digest = F.concat(F.lit(DIGEST_MARK), F.sha2("value", 256))
    values = df.select(F.inline(F.array(*entries))).withColumn("key", F.when(F.length("value") <= SHORT, F.col("value")).otherwise(digest))
    most = int(1 / (0.9 * share)) + 2  # so many values can reach the share, and NULL
    sketches = values.groupBy("column_name").agg(F.count("*").alias("n"), F.expr(f"approx_top_k(key, {most}, {TRACKED})").alias("top"))
    found = sketches.select("column_name", "n", F.inline("top")).toDF("column_name", "n", "key", "approx_rows")
    found = written(found.where(F.col("key").isNotNull() & (F.col("approx_rows") >= 0.95 * share * F.col("n"))), "frequent")
    digests = found.where(F.col("key").startswith(DIGEST_MARK)).select("column_name", "key")
    if digests.isEmpty():
        return found.select("column_name", F.col("key").alias("value"), "approx_rows")
    texts = values.join(F.broadcast(digests), ["column_name", "key"]).groupBy("column_name", "key").agg(F.min("value").alias("text"))
    return found.join(texts, ["column_name", "key"], "left").select("column_name", F.coalesce("text", "key").alias("value"), "approx_rows")
