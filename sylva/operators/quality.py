"""Data-quality reports, length quartiles and attribute domains.

Each report is one aggregation pass: all columns are measured in a single
``agg`` (partial aggregates per task, one small merge), and the one result
row is turned into one row per column afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sylva.functions.encoders import word_count
from sylva.operators.stats import WEIGHT

# Validity rules of the raw review columns; review_body is always valid.
VALID_PATTERNS = {
    "marketplace": r"^[A-Z]{2}\z",
    "star_rating": r"^[1-5]\z",
    "helpful_votes": r"^[0-9]+\z",
    "total_votes": r"^[0-9]+\z",
    "vine": r"^[YN]\z",
    "verified_purchase": r"^[YN]\z",
    "review_body": None,
    "review_date": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}
CALENDAR_DATE_COLUMNS = {"review_date"}


def _valid(column: str) -> Column:
    pattern = VALID_PATTERNS[column]
    c = F.col(column)
    if pattern is None:
        return F.lit(True)
    ok = c.rlike(pattern)
    if column in CALENDAR_DATE_COLUMNS:
        ok = ok & F.try_to_date(c, "yyyy-MM-dd").isNotNull()
    return ok


def _rows_per_column(one_row: DataFrame, columns: Sequence[str], metrics: Sequence[str]) -> DataFrame:
    """Turn ``{column}__{metric}`` fields of a one-row frame into one row per column."""
    entries = [
        F.struct(F.lit(c).alias("column_name"), *[F.col(f"{c}__{m}").alias(m) for m in metrics]) for c in columns
    ]
    return one_row.select(F.inline(F.array(*entries)))


def missing_value_report(reviews: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per raw column: ``n_rows, n_null, n_empty, n_malformed``."""
    columns = list(VALID_PATTERNS) if columns is None else list(columns)
    aggs = []
    for c in columns:
        col = F.col(c)
        aggs += [
            F.count(F.lit(1)).cast("bigint").alias(f"{c}__n_rows"),
            F.count_if(col.isNull()).cast("bigint").alias(f"{c}__n_null"),
            F.count_if(col == "").cast("bigint").alias(f"{c}__n_empty"),
            F.count_if(col.isNotNull() & (col != "") & ~_valid(c)).cast("bigint").alias(f"{c}__n_malformed"),
        ]
    return _rows_per_column(reviews.agg(*aggs), columns, ["n_rows", "n_null", "n_empty", "n_malformed"])


def approx_cardinality(df: DataFrame, columns: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """Per column: exact ``n_rows`` and a HyperLogLog++ estimate of distinct non-NULL values.

    Rows are unpivoted to ``(column_name, value)`` and one sketch is kept per
    column group: a small aggregation buffer that partial aggregation merges
    per task, instead of one very wide buffer with a sketch per column.
    """
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")) for c in columns]
    long = df.select(F.inline(F.array(*entries)))
    return long.groupBy("column_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.approx_count_distinct("v", rsd).cast("bigint").alias("approx_distinct"),
    )


QUARTILES = [0.25, 0.5, 0.75]


def body_word_lengths(reviews: DataFrame, body: str = "review_body") -> DataFrame:
    """Word counts ``w`` of non-NULL bodies (single-space pieces, empty pieces counted)."""
    return reviews.where(F.col(body).isNotNull()).select(word_count(body).alias("w"))


def exact_quartiles(lengths: DataFrame) -> DataFrame:
    """``n_rows, q1, q2, q3``: the smallest ``w`` with at least k/4 of rows at or below it.

    ``percentile_disc`` is exact and distributed: each task keeps a count per
    distinct length, so memory grows with the number of distinct lengths,
    not with the rows.
    """
    qs = [F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY w)").cast("int").alias(f"q{i + 1}") for i, p in enumerate(QUARTILES)]
    return lengths.agg(F.count(F.lit(1)).cast("bigint").alias(WEIGHT), *qs)


def weighted_quartiles(lengths: DataFrame, weight: str = WEIGHT) -> DataFrame:
    """As ``exact_quartiles``, for lengths ``w`` that stand for ``weight`` rows each.

    Running sums go over the distinct lengths, which one task can hold.
    """
    counts = lengths.groupBy("w").agg(F.sum(weight).alias("n"))
    in_order = Window.orderBy("w").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = counts.withColumn("upto", F.sum("n").over(in_order)).withColumn("all", F.sum("n").over(Window.partitionBy()))
    qs = [F.min(F.when(4 * F.col("upto") >= k * F.col("all"), F.col("w"))).cast("int").alias(f"q{k}") for k in (1, 2, 3)]
    return counts.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias(WEIGHT), *qs)


def approx_quartiles(lengths: DataFrame, accuracy: int = 10000) -> DataFrame:
    """``n_rows, q1, q2, q3`` by ``percentile_approx``; rank error at most ``1/accuracy`` of the rows."""
    p = F.percentile_approx("w", QUARTILES, accuracy)
    out = lengths.agg(F.count(F.lit(1)).cast("bigint").alias(WEIGHT), p.alias("qs"))
    return out.select(WEIGHT, *[F.col("qs")[i].cast("int").alias(f"q{i + 1}") for i in range(3)])


def length_bucket(words: Column, quartiles: DataFrame) -> Column:
    """'Q1' to 'Q4' by the one-row frame ``quartiles``, whose values enter as scalar subqueries; NULL stays NULL."""
    q1, q2, q3 = (quartiles.select(c).scalar() for c in ("q1", "q2", "q3"))
    return F.when(words <= q1, "Q1").when(words <= q2, "Q2").when(words <= q3, "Q3").when(words.isNotNull(), "Q4")


def quartile_buckets(reviews: DataFrame, quartiles: DataFrame, keep: Sequence[str], body: str = "review_body") -> DataFrame:
    """Bucket each body's word count into 'Q1'..'Q4' by data-driven quartiles."""
    w = F.when(F.col(body).isNotNull(), word_count(body)).cast("int")
    return reviews.select(*keep, w.alias("words"), length_bucket(w, quartiles).alias("bucket"))


def infer_domains(df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Distinct non-NULL raw values of each attribute, ranked by code point.

    Output: ``attribute, value, position, n_rows``. Spark compares strings by
    their UTF-8 bytes, which orders them by code point.
    """
    from sylva.operators.stats import value_counts

    counts = value_counts(df, attributes).where(F.col("value").isNotNull())
    rank = F.row_number().over(Window.partitionBy("attribute").orderBy("value")) - 1
    return counts.select("attribute", "value", rank.cast("int").alias("position"), WEIGHT)


def unseen_values(df: DataFrame, attributes: Sequence[str], domains: DataFrame) -> DataFrame:
    """Values (NULL included) that no declared branch accepts: ``attribute, value, n_rows``."""
    from sylva.operators.stats import value_counts

    counts = value_counts(df, attributes)
    declared = domains.select("attribute", "value").distinct()
    return counts.join(declared, ["attribute", "value"], "left_anti").select("attribute", "value", WEIGHT)
