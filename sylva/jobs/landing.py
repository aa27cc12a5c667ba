"""Landing jobs: typed ingestion with quarantine, current-version upserts and TSV export."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sylva.functions import sql_fragments as Q
from sylva.functions.encoders import STRICT_INT_PATTERN, strict_int
from sylva.jobs.reviews import current_features
from sylva.operators import features as Fe
from sylva.operators.merge import merge_latest, read_current
from sylva.session import job_dir
from sylva.sources.tables import REVIEW_SCHEMA, read_reviews
from sylva.sources.tsv import fingerprint_columns, read_tsv, write_tsv

# Count fields the strict parser must read, with their typed column types.
STRICT_FIELDS = {"star_rating": "int", "helpful_votes": "bigint", "total_votes": "bigint"}


def _yes_no_flag(c: str) -> Column:
    return F.when(F.col(c) == "Y", F.lit(True)).when(F.col(c) == "N", F.lit(False))


@dataclass
class IngestResult:
    kept: DataFrame
    quarantined: DataFrame
    n_kept: int
    n_quarantined: int


def ingest_reviews(spark: SparkSession, reviews: DataFrame, output: str) -> IngestResult:
    """Type review rows; rows whose counts the strict parser cannot read go to a quarantine.

    ``output/kept`` receives typed rows; ``output/quarantine`` the untouched
    rows with the names of their failing fields, and ``output/report`` one row
    with ``n_kept`` and ``n_quarantined``. Kept plus quarantined rows equal the input.
    """
    reviews = reviews.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in REVIEW_SCHEMA.fields])
    failures = [
        F.when(F.col(c).isNotNull() & (~F.col(c).rlike(STRICT_INT_PATTERN) | strict_int(c, t).isNull()), F.lit(c))
        for c, t in STRICT_FIELDS.items()
    ]
    checked = reviews.withColumn("failed_fields", F.filter(F.array(*failures), lambda x: x.isNotNull()))
    bad = F.size("failed_fields") > 0
    kept = checked.where(~bad).select(
        "review_id",
        "exported_at",
        "source_file",
        "marketplace",
        "product_id",
        *[strict_int(c, t).alias(c) for c, t in STRICT_FIELDS.items()],
        _yes_no_flag("vine").alias("vine"),
        _yes_no_flag("verified_purchase").alias("verified_purchase"),
        "review_body",
        "review_date",
    )
    counts = []
    for name, rows in (("kept", kept), ("quarantine", checked.where(bad))):
        written = Observation(name)  # counted while writing
        rows.observe(written, F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(f"{output}/{name}")
        counts.append(written.get["n"])
    report = spark.createDataFrame([tuple(counts)], "n_kept bigint, n_quarantined bigint")
    report.coalesce(1).write.mode("overwrite").parquet(f"{output}/report")
    return IngestResult(spark.read.parquet(f"{output}/kept"), spark.read.parquet(f"{output}/quarantine"), *counts)


def ingest_review_rows(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Typed kept rows of the landed reviews (the quarantine is written beside them)."""
    result = ingest_reviews(spark, read_reviews(spark, data_dir), output or job_dir(spark, "ingested_reviews"))
    return result.kept


def landing_batches(reviews: DataFrame, batches: int = 4) -> list[list[str]]:
    """Landing file names in delivery order, grouped into at most ``batches`` batches.

    The list is small metadata (one entry per landing file), streamed to the driver.
    """
    files = reviews.select("source_file").distinct().orderBy("source_file")
    names = [r["source_file"] for r in files.toLocalIterator()]
    size = max(1, -(-len(names) // batches))
    return [names[i : i + size] for i in range(0, len(names), size)]


def upsert_current_reviews(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 4
) -> DataFrame:
    """Merge the landed review rows, batch by batch in delivery order, into a current-version table."""
    table = output or job_dir(spark, "current_reviews")
    reviews = read_reviews(spark, data_dir)
    for files in landing_batches(reviews, batches):
        merge_latest(table, reviews.where(F.col("source_file").between(files[0], files[-1])), uuid.uuid5(uuid.NAMESPACE_URL, data_dir + files[0]).hex)
    return read_current(spark, table, REVIEW_SCHEMA)


EXPORT_COLUMNS = ["review_id", *Fe.REVIEW_ATTRIBUTES, Fe.REVIEW_TARGET]
EXPORT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in EXPORT_COLUMNS])


def export_features_tsv(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write encoded current reviews as headered TSV, read them back and check nothing changed."""
    path = output or job_dir(spark, "features_tsv")
    rows = current_features(spark, data_dir).select(*[F.col(c).cast("string").alias(c) for c in EXPORT_COLUMNS])
    written = Observation("exported features")  # measured while writing, so the rows are computed once
    write_tsv(rows.observe(written, *fingerprint_columns(EXPORT_COLUMNS)), path)
    back = read_tsv(spark, path, EXPORT_SCHEMA)
    if written.get != back.agg(*fingerprint_columns(EXPORT_COLUMNS)).first().asDict():
        raise ValueError(f"TSV round trip under {path} altered rows")
    return back


# -- reference SQL (DuckDB, tables as views under their names) ----------------

_STRICT_OK = " AND ".join(
    f"({c} IS NULL OR {Q.strict_int(c, 'BIGINT')} IS NOT NULL)" for c in STRICT_FIELDS
)
INGEST_REVIEW_ROWS_SQL = (
    "SELECT review_id, exported_at, source_file, marketplace, product_id, "
    f"{Q.strict_int('star_rating')} AS star_rating, {Q.strict_int('helpful_votes', 'BIGINT')} AS helpful_votes, "
    f"{Q.strict_int('total_votes', 'BIGINT')} AS total_votes, "
    "CASE vine WHEN 'Y' THEN true WHEN 'N' THEN false END AS vine, "
    "CASE verified_purchase WHEN 'Y' THEN true WHEN 'N' THEN false END AS verified_purchase, "
    f"review_body, review_date FROM product_reviews WHERE {_STRICT_OK}"
)
UPSERT_CURRENT_REVIEWS_SQL = (
    "SELECT * FROM product_reviews QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY exported_at DESC) = 1"
)
EXPORT_FEATURES_TSV_SQL = (
    f"WITH {Q.current_features_cte()} SELECT review_id, CAST(star_rating AS VARCHAR) AS star_rating, "
    "CAST(helpful_votes AS VARCHAR) AS helpful_votes, CAST(vine AS VARCHAR) AS vine, "
    "CAST(verified_purchase AS VARCHAR) AS verified_purchase, review_body, CAST(target AS VARCHAR) AS target FROM feat"
)
