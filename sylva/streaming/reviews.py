"""Structured Streaming versions of the review jobs.

Every stream reads landing data as it arrives, keeps its running state in a
checkpoint folder (so a stopped query resumes without losing or repeating
rows) and maintains an output table:

* running aggregates (class counts, value counts, gain contingency) use
  complete mode; each micro-batch overwrites the small result table, which is
  idempotent if a batch is replayed;
* encoded landing lines are appended through the exactly-once file sink;
* ingestion appends each micro-batch to the log of the current-version table;
* daily counts keep only open days from one micro-batch to the next, and publish
  each day once.

``run_until_caught_up`` processes everything available and stops, which is
how a scheduled job drives these streams.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sylva.functions.entropy import entropy_from_sums, xlog2x
from sylva.operators import features as Fe
from sylva.operators import lines as L
from sylva.operators import stats as S
from sylva.operators.merge import merge_latest, read_current
from sylva.sources.tables import LINE_SCHEMA, REVIEW_SCHEMA

ATTRS = Fe.REVIEW_ATTRIBUTES
TARGET = Fe.REVIEW_TARGET
DAY = 86_400_000_000  # microseconds
DAILY_SCHEMA = f"day int, {TARGET} boolean, {S.WEIGHT} bigint, newest bigint, part string"


def as_stream_path(path: str) -> str:
    """A glob matching exactly ``path``, so a single-file table can feed a file stream.

    The file stream source needs a folder or a glob; wrapping the last
    character in a one-character class makes the path a glob without
    changing what it matches.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(spark: SparkSession, source: str, schema: StructType, files_per_batch: int = 1000) -> DataFrame:
    """Parquet landing files as a stream, oldest first, ``files_per_batch`` per micro-batch."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)


def run_until_caught_up(writer) -> None:
    """Start ``writer`` with an available-now trigger and wait until it has caught up."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _overwrite_sink(output: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    return write


def stream_class_counts(spark: SparkSession, source: str, checkpoint: str, output: str, files_per_batch: int = 1000) -> DataFrame:
    """Running count of each helpfulness class over all arriving rows, with the entropy."""
    rows = read_stream(spark, source, REVIEW_SCHEMA, files_per_batch)
    counts = Fe.featurize_reviews(rows, keep=[]).groupBy(TARGET).agg(F.count(F.lit(1)).alias(S.WEIGHT))
    run_until_caught_up(
        counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(_overwrite_sink(output))
    )
    # The result has one row per class, so a window over all of it is tiny.
    final = spark.read.parquet(output)
    everything = Window.partitionBy()
    n_total = F.sum(S.WEIGHT).over(everything)
    s_c = F.sum(xlog2x(S.WEIGHT)).over(everything)
    return final.select(
        TARGET,
        F.col(S.WEIGHT).cast("bigint").alias(S.WEIGHT),
        n_total.cast("bigint").alias("n_total"),
        entropy_from_sums(n_total, s_c).alias("entropy"),
    )


def stream_category_class_counts(spark: SparkSession, source: str, checkpoint: str, output: str, files_per_batch: int = 1000) -> DataFrame:
    """Running helpful and unhelpful counts per product category."""
    rows = Fe.featurize_reviews(read_stream(spark, source, REVIEW_SCHEMA, files_per_batch), keep=["product_category"])
    counts = rows.groupBy("product_category").agg(
        F.count(F.lit(1)).alias(S.WEIGHT), F.count_if(TARGET).alias("n_helpful")
    )
    run_until_caught_up(
        counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(_overwrite_sink(output))
    )
    return spark.read.parquet(output).select(
        "product_category", F.col(S.WEIGHT).cast("bigint").alias(S.WEIGHT), F.col("n_helpful").cast("bigint").alias("n_helpful")
    )


def stream_value_counts(spark: SparkSession, source: str, checkpoint: str, output: str, files_per_batch: int = 1000) -> DataFrame:
    """Running count of every encoded attribute value and label."""
    rows = Fe.featurize_reviews(read_stream(spark, source, REVIEW_SCHEMA, files_per_batch), keep=[])
    long = S.unpivot_attributes(rows, [*ATTRS, TARGET], [])
    counts = long.groupBy("attribute", "value").agg(F.count(F.lit(1)).alias(S.WEIGHT))
    run_until_caught_up(
        counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(_overwrite_sink(output))
    )
    return spark.read.parquet(output).select("attribute", "value", F.col(S.WEIGHT).cast("bigint").alias(S.WEIGHT))


def stream_information_gain(spark: SparkSession, source: str, checkpoint: str, output: str, files_per_batch: int = 1000) -> DataFrame:
    """Running information gain of each attribute, from a running contingency table."""
    rows = Fe.featurize_reviews(read_stream(spark, source, REVIEW_SCHEMA, files_per_batch), keep=[])
    long = S.unpivot_attributes(rows, ATTRS, [TARGET])
    cells = long.groupBy("attribute", "position", "value", TARGET).agg(F.count(F.lit(1)).alias(S.WEIGHT))
    run_until_caught_up(
        cells.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(_overwrite_sink(output))
    )
    return S.attribute_gains(spark.read.parquet(output), TARGET).select("attribute", "position", "gain")


def stream_daily_class_counts(
    spark: SparkSession, source: str, checkpoint: str, output: str, files_per_batch: int = 1000, wait_days: int = 14
) -> DataFrame:
    """Count each UTC export day's classes, and publish a day once no more rows of it are expected.

    A day closes when a row more than ``wait_days`` newer than the day's end has arrived. Later
    rows of it are counted in ``n_late`` and leave its published ``n_rows`` as they are. Every
    micro-batch writes one small folder under ``output``: the days it published, its late rows
    and the days still open, which are all that the next one reads. Repeating a micro-batch
    writes the same folder again. The returned table takes all days as closed. Each checkpoint
    needs an ``output`` of its own.
    """
    day = F.floor(F.unix_micros("exported_at") / DAY).cast("int").alias("day")
    rows = Fe.featurize_reviews(read_stream(spark, source, REVIEW_SCHEMA, files_per_batch), keep=["exported_at"])
    closes = (F.col("day") + 1 + wait_days) * F.lit(DAY)

    def count(batch: DataFrame, epoch: int) -> None:
        counts = batch.groupBy(day, TARGET).agg(F.count(F.lit(1)).alias(S.WEIGHT), F.max(F.unix_micros("exported_at")).alias("newest"))
        late = F.lit(False)
        if epoch:
            before = spark.read.schema(DAILY_SCHEMA).parquet(f"{output}/batch={epoch - 1}").where("part = 'open'")
            newest = before.agg(F.max("newest")).first()[0]
            late = F.coalesce(closes < F.lit(newest).cast("bigint"), late)
        counts = counts.withColumn("late", late)
        if epoch:
            counts = counts.unionByName(before.drop("part").withColumn("late", F.lit(False)))
        # One row per open day and class: a window over all of them is small.
        totals = counts.groupBy("day", TARGET, "late").agg(F.sum(S.WEIGHT).alias(S.WEIGHT), F.max("newest").alias("newest"))
        totals = totals.withColumn("newest", F.max("newest").over(Window.partitionBy()))
        part = F.when(F.col("late"), "late").when(closes < F.col("newest"), "published").otherwise("open")
        totals.withColumn("part", part).drop("late").coalesce(1).write.mode("overwrite").parquet(f"{output}/batch={epoch}")

    run_until_caught_up(rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(count))
    found = spark.read.schema(f"{DAILY_SCHEMA}, batch bigint").parquet(output)
    last = found.agg(F.max("batch")).first()[0]
    is_late = F.col("part") == "late"
    in_time, late = (F.sum(F.when(test, F.col(S.WEIGHT)).otherwise(0)) for test in (~is_late, is_late))
    final = found.where((F.col("part") != "open") | (F.col("batch") == last)).groupBy("day", TARGET)
    final = final.agg(in_time.alias(S.WEIGHT), late.alias("n_late"))
    return final.select(F.date_from_unix_date("day").alias("export_day"), TARGET, S.WEIGHT, "n_late")


def stream_encode_review_lines(spark: SparkSession, source: str, checkpoint: str, output: str, files_per_batch: int = 1000) -> DataFrame:
    """Encode landing lines as they arrive, appending to a Parquet table exactly once."""
    lines = read_stream(spark, source, LINE_SCHEMA, files_per_batch)
    encoded = L.encode_review_lines(lines)
    run_until_caught_up(
        encoded.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint).option("path", output)
    )
    return spark.read.parquet(output)


def stream_ingest_reviews(
    spark: SparkSession, source: str, checkpoint: str, output: str, files_per_batch: int = 1000
) -> DataFrame:
    """Keep the encoded current version of each review as rows arrive.

    Each micro-batch is encoded and merged into the stored table; a late row
    with an older ``exported_at`` never replaces a newer one.
    """
    rows = Fe.featurize_reviews(read_stream(spark, source, REVIEW_SCHEMA, files_per_batch))

    def merge(batch: DataFrame, epoch: int) -> None:
        # The stream's own id keeps a new checkpoint from replacing the batches of an old one.
        stream = json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]
        merge_latest(output, batch, f"{stream}-{epoch}")

    run_until_caught_up(rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge))
    return read_current(spark, output, rows.schema).select("review_id", *ATTRS, TARGET, "exported_at")
