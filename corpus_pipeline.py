"""Turn the table ``documents`` of a data folder into packed training sequences.

Each stage works on all that the one before it kept:

1. documents that the quality classifier rejects go;
2. one document of each group of near duplicates stays;
3. personal data is replaced by the name of its kind;
4. sources are mixed to target weights, repeating or leaving out documents;
5. texts are tokenised and packed into sequences of 4096 tokens.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.llm.common import read_columns, rows_with_ids, stored
from sylva.llm.mixing import mix_sources, mixed_texts
from sylva.llm.near_duplicates import similarity_classes
from sylva.llm.packing import pack_sequences, tokenized_pieces
from sylva.llm.personal_data import find_personal_data, fit_span_model, redact
from sylva.llm.quality import fit_quality_model, score_quality
from sylva.llm.queries import tokenizer_file


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
USED = ("doc_id", "text", "source", "n_chars")


def any_columns(stage: Stage) -> Stage:
    """Carry columns that no stage uses under neutral names, so that none can clash with a stage's own."""

    @wraps(stage)
    def renamed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        neutral = docs.toDF(*(c if c in USED else f"carried_{i}" for i, c in enumerate(docs.columns)))
        return stage(spark, neutral, sf_dir).toDF(*docs.columns)

    return renamed


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with a unique ``row_key`` in their order, since ids can repeat or be null. Written, so that it is stable."""
    return stored(docs.withColumn("row_key", F.monotonically_increasing_id()), "keyed")


@any_columns
def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a quality score below 0.3, learned from the table ``labels``."""
    labels = read_columns(spark, sf_dir, "labels", "doc_id", "quality").withColumnRenamed("quality", "label")
    model = fit_quality_model(docs.select("doc_id", "text").join(labels, "doc_id"))
    return score_quality(docs, model).where("quality >= 0.3").select(docs.columns)


@any_columns
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of every group of near duplicates: the one with the smallest id, null last."""
    by_id = docs.withColumn("place", F.monotonically_increasing_id()).orderBy(F.asc_nulls_last("doc_id"), "place")
    keyed = with_row_keys(by_id.drop("place"))  # keys in the order of ids
    groups = similarity_classes(keyed.select(F.col("row_key").alias("doc_id"), "text"))
    kept = stored(groups.where("doc_id = component_id").select(F.col("doc_id").alias("row_key")), "kept")
    return rows_with_ids(keyed, kept, "row_key").select(docs.columns)


@any_columns
def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace e-mail and IP addresses, card and phone numbers by the name of their kind."""
    found = find_personal_data(docs, fit_span_model(docs))
    return found.withColumn("text", redact(F.col("text"), F.col("spans"))).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


@any_columns
def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give sources the weights 5, 2 and 1 in turn; a document can come up to three times."""
    keyed = with_row_keys(docs)
    mixed = mixed_texts(keyed, mix_sources(keyed, weights=(5, 2, 1), key="row_key"), key="row_key")
    return mixed.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all texts, each piece with its sequence and place there.

    Pieces carry their ids, so shards are small: a task holds one at a time. Workers remember
    fewer words and take less text at once than they would alone, as earlier stages have filled
    the executors' memory.
    """
    return pack_sequences(tokenized_pieces(docs, tokenizer_file(), remembered=80_000, portion_bytes=1 << 20), docs.count(), shard_pieces=4_000)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
