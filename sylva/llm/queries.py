"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.llm.common import read_columns
from sylva.llm.divergence import divergence_audit
from sylva.llm.mixing import mix_sources
from sylva.llm.near_duplicates import similarity_classes
from sylva.llm.nearest import nearest_vectors
from sylva.llm.packing import pack_sequences, tokenized_pieces
from sylva.llm.personal_data import KINDS, find_personal_data, fit_span_model
from sylva.llm.quality import fit_quality_model, score_quality
from sylva.llm.repeated_passages import remove_repeated_passages
from sylva.llm.simhash import simhash_components
from sylva.llm.urls import judge_urls

URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document; the smallest id of each is kept."""
    found = similarity_classes(read_columns(spark, data_dir, "documents", "doc_id", "text"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: strict matches per kind and all spans found."""
    documents = read_columns(spark, data_dir, "documents", "doc_id", "text")
    found = find_personal_data(documents, fit_span_model(documents))
    strict = F.filter("spans", lambda s: s["strict"])

    def count(kind):
        return F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))

    return found.select("doc_id", *map(count, KINDS), F.sha2(listed(strict), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels."""
    documents = read_columns(spark, data_dir, "documents", "doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read_columns(spark, data_dir, "labels", "doc_id", "quality").withColumnRenamed("quality", "label")
    model = fit_quality_model(documents.where(~held_out).join(labels.where(~held_out), "doc_id"))
    scored = score_quality(documents, model)
    predicted = F.when(F.col("quality") >= 0.3, 1).otherwise(0)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("quality").alias("score"), predicted.alias("predicted"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all documents, with source weights 5, 2, 1 repeating, takes from each."""
    return mix_sources(read_columns(spark, data_dir, "documents", "doc_id", "source", "text"), weights=(5, 2, 1))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, with a checksum of every piece's ids."""
    documents = read_columns(spark, data_dir, "documents", "doc_id", "text")
    pieces = tokenized_pieces(documents, tokenizer_file())
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_sequences(pieces, documents.count())


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 100-byte strings that also start earlier."""
    cut = remove_repeated_passages(read_columns(spark, data_dir, "documents", "doc_id", "text"))
    n_removed = F.col("n_bytes") - F.length("kept")
    n_spans = F.size("removed").cast("long")
    return cut.select("doc_id", "n_bytes", n_removed.alias("n_removed"), n_spans.alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule and verdict of every page's address."""
    return judge_urls(read_columns(spark, data_dir, "pages", "page_id", "url", "html"), URL_RULES)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every 20th vector, searched exactly."""
    vectors = read_columns(spark, data_dir, "embeddings", "vec_id", "embedding")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), k=20, factor=1.0)


def close_fingerprint_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and component of every document, linked at 4 or fewer differing bits."""
    found = simhash_components(read_columns(spark, data_dir, "documents", "doc_id", "text"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance between all sources of each language, and the terms that set each source apart."""
    return divergence_audit(read_columns(spark, data_dir, "documents", "text", "lang", "source"))


def tokenizer_file() -> str:
    """The word tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
