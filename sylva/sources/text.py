"""Raw text landing files read as numbered lines.

Lines are split at line feeds only, so a carriage return stays part of the
line's text. Spark may split a large file into several blocks read by
different tasks; each line's 1-based number within its file is recovered
without a single-task pass over the file:

1. every line carries its file, the byte offset of its block and its
   position in the task's output;
2. a small table counts lines per ``(file, block)`` and, ordered by block
   offset, gives the number of lines before each block;
3. a line's number is the lines before its block plus its position within
   the block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sylva.operators.joins import bounded_broadcast


def read_numbered_lines(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Lines of the text files under ``path``: ``file_path, line_no, value`` (+ partition columns)."""
    reader = spark.read.option("lineSep", "\n")
    if schema is not None:
        reader = reader.schema(schema)
    raw = reader.text(path).select(
        "*",
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    blocks = raw.groupBy("file_path", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = F.coalesce(
        F.sum("_n").over(Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    blocks = blocks.select("file_path", "_block", "_first", before.alias("_before"))
    numbered = raw.join(bounded_broadcast(blocks), ["file_path", "_block"])
    line_no = (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("bigint")
    return numbered.withColumn("line_no", line_no).drop("_block", "_pos", "_first", "_before")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path`` as column ``value``; only line feeds end a line."""
    return spark.read.option("lineSep", "\n").text(path).select("value")
