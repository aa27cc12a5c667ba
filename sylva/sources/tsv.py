"""Headered tab-separated landing files with no quoting or escaping.

The landing format has no quote characters, so the reader disables quote
handling: a stray ``"`` in a review cannot merge or shift fields. Leading and
trailing spaces are data and are kept. Columns come from a fixed schema by
position; the header line of every file is skipped, never inferred from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

TSV_OPTIONS = {
    "sep": "\t",
    "header": "true",
    "quote": "",
    "escapeQuotes": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "lineSep": "\n",  # a carriage return is part of its field
}


def read_tsv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read headered TSV files with a fixed string schema; empty fields read as NULL."""
    return spark.read.schema(schema).options(**TSV_OPTIONS, enforceSchema="true", mode="PERMISSIVE").csv(path)


def write_tsv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as headered TSV, one header line per file; NULL becomes an empty field.

    Fields are written as they are, so they must hold neither tabs nor line feeds. Lines are
    written as plain text, since a CSV writer would quote carriage returns; the first
    row of every task, and so of every file, brings the header line with it.
    """
    line = F.concat_ws("\t", *[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")) for c in df.columns])
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))  # within the task
    header = F.lit("\t".join(df.columns) + "\n")
    lines = df.select(F.when(place == 0, F.concat(header, line)).otherwise(line).alias("value"))
    lines.write.mode(mode).option("lineSep", "\n").text(path)


def fingerprint_columns(columns: list[str]) -> list[Column]:
    """Aggregates over all rows: their count ``n`` and an order-independent hash sum ``h``."""
    h = F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\u0000null")) for c in columns])
    return [F.count(F.lit(1)).alias("n"), F.sum(h.cast("decimal(38,0)")).alias("h")]


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """True when two frames hold the same multiset of rows, by count and hash sum.

    Each side is reduced to one row with partial aggregation; no row moves.
    """
    return a.agg(*fingerprint_columns(a.columns)).first() == b.agg(*fingerprint_columns(b.columns)).first()
