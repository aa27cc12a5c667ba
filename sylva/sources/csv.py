"""Headered comma-separated files read as strings.

Column names come from each file's header and may contain spaces (such as
``play baseball``); every column is a nullable string unless a schema is
given, and no types are inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


# Leading and trailing spaces are data; the writer would trim them by default.
KEEP_SPACES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read headered CSV files; columns are strings named by the header."""
    reader = spark.read.options(header="true", inferSchema="false", **KEEP_SPACES)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write headered CSV, one header line per file."""
    df.write.mode(mode).options(header="true", **KEEP_SPACES).csv(path)
