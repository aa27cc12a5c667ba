"""Small helpers for folders that jobs write and read back.

Spark marks a fully committed output folder with a ``_SUCCESS`` file. Jobs
that resume after a stop use that marker to tell finished steps from
interrupted ones. The check goes through Hadoop's FileSystem API, so it works
for any file system the cluster uses and costs no Spark job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def committed(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a committed Spark output (its ``_SUCCESS`` marker)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists. A file system that cannot be reached is an error, not an absent path."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found))


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> StructType:
    """Write ``df`` as Parquet and return its schema for schema-free read-back."""
    df.write.mode(mode).parquet(path)
    return df.schema


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)
