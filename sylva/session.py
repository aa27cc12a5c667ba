"""Where jobs keep the files they write.

Every job that materialises data (saved trees, training progress, streaming
checkpoints, round-trip exports) writes under the shared folder the cluster
names in ``spark.checkpoint.dir``. On a cluster that folder must be set by the
operator; only a local session without one gets a fresh private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _configured_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def shared_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a private one locally.

    A cluster session without ``spark.checkpoint.dir`` is an error: a
    machine-local folder would not be visible to the executors.
    """
    configured = _configured_dir(spark)
    if configured:
        return configured.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="sylva-")
    spark.conf.set("spark.checkpoint.dir", folder)
    try:
        spark.sparkContext.setCheckpointDir(folder)
    except Exception:
        pass
    return folder


def job_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new job folder and read back: what follows never recomputes it."""
    path = job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
