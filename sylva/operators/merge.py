"""A table of the current version of each key, kept as an append-only log.

Every batch is one folder of the log, written once under the batch's own id, so a merge
costs what the batch costs and leaves earlier files alone. Reading picks, per key, the row
with the greatest order value: a late row with an older export never wins, and neither
batch boundaries nor repeated batches matter. A batch that was cut off while it was
written is replaced when it runs again. From time to time ``compact_log`` writes the
current rows to a new log.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sylva.operators.current import latest_per_key

BATCH = "merge_batch"


def merge_latest(table: str, batch: DataFrame, batch_id: str | None = None) -> None:
    """Add ``batch`` to the log at ``table``; the same ``batch_id`` replaces its earlier attempt."""
    batch.write.mode("overwrite").parquet(f"{table.rstrip('/')}/{BATCH}=b-{batch_id or uuid.uuid4().hex}")


def read_current(
    spark: SparkSession, table: str, schema: StructType, key: Sequence[str] | str = "review_id", order: str = "exported_at"
) -> DataFrame:
    """The current row of every key. ``schema`` is that of the batches."""
    keys = [key] if isinstance(key, str) else list(key)
    return latest_per_key(spark.read.schema(schema).parquet(table).select(*schema.fieldNames()), keys, order)


def compact_log(spark: SparkSession, table: str, schema: StructType, new_table: str, key: Sequence[str] | str = "review_id", order: str = "exported_at") -> None:
    """Write the current rows of a log as the first batch of a new one."""
    merge_latest(new_table, read_current(spark, table, schema, key, order), "compacted")
