"""Joins with small tables whose size is checked at run time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tables up to this many rows are broadcast to every task. Each row is a few
# short strings, so the bound keeps a broadcast to tens of megabytes.
MAX_BROADCAST_ROWS = 200_000


def bounded_broadcast(table: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``table`` when its row count is within ``max_rows``.

    The count is checked at run time (one small job); a larger table is left
    to the planner, which joins by shuffle with skew handling.
    """
    return F.broadcast(table) if table.limit(max_rows + 1).count() <= max_rows else table
