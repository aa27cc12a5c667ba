"""Current versions, exact duplicates and keyed splits of review rows.

A review can be exported several times; the row with the latest
``exported_at`` is its current version, and rows sharing ``review_id`` and
``exported_at`` are identical. Picking it is a per-key top-1 that Spark runs
as a window with a partial group limit before the shuffle, so repeated
versions are dropped map-side and only one row per key and task moves.
Callers featurize first and pick the current version second, which shuffles
a few narrow columns instead of whole review texts; since featurizing is
row-wise, the order does not change the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPLIT_SEED = 42
TRAIN_FRACTION = 0.9


def latest_per_key(df: DataFrame, key: Sequence[str] | str = "review_id", order: str = "exported_at") -> DataFrame:
    """One row per ``key``: the one with the greatest ``order`` (NULLs last).

    Among rows equal in both, the greatest other columns win, in their order, so the result
    does not depend on how rows are stored. Maps cannot be compared and are passed over.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [name for name, kind in df.dtypes if name not in (*keys, order) and "map<" not in kind]
    w = Window.partitionBy(*keys).orderBy(*(F.col(f"`{c}`").desc_nulls_last() for c in (order, *others)))
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Drop exact repeated rows, comparing every column (NULLs equal)."""
    return df.distinct()


def key_digest(key: str = "review_id", seed: int = SPLIT_SEED) -> Column:
    """The first 8 hex digits of the MD5 of ``key + ':' + seed``."""
    return F.substring(F.md5(F.concat(F.col(key), F.lit(f":{seed}"))), 1, 8)


def keyed_split(
    key: str = "review_id", seed: int = SPLIT_SEED, train_fraction: float = TRAIN_FRACTION
):
    """Column: 'train' or 'test' from the MD5 of ``key + ':' + seed``.

    The first 8 hex digits of the digest are compared with the train
    fraction of 2^32, so the assignment depends only on the key: every
    version of a review lands in the same split, whatever the partitioning.
    """
    bound = format(int(train_fraction * (1 << 32)), "08x")
    return F.when(key_digest(key, seed) < F.lit(bound), F.lit("train")).otherwise(F.lit("test"))


def random_split(train_fraction: float = TRAIN_FRACTION, seed: int | None = None):
    """Column: 'train' with probability ``train_fraction``, else 'test'.

    Apply it to a frame with one row per key: each row gets exactly one
    split, so the parts are disjoint and complete.
    """
    r = F.rand(seed) if seed is not None else F.rand()
    return F.when(r < F.lit(train_fraction), F.lit("train")).otherwise(F.lit("test"))
