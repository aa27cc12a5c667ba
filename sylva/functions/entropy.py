"""Entropy arithmetic on count columns, in bits.

With ``n`` rows, ``n_c`` per class, ``n_v`` per attribute value and ``n_vc``
per value and class:

    H(T)     = (n log2 n - sum_c n_c log2 n_c) / n
    H(T | A) = (sum_v n_v log2 n_v - sum_vc n_vc log2 n_vc) / n
    IG(T, A) = H(T) - H(T | A)

Written as differences of ``x log2 x`` sums, every term is an additive
aggregate, so Spark computes it with partial (map-side) aggregation, and a
pure group gives exactly 0 because both terms are the same expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def xlog2x(c: Column | str) -> Column:
    """``x * log2(x)`` for a positive count, 0 for 0."""
    x = (F.col(c) if isinstance(c, str) else c).cast("double")
    return F.when(x > 0, x * F.log2(x)).otherwise(F.lit(0.0))


def entropy_from_sums(n: Column, sum_xlogx_classes: Column) -> Column:
    """Entropy of a group of ``n`` rows from its ``sum_c n_c log2 n_c``; 0 when empty."""
    return F.when(n > 0, (xlog2x(n) - sum_xlogx_classes) / n.cast("double")).otherwise(F.lit(0.0))


def plog2p(count: Column, total: Column) -> Column:
    """One class's entropy term ``p * log2(p)`` with ``p = count / total``; never positive."""
    p = count.cast("double") / total.cast("double")
    return F.when(p > 0, p * F.log2(p)).otherwise(F.lit(0.0))
