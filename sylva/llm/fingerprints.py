"""Document fingerprints from prefix polynomial hashes.

The hashes of all prefixes of a text, modulo a prime, give the hash of any span in constant
time. A fingerprint keeps the hashes of beginnings and endings of growing lengths. Equality
of beginnings is monotone in their length, so a binary search over two fingerprints finds
how far the texts agree from the start, and likewise from the end. It also keeps the smallest
hashes among all spans of a fixed length: two texts that share a part keep the same ones of it,
wherever it stands, so their common share estimates how much of the texts is the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from sylva.llm.common import sliced

PRIME = (1 << 31) - 1
BASES = (911_382_323, 972_663_749)
DIGITS = 5  # hexadecimal digits kept of each sampled hash
SPAN = 24  # code points of the spans that are compared wherever they stand: about five words
KEPT_SPANS = 64
LENGTHS = sorted({round(4 * 2 ** (j / 4)) for j in range(124)})  # sampled lengths, a fifth apart


class Powers:
    """Powers of a base and of its inverse, as far as the longest text so far needs them."""

    def __init__(self, base: int) -> None:
        self.tables = [(b, np.ones(1, np.uint64)) for b in (base, pow(base, -1, PRIME))]

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        while len(self.tables[0][1]) <= n:
            size = len(self.tables[0][1])
            self.tables = [(b, np.concatenate([t, t * np.uint64(pow(b, size, PRIME)) % PRIME])) for b, t in self.tables]
        return self.tables[0][1], self.tables[1][1]


class PrefixHashes:
    """Hashes of all prefixes of a text; ``span`` compares any two spans of any texts."""

    def __init__(self, text: str, powers: Powers) -> None:
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
        up, self.down = powers.upto(len(points))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(points * up[: len(points)] % PRIME) % PRIME])

    def span(self, start: np.ndarray | int, end: np.ndarray | int) -> np.ndarray:
        return (self.sums[end] + np.uint64(PRIME) - self.sums[start]) % PRIME * self.down[start] % PRIME


def fingerprint(text: str | None, powers: tuple[Powers, ...]) -> str:
    """Length, hash of the whole text, hashes of its beginnings and endings, and its smallest span hashes.

    A null text counts as empty. A text shorter than ``SPAN`` is its own only span.
    """
    text = text or ""
    n = len(text)
    first, second = (PrefixHashes(text, p) for p in powers)
    lengths = np.array(LENGTHS[: np.searchsorted(LENGTHS, n, side="right")], np.int64)
    kept = np.concatenate([first.span(np.zeros_like(lengths), lengths), first.span(n - lengths, np.full_like(lengths, n))])
    samples = "".join(f"{int(h) & (1 << 4 * DIGITS) - 1:0{DIGITS}x}" for h in kept)
    spans = smallest_spans(first, n).astype(">u4").tobytes().hex()
    return f"{n}-{int(first.span(0, n)):08x}{int(second.span(0, n)):08x}-{samples}-{spans}"


def smallest_spans(hashes: PrefixHashes, n: int) -> np.ndarray:
    """The ``KEPT_SPANS`` smallest distinct hashes among all spans of ``SPAN`` code points, ascending."""
    starts = np.arange(max(n - SPAN, 0) + 1)
    found = np.sort(hashes.span(starts, np.minimum(starts + SPAN, n)).astype(np.uint32))
    return found[np.concatenate([[True], found[1:] != found[:-1]])][:KEPT_SPANS]


def likeness(one: str, other: str) -> float:
    """How much of two texts is the same, from 0 to 1; 1 for equal texts.

    The greater of two shares: that of the longer text up to which both agree from the start and
    from the end (at most a fifth too low), and the estimated share of common spans among all.
    """
    (n, whole, ends, spans), (m, same, other_ends, other_spans) = one.split("-"), other.split("-")
    if (n, whole) == (m, same):
        return 1.0
    if "0" in (n, m):
        return 0.0
    return max(_common_ends(int(n), int(m), ends, other_ends), _common_spans(spans, other_spans))


def _common_ends(n: int, m: int, a: str, b: str) -> float:
    total = 0
    for begin_a, begin_b in ((0, 0), (len(a) // 2, len(b) // 2)):
        low, high = 0, min(len(a), len(b)) // 2 // DIGITS
        while low < high:  # the most sampled lengths up to which the hashes agree
            at = (low + high) // 2 * DIGITS
            if a[begin_a + at : begin_a + at + DIGITS] == b[begin_b + at : begin_b + at + DIGITS]:
                low = at // DIGITS + 1
            else:
                high = at // DIGITS
        total += LENGTHS[low - 1] if low else 0
    return min(total, n, m) / max(n, m)


def _common_spans(one: str, other: str) -> float:
    """Share of the smallest hashes of both texts together that both texts hold."""
    a, b = ({s[i : i + 8] for i in range(0, len(s), 8)} for s in (one, other))
    smallest = sorted(a | b)[:KEPT_SPANS]
    return sum(h in a and h in b for h in smallest) / len(smallest)


def with_fingerprints(texts: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace text columns by their fingerprints; ``columns`` maps each to the new column's name."""
    others = [c for c in texts.columns if c not in columns]
    schema = texts.select(*others, *(F.lit("").alias(name) for name in columns.values())).schema

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = tuple(map(Powers, BASES))
        # Texts that stand beside each other, in a row or in the next one, are often equal.
        hashed_once = lru_cache(2 * len(columns))(lambda text: fingerprint(text, powers))
        for batch in sliced(batches):
            texts = zip(*(batch.column(c) for c in columns), strict=True)
            prints = [[hashed_once(t.as_py()) for t in row] for row in texts]
            found = [pa.array([row[i] for row in prints], pa.string()) for i in range(len(columns))]
            yield pa.RecordBatch.from_arrays([*map(batch.column, others), *found], schema.names)

    return texts.select(*others, *columns).mapInArrow(hashed, schema)


@F.pandas_udf(DoubleType())
def fingerprint_likeness(one: pd.Series, other: pd.Series) -> pd.Series:
    """``likeness`` of two fingerprint columns."""
    return pd.Series([likeness(a, b) for a, b in zip(one, other, strict=True)], dtype="float64")
