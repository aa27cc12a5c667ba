"""Nearest vectors by inner product, with a vantage-point tree per shard.

Vectors get one more coordinate that gives all of them the same length. The largest inner
product is then the smallest Euclidean distance, so the triangle inequality can rule out
whole branches: a branch is skipped when every vector in it is farther than the worst hit
so far, divided by a relaxation factor. Factor 1 is exact; larger ones skip more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sylva.llm.common import row_groups

LEAF = 512
_SLACK = 1e-6  # distances are square roots of rounded numbers


class VantageTree:
    """A vantage-point tree over the rows of ``vectors``, which are in ascending order of id."""

    def __init__(self, vectors: np.ndarray, seed: int = 0) -> None:
        self.vectors = vectors
        squares = (vectors * vectors).sum(axis=1)
        self.reach = squares.max(initial=0.0)
        self.points = np.hstack([vectors, np.sqrt(np.maximum(self.reach - squares, 0))[:, None]])
        self.rng = np.random.default_rng(seed)
        self.root = self._grown(np.arange(len(vectors)))

    def _grown(self, rows: np.ndarray) -> tuple | np.ndarray:
        if len(rows) <= LEAF:
            return rows
        vantage = self.points[self.rng.choice(rows)]
        distance = np.sqrt(((self.points[rows] - vantage) ** 2).sum(axis=1))
        radius = float(np.median(distance))
        near = distance <= radius
        if near.all():  # many equal vectors
            near = distance < radius
            if not near.any():
                return rows
            radius = float(distance[near].max())
        far = float(distance[~near].min())
        return vantage, radius, far, self._grown(rows[near]), self._grown(rows[~near])

    def search(self, queries: np.ndarray, own: np.ndarray, k: int, factor: float = 1.0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query row, vector row and inner product of the ``k`` best of every query; ``own`` is the row it skips (or -1).

        Ties go to the smaller row.
        """
        best = np.full((len(queries), k), -np.inf)
        extended = np.hstack([queries, np.zeros((len(queries), 1))])
        squares, hits = (queries * queries).sum(axis=1), []

        def visit(node: tuple | np.ndarray, active: np.ndarray) -> None:
            if not len(active):
                return
            if isinstance(node, np.ndarray):
                hits.append(self._scored(node, queries, own, active, best))
                return
            vantage, radius, far, inside, outside = node
            distance = np.sqrt(((extended[active] - vantage) ** 2).sum(axis=1))
            inner_first = distance <= (radius + far) / 2
            for first, second, group in ((inside, outside, inner_first), (outside, inside, ~inner_first)):
                visit(first, active[group])
                rows = active[group]
                worst = np.sqrt(np.maximum(squares[rows] + self.reach - 2 * best[rows].min(axis=1), 0))
                least = far - distance[group] if second is outside else distance[group] - radius
                visit(second, rows[least <= worst / factor + _SLACK])

        visit(self.root, np.arange(len(queries)))
        if not hits:
            return np.empty(0, int), np.empty(0, int), np.empty(0)
        query, row, score = (np.concatenate(c) for c in zip(*hits, strict=True))
        order = np.lexsort((row, -score, query))
        query, row, score = query[order], row[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        return query[rank < k], row[rank < k], score[rank < k]

    def _scored(self, rows: np.ndarray, queries: np.ndarray, own: np.ndarray, active: np.ndarray, best: np.ndarray):
        # Unlike a matrix product, this sums every pair in the same order: equal vectors tie.
        score = np.einsum("ij,kj->ik", queries[active], self.vectors[rows])
        score[rows[None, :] == own[active][:, None]] = -np.inf
        k = best.shape[1]
        good = (score >= best[active].min(axis=1)[:, None]) & (score > -np.inf)
        for i in np.flatnonzero(good.sum(axis=1) > k):  # rows ascend, so a stable order keeps the smaller of equals
            kept = np.argsort(-score[i], kind="stable")[:k]
            good[i] &= np.isin(np.arange(len(rows)), kept)
        both = np.hstack([best[active], np.where(good, score, -np.inf)])
        best[active] = np.partition(both, both.shape[1] - k, axis=1)[:, -k:]
        query, column = np.nonzero(good)
        return active[query], rows[column], score[query, column]


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = 20, factor: float = 1.0, shard_rows: int = 20_000, block_queries: int = 5_000
) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query, nearest first.

    Both tables have ``vec_id`` and ``embedding`` (numbers, equally many). A query never finds
    its own id; ties go to the smaller id. Null, empty or zero vectors and vectors with null or
    non-finite components take no part. Each shard of vectors meets each block of queries in one
    task of bounded size. Returns ``query_id``, ``rank``, ``vec_id`` and ``score``.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = whole & F.exists("embedding", lambda x: x != 0)
    vectors, queries = (t.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where(usable) for t in (vectors, queries))
    shards, blocks = max(1, -(-vectors.count() // shard_rows)), max(1, -(-queries.count() // block_queries))

    def dealt(table: DataFrame, own: str, parts: int, other: str, others: int, is_query: bool) -> DataFrame:
        table = table.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"))
        table = table.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))
        return table.select("shard", "block", F.lit(is_query).alias("is_query"), "vec_id", F.col("embedding").cast("array<double>").alias("embedding"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in row_groups(batches, ["shard", "block"]):
            ids, is_query = group.column("vec_id").to_numpy(), group.column("is_query").to_numpy(zero_copy_only=False)
            points = np.stack(group.column("embedding").to_numpy(zero_copy_only=False))
            known, asked = ids[~is_query], ids[is_query]
            if len(known) and len(asked):
                at = np.minimum(np.searchsorted(known, asked), len(known) - 1)
                own = np.where(known[at] == asked, at, -1)
                query, row, score = VantageTree(points[~is_query]).search(points[is_query], own, k, factor)
                columns = [pa.array(asked[query]), pa.array(known[row]), pa.array(score)]
                yield pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])

    both = dealt(vectors, "shard", shards, "block", blocks, False).union(dealt(queries, "block", blocks, "shard", shards, True).select("shard", "block", "is_query", "vec_id", "embedding"))
    both = both.repartition("shard", "block").sortWithinPartitions("shard", "block", "is_query", "vec_id")
    found = both.mapInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
