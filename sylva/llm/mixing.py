"""Mix document sources to target weights.

Source targets follow the weights, up to a number of passes over each source. Targets are
handed out in equal blocks of words by highest quotients (Sainte-Lague), and every
source's blocks are spread over shards of its documents in proportion to their size.
Within a shard, documents stand in a seeded order: the quota takes whole passes over them
and then the first blocks once more. At most one document per source and shard is cut.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sylva.llm.common import stored

WORD = r"[^\x20\x09-\x0D]+"


def capped_targets(sizes: Sequence[float], weights: Sequence[float], total: float, passes: float) -> list[float]:
    """Split ``total`` by weight; what exceeds ``passes`` times a size is shared out again among the others."""
    targets, open_sources, left = [0.0] * len(sizes), set(range(len(sizes))), float(total)
    while open_sources:
        unit = left / sum(weights[i] for i in open_sources)
        full = {i for i in open_sources if unit * weights[i] >= passes * sizes[i]}
        for i in full or open_sources:
            targets[i] = float(passes * sizes[i]) if full else unit * weights[i]
            left -= targets[i]
        open_sources = open_sources - full if full else set()
    return targets


def block_quotas(targets: Sequence[float], blocks: int) -> list[int]:
    """Hand out ``blocks`` one by one to the highest quotient ``target / (2 * received + 1)``."""
    total = sum(targets)
    if not total or not blocks:
        return [0] * len(targets)
    # A divisor above total / blocks hands out most blocks at once, in the same way.
    divisor, quotas = total / blocks, [blocks + 1]
    while sum(quotas) > blocks:
        divisor *= 1 + len(targets) / blocks
        quotas = [int(t / divisor + 0.5) for t in targets]
    queue = [(-t / (2 * q + 1), i) for i, (t, q) in enumerate(zip(targets, quotas, strict=True)) if t]
    heapq.heapify(queue)
    for _ in range(blocks - sum(quotas)):
        i = queue[0][1]
        quotas[i] += 1
        heapq.heapreplace(queue, (-targets[i] / (2 * quotas[i] + 1), i))
    return quotas


def mix_sources(
    documents: DataFrame,
    weights: Sequence[float],
    passes: int = 3,
    block_words: int = 32,
    shard_rows: int = 20_000,
    seed: int = 0,
    key: str = "doc_id",
) -> DataFrame:
    """How many words a mix as large as ``documents`` takes from each document.

    ``documents`` has ``doc_id``, ``source`` and ``text``. ``weights`` belong to the sources
    in code-point order, null last, and repeat. Returns ``key`` (a column that tells rows
    apart where ids repeat or are null), ``size`` (its words; 0
    for a null text), ``source_size``, ``target`` (its source's words in the mix) and
    ``taken``, up to ``passes`` times its size: whole copies, then the document's first
    words. The order depends on ids and texts, not on ``key``: the same input, weights and
    seed give the same mix. Source totals, one row per source, go through the driver.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")
    content = F.xxhash64("text").alias("content")
    sized = stored(documents.select(F.col(key).alias("key"), "doc_id", "source", size, content), "sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("words"), F.count("*").alias("n")).collect()
    totals.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    words = [r["words"] for r in totals]
    targets = capped_targets(words, [weights[i % len(weights)] for i in range(len(words))], sum(words), passes)
    quotas = block_quotas(targets, round(sum(words) / block_words))
    # Every shard cuts its quota to whole blocks, so a source has no more shards than its own rows need.
    rows = [(r["source"], w, t, q, -(-r["n"] // shard_rows)) for r, w, t, q in zip(totals, words, targets, quotas, strict=True)]
    sources = documents.sparkSession.createDataFrame(rows, "source string, source_size long, target double, blocks long, shards long")
    sources = F.broadcast(sources.withColumnRenamed("source", "of"))

    def place(seed: int) -> Column:
        """A seeded number per id; rows without an id are told apart by their texts."""
        return F.when(F.col("doc_id").isNull(), F.xxhash64("content", F.lit(seed))).otherwise(F.xxhash64("doc_id", F.lit(seed)))

    sized = sized.join(F.broadcast(sources.select("of", "shards")), F.col("source").eqNullSafe(F.col("of")))
    sized = sized.withColumn("shard", F.pmod(place(seed), F.col("shards"))).drop("of", "shards")
    shared = sized.groupBy("source", "shard").agg(F.sum("size").alias("shard_size")).join(sources, F.col("source").eqNullSafe(F.col("of")))
    upto = F.sum("shard_size").over(Window.partitionBy("source").orderBy("shard"))

    def blocks(position: Column) -> Column:
        return F.round(F.col("blocks") * position / F.greatest("source_size", F.lit(1)))

    quota = (blocks(upto) - blocks(upto - F.col("shard_size"))) * block_words
    quota = F.least(quota, F.col("shard_size") * passes).cast("long").alias("quota")
    shared = shared.select(F.col("source").alias("of"), F.col("shard").alias("at"), "shard_size", "source_size", "target", quota)

    order = Window.partitionBy("source", "shard").orderBy(place(seed + 1), "doc_id", "size", "content")
    end = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = sized.withColumn("begin", end - F.col("size"))
    placed = placed.join(shared, F.col("source").eqNullSafe(F.col("of")) & (F.col("shard") == F.col("at")))
    whole = F.floor(F.col("quota") / F.greatest("shard_size", F.lit(1)))
    part = F.least(F.greatest(F.col("quota") - whole * F.col("shard_size") - F.col("begin"), F.lit(0)), F.col("size"))
    return placed.select(F.col("key").alias(key), "size", "source_size", "target", (whole * F.col("size") + part).cast("long").alias("taken"))


def mixed_texts(documents: DataFrame, mix: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents that ``mix`` takes: one row per copy, the last one cut after its last taken word.

    ``key`` names a column of both that is unique and never null. Documents without taken words are left out.
    All columns of ``documents`` stay, whatever their names.
    """
    taken = mix.where("taken > 0").select(F.col(key).alias("key"), "size", "taken")
    rows = documents.select(F.struct("*").alias("document"))
    text = F.col("document.text")
    first_words = F.concat(F.lit(r"^(?:[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++){"), F.expr("taken % size"), F.lit("}+"))
    part = F.when(F.expr("taken % size > 0"), F.array(F.regexp_substr(text, first_words))).otherwise(F.array().cast("array<string>"))
    copies = F.concat(F.array_repeat(text, F.expr("int(taken div size)")), part)
    mixed = rows.join(taken, F.col("document")[key] == F.col("key")).select("document", F.explode(copies).alias("mixed"))
    return mixed.select(*((F.col("mixed") if c == "text" else F.col("document")[c]).alias(c) for c in documents.columns))
