"""Near-duplicate documents by MinHash candidates and sequential Bayesian verification.

1. Every text becomes its set of word shingles and a signature of MinHash values.
   Documents with equal sets form one class, which its smallest id represents.
2. Classes that agree on a band of signature values share a bucket. Each bucket's
   smallest member is its pivot, and every other member is a candidate with it: as many
   pairs as members, however large the bucket.
3. A candidate's signatures are compared batch by batch. The pair is dropped once the
   posterior probability that its similarity reaches the threshold falls below the
   allowed miss probability. Survivors are verified on the full shingle sets.
4. Linked classes form components. Buckets that still hold several components have all
   their pairs across components compared in the same way, in blocks of bounded size, so
   no link is lost to step 2; components joined by these links merge.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylva.llm.common import LOWER_ASCII, WordHashes, fixed_rows, mixed, row_groups, rows_with_ids, sliced, stored, utf8_bytes
from sylva.llm.graph import connected_components

HASHES = 768  # MinHash values of a signature, one byte of each is kept
BANDS, BAND_ROWS = 32, 4  # at similarity 0.75, a pair misses all bands with probability 5e-6
BATCH = 64  # values compared between two looks at the posterior
BLOCK = 2048  # members of a bucket that one task compares with as many others

_SEEDS = np.random.default_rng(20).integers(1, 2**32, (2, HASHES), dtype=np.uint32) | np.array([[0], [1]], np.uint32)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_hashes(text: bytes, words_each: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``words_each`` words in a UTF-8 text.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A shorter
    text is one shingle, a text without words none.
    """
    words = text.translate(LOWER_ASCII).split()
    each = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(words_each, len(words))
    if not width:
        return each
    total = each[: len(words) - width + 1] + np.uint64(width)
    for k in range(1, width):
        total = total * _MULTIPLIER + each[k : len(words) - width + 1 + k]
    return np.unique(mixed(total))


def minhash(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a non-empty shingle set."""
    low = shingles.astype(np.uint32)[:, None]
    best = np.full(HASHES, 2**32 - 1, np.uint32)
    for start in range(0, len(low), 128):
        best = np.minimum(best, ((low[start : start + 128] ^ _SEEDS[0]) * _SEEDS[1]).min(axis=0))
    return best


def similarity_classes(
    documents: DataFrame, words_each: int = 5, similarity: float = 0.75, miss: float = 1e-4
) -> DataFrame:
    """Component of near duplicates of every document.

    ``documents`` has a unique ``doc_id`` and a ``text``; other columns are ignored. Two
    documents are linked when the Jaccard similarity of their shingle sets is at least
    ``similarity``. ``miss`` is the posterior probability below which a candidate is
    dropped unverified. Returns ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest id reachable over links. Null, empty and blank texts have no shingles and
    stay alone; equal texts always meet; an empty table gives an empty table.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in sliced(batches):
            sizes, keys, bands, sketches = [], [], [], []
            for text in _texts(batch.column("text")):
                shingles = shingle_hashes(text, words_each, hashes)
                sizes.append(len(shingles))
                keys.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                if len(shingles):
                    values = minhash(shingles)
                    bands.append(_band_keys(values))
                    sketches.append((mixed(values.astype(np.uint64)) >> np.uint64(56)).astype(np.uint8).tobytes())
                else:
                    bands.append([])
                    sketches.append(b"")
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary())]
            columns += [pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_key", "bands", "sketch"])

    schema = "doc_id long, n_shingles long, set_key binary, bands array<long>, sketch binary"
    signed = stored(texts.mapInArrow(signatures, schema), "signatures")

    classes = signed.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("class"), F.first("bands").alias("bands"))
    members = classes.select("class", F.explode("bands").alias("bucket"))
    buckets = members.groupBy("bucket").agg(F.min("class").alias("pivot"), F.count("*").alias("size")).where("size > 1")
    members = stored(members.join(buckets, "bucket"), "buckets")
    involved = members.select(F.col("class").alias("doc_id")).distinct()
    sketches = stored(rows_with_ids(signed.select("doc_id", "bands", "sketch"), involved, "doc_id"), "sketches")

    candidates = members.where("class > pivot").select(F.col("pivot").alias("a"), F.col("class").alias("b")).distinct()
    survivors = stored(_likely(candidates, sketches, similarity, miss), "candidates")
    links = _verified(survivors, texts, words_each, similarity)
    component = stored(connected_components(links), "components")

    candidates = stored(_across(members, component, sketches, similarity, miss), "candidates")
    links = _verified(candidates.select("a", "b"), texts, words_each, similarity)
    ends = component.select(F.col("node").alias("class"), "component")
    for end in ("a", "b"):
        links = links.join(ends.toDF(end, f"{end}_component"), end, "left")
    merged = connected_components(
        links.select(F.coalesce("a_component", "a").alias("a"), F.coalesce("b_component", "b").alias("b"))
    ).toDF("component", "merged")

    first = signed.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("class"))
    first = first.join(ends, "class", "left").withColumn("component", F.coalesce("component", "class"))
    first = first.join(merged, "component", "left").select("set_key", F.coalesce("merged", "component").alias("component_id"))
    result = signed.select("doc_id", "n_shingles", "set_key").join(first, "set_key", "left")
    return result.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _texts(column: pa.Array) -> Iterator[bytes]:
    data, offsets = utf8_bytes(column)
    return (data[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True))


def _band_keys(values: np.ndarray) -> np.ndarray:
    """One bucket number per band: documents with equal values in a band get equal numbers."""
    rows = values[: BANDS * BAND_ROWS].astype(np.uint64).reshape(BANDS, BAND_ROWS)
    key = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in rows.T:
        key = mixed(key * _MULTIPLIER + column)
    return key.view(np.int64)


def least_matches(similarity: float, miss: float) -> list[int]:
    """Per number of batches compared, the fewest equal values that keep a pair.

    With fewer, the posterior probability of reaching ``similarity`` is below ``miss``
    under a uniform prior. Unequal minima still agree in the byte kept once in 256 times.
    """
    grid = (np.arange(4000) + 0.5) / 4000
    equal = grid + (1 - grid) / 256
    least = []
    for n in range(BATCH, HASHES + 1, BATCH):
        m = np.arange(n + 1)[:, None]
        log = m * np.log(equal) + (n - m) * np.log1p(-equal)
        weight = np.exp(log - log.max(axis=1, keepdims=True))
        reaches = weight[:, grid >= similarity].sum(axis=1) / weight.sum(axis=1)
        least.append(int(np.argmax(reaches >= miss)))
    return least


def _surviving(a: np.ndarray, b: np.ndarray, left: np.ndarray, right: np.ndarray, least: list[int]) -> np.ndarray:
    """Which pairs (rows ``left[i]`` of ``a`` and ``right[i]`` of ``b``) no batch rules out."""
    kept, equal = np.arange(len(left)), np.zeros(len(left), np.int64)
    for k, fewest in enumerate(least):
        part = slice(k * BATCH, (k + 1) * BATCH)
        equal = equal + (a[left[kept], part] == b[right[kept], part]).sum(axis=1)
        kept, equal = kept[equal >= fewest], equal[equal >= fewest]
    return kept


def _likely(pairs: DataFrame, sketches: DataFrame, similarity: float, miss: float) -> DataFrame:
    least = least_matches(similarity, miss)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = fixed_rows(batch.column("sketch_a"), np.uint8), fixed_rows(batch.column("sketch_b"), np.uint8)
            every = np.arange(batch.num_rows)
            kept = pa.array(_surviving(a, b, every, every, least)) if len(every) else pa.array([], pa.int64())
            yield batch.select(["a", "b"]).take(kept)

    for end in ("a", "b"):
        pairs = pairs.join(sketches.select(F.col("doc_id").alias(end), F.col("sketch").alias(f"sketch_{end}")), end)
    return pairs.select("a", "b", "sketch_a", "sketch_b").mapInArrow(compare, "a long, b long")


def _verified(pairs: DataFrame, texts: DataFrame, words_each: int, similarity: float) -> DataFrame:
    """The pairs whose full shingle sets reach the similarity."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, held = WordHashes(), (None, None)
        for batch in sliced(batches):
            kept = []
            ids = batch.column("a").to_pylist()
            for row, (one, a, b) in enumerate(zip(ids, _texts(batch.column("text_a")), _texts(batch.column("text_b")), strict=True)):
                if held[0] != one:
                    held = one, shingle_hashes(a, words_each, hashes)
                other = shingle_hashes(b, words_each, hashes)
                common = len(np.intersect1d(held[1], other, assume_unique=True))
                if common >= similarity * (len(held[1]) + len(other) - common) - 1e-9:
                    kept.append(row)
            yield batch.select(["a", "b"]).take(pa.array(kept, pa.int64()))

    involved = pairs.select("a").union(pairs.select("b")).toDF("doc_id").distinct()
    texts = stored(rows_with_ids(texts, involved, "doc_id"), "texts")
    for end in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("doc_id").alias(end), F.col("text").alias(f"text_{end}")), end)
    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def _across(members: DataFrame, component: DataFrame, sketches: DataFrame, similarity: float, miss: float) -> DataFrame:
    """Likely pairs of different components in one bucket, each pair once.

    A bucket's members are dealt into blocks, and a task gets two blocks at a time.
    """
    least = least_matches(similarity, miss)
    members = members.select("bucket", "class").join(component.withColumnRenamed("node", "class"), "class", "left")
    members = members.withColumn("component", F.coalesce("component", "class"))
    mixed_buckets = members.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("component").alias("low"), F.max("component").alias("high")
    )
    blocks = F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks")
    members = members.join(mixed_buckets.where("low < high").select("bucket", blocks), "bucket")
    members = members.withColumn("block", F.expr("pmod(xxhash64(class), blocks)").cast("int"))
    members = members.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    members = members.select(
        "bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "component", "class"
    ).join(sketches.withColumnRenamed("doc_id", "class"), "class")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in row_groups(batches, ["bucket", "low", "high"]):
            ids, part, block = (group.column(c).to_numpy() for c in ("class", "component", "block"))
            bands = np.stack(group.column("bands").to_numpy(zero_copy_only=False))
            sketch = fixed_rows(group.column("sketch"), np.uint8)
            bucket, within = group.column("bucket")[0].as_py(), group.column("low")[0] == group.column("high")[0]
            for i in range(len(ids)):
                j = np.flatnonzero((part != part[i]) & (ids > ids[i]) & (within | (block != block[i])))
                j = j[_surviving(sketch, sketch, np.full(len(j), i), j, least)]
                if len(j):  # a pair belongs to the first bucket that it shares
                    j = j[bands[i][(bands[i] == bands[j]).argmax(axis=1)] == bucket]
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(j), ids[i])), pa.array(ids[j])], ["a", "b"])

    by = ["bucket", "low", "high"]
    return members.repartition(*by).sortWithinPartitions(*by).mapInArrow(compare, "a long, b long")
