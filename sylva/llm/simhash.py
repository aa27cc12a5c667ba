"""Near-duplicate documents by SimHash fingerprints that share blocks of bits.

1. Every text becomes a 64-bit fingerprint: bit by bit, the majority among the hashes of
   its word shingles. Equal fingerprints form one class, however many documents have them.
2. Fingerprints are cut into blocks of bits. Two that differ in at most ``distance`` bits
   agree in all but ``distance`` of the blocks, so each fingerprint is listed once under
   every choice of that many equal blocks, and close pairs meet in a bucket.
3. Within a bucket all Hamming distances are computed, but only as many links are kept as
   connect what is close. Large buckets are compared part against part, so no task holds
   one whole. More blocks are used for more fingerprints, which keeps buckets small.
4. Linked fingerprints form components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylva.llm.common import LOWER_ASCII, row_groups, sliced, stored, utf8_bytes
from sylva.llm.graph import connected_components

BITS = 64
CROWD = 64  # fingerprints that may share a bucket by chance before more blocks are used
PART = 8192  # members of a bucket that one task compares with as many others


def simhash(text: bytes, words_each: int = 4, seed: int = 42) -> int:
    """The fingerprint of a UTF-8 text, as an unsigned number.

    Words are runs of anything but ASCII white space, with A-Z in lower case. Each run of
    ``words_each`` words, repeats included, is hashed with XXH64; a shorter text is one run.
    A bit is set when more than half of the hashes have it. Without words it is 0.
    """
    words = text.translate(LOWER_ASCII).split()
    if not words:
        return 0
    joined, width = b" ".join(words), min(words_each, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[: len(words) - width]]).tolist()
    hashed = (xxhash.xxh64_intdigest(joined[a:b], seed) for a, b in zip(starts, (ends[width - 1 :] - 1).tolist(), strict=True))
    hashes = np.fromiter(hashed, "<u8", len(starts))
    counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def simhash_components(documents: DataFrame, words_each: int = 4, distance: int = 4) -> DataFrame:
    """Fingerprint and component of every document.

    ``documents`` has a ``doc_id`` and a ``text``; other columns are ignored. Documents are
    linked when their fingerprints differ in at most ``distance`` bits. Returns one row per
    row: ``doc_id``, ``fingerprint`` (a long with the fingerprint's bits) and
    ``component_id``, the smallest id reachable over links. Null, empty and blank texts have
    fingerprint 0 and are linked like any other. Rows that repeat an id are judged by their
    own texts. Null ids are never the smallest; a component without any other id gets null.
    An empty table gives an empty table.
    """

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            data, offsets = utf8_bytes(batch.column("text"))
            found = [simhash(data[a:b].tobytes(), words_each) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            signed = np.array(found, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(signed)], ["doc_id", "fingerprint"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stored(texts.mapInArrow(fingerprints, "doc_id long, fingerprint long"), "fingerprints")
    classes = stored(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "classes")
    component = connected_components(close_fingerprints(classes.select("fingerprint"), distance))
    classes = classes.join(component.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    classes = classes.withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    return signed.join(classes.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def block_masks(fingerprints: int, distance: int) -> list[int]:
    """Masks over equal blocks: two fingerprints within ``distance`` agree under at least one.

    Blocks get narrower, and masks more, until no more than ``CROWD`` of so many random
    fingerprints are expected to agree under one mask.
    """
    blocks = distance + 1
    while fingerprints > CROWD * 2 ** (BITS // blocks * (blocks - distance)) and comb(blocks + 1, distance) <= 500:
        blocks += 1
    edges = [BITS * k // blocks for k in range(blocks + 1)]
    each = [(1 << b) - (1 << a) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    return [sum(chosen) for chosen in combinations(each, blocks - distance)]


def close_fingerprints(fingerprints: DataFrame, distance: int, part: int = PART) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``distance`` bits of each other.

    ``fingerprints`` has distinct values in its column ``fingerprint``. Of close pairs within a
    bucket only those are returned that join what was not connected yet.
    """
    masks = block_masks(fingerprints.count(), distance)
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    keys = [F.xxhash64(F.lit(k), F.col("fingerprint").bitwiseAND(F.lit(m))) for k, m in enumerate(signed)]
    members = fingerprints.select("fingerprint", F.explode(F.array(*keys)).alias("bucket"))
    parts = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    parts = parts.select("bucket", F.ceil(F.col("size") / part).cast("int").alias("parts"))
    members = members.join(parts, "bucket").withColumn("own", F.expr("cast(pmod(xxhash64(fingerprint, 1), parts) as int)"))
    others = F.expr("if(parts = 1, array(0), filter(sequence(0, parts - 1), x -> x <> own))")
    members = members.select("fingerprint", "bucket", "own", F.explode(others).alias("other"))
    members = members.select("fingerprint", "bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in row_groups(batches, ["bucket", "low", "high"]):
            links = connecting_links(group.column("fingerprint").to_numpy(), distance)
            if len(links):
                yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])

    by = ["bucket", "low", "high"]
    return members.repartition(*by).sortWithinPartitions(*by).mapInArrow(compare, "a long, b long")


def connecting_links(values: np.ndarray, distance: int) -> np.ndarray:
    """Pairs of ``values`` within ``distance`` bits: fewer than values, yet connecting all such pairs."""
    links, group = [], np.arange(len(values))
    for start in range(0, len(values), 256):
        rows, upto = values[start : start + 256], min(start + 256, len(values))
        near = np.bitwise_count((rows[:, None] ^ values[None, :upto]).view(np.uint64)) <= distance
        near &= np.arange(upto) < np.arange(start, upto)[:, None]
        for row in np.flatnonzero(near.any(axis=1)):
            met, at = np.unique(group[:upto][near[row]], return_index=True)
            links += [(values[start + row], values[np.flatnonzero(near[row])[k]]) for k in at]
            group[start + row] = met[0]
            if len(met) > 1:
                group[np.isin(group, met)] = met[0]
    return np.array(links, np.int64).reshape(-1, 2)
