"""SimHash components against all pairs compared in plain Python."""

import random

import numpy as np
import pytest

from sylva.llm import queries
from sylva.llm.common import read_columns
from sylva.llm.graph import connected_components
from sylva.llm.simhash import block_masks, close_fingerprints, simhash_components
from tests.llm import brute


def test_odd_rows(spark):
    rng = random.Random(5)
    base = [f"w{rng.randrange(10**6)}" for _ in range(300)]
    rows = [(None, "no id"), (7, None), (8, ""), (9, " \t\n"), (3, "One two"), (4, "one\x0btwo"), (3, "other words of a row with the same id"), (None, "no id")]
    for i in range(10, 60):
        words = list(base)
        for _ in range(i % 4):
            words[rng.randrange(300)] = "x"
        rows.append((i, " ".join(words) + " É" * (i % 3)))
    df = spark.createDataFrame([(*r, "a", 1) for r in rows], "doc_id long, text string, fingerprint string, component int")
    got = [(r[0], f"{r[1] % 2**64:016x}", r[2]) for r in simhash_components(df).collect()]
    assert sorted(map(str, got)) == sorted(map(str, brute.simhash_components(rows)))
    assert simhash_components(df.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_tables(spark, data_root, folder):
    rows = [tuple(r) for r in read_columns(spark, f"{data_root}/{folder}", "documents", "doc_id", "text").collect()]
    got = queries.close_fingerprint_components(spark, f"{data_root}/{folder}").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, brute.simhash_components(rows)))


def test_links_connect_crowded_buckets(spark):
    rng = np.random.default_rng(1)
    centres = rng.integers(-(2**63), 2**63, 6)
    flips = np.bitwise_or.reduce(np.int64(1) << rng.integers(0, 20, (900, 4)), axis=1)
    values = np.unique(centres[np.arange(900) % 6] ^ flips)
    links = close_fingerprints(spark.createDataFrame([(int(v),) for v in values], "fingerprint long"), 4, part=50)
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    close = np.bitwise_count((values[:, None] ^ values[None]).view(np.uint64)) <= 4
    expected = brute.smallest_reachable(values.tolist(), np.argwhere(np.tril(close, -1)).tolist())
    assert [got.get(v, v) for v in values.tolist()] == expected


def test_close_pairs_share_a_mask():
    rng = random.Random(3)
    for fingerprints in (10, 10**6, 10**9, 10**12):
        masks = block_masks(fingerprints, 4)
        for _ in range(300):
            difference = sum({1 << rng.randrange(64) for _ in range(4)})
            assert any(not difference & m for m in masks)
