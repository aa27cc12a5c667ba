"""Quartiles, cardinality estimates, splits and the missing-value report."""

import math
import random

import pytest
from pyspark.sql import functions as F

from sylva.jobs import reviews as R
from sylva.operators import quality as Q


def brute_quartiles(ws):
    ws = sorted(ws)
    n = len(ws)
    out = []
    for k in (1, 2, 3):
        out.append(next(w for w in ws if sum(1 for x in ws if x <= w) * 4 >= k * n))
    return out


@pytest.mark.parametrize("ws", [[5], [1, 2, 3], [3, 1, 2, 2], [1, 1, 1, 9, 9], list(range(1, 11)), [7] * 4 + [1] * 3])
def test_exact_quartiles_small(spark, ws):
    df = spark.createDataFrame([(w,) for w in ws], "w int")
    row = Q.exact_quartiles(df).first()
    assert [row["q1"], row["q2"], row["q3"]] == brute_quartiles(ws)


def test_exact_quartiles_random(spark):
    rng = random.Random(7)
    for n in (13, 101, 1000):
        ws = [rng.randint(1, 40) for _ in range(n)]
        row = Q.exact_quartiles(spark.createDataFrame([(w,) for w in ws], "w int")).first()
        assert [row["q1"], row["q2"], row["q3"]] == brute_quartiles(ws)


def test_approx_quartiles_rank_error(spark, sf001):
    lengths = Q.body_word_lengths(R.read_reviews(spark, sf001))
    ws = sorted(r["w"] for r in lengths.collect())
    row = Q.approx_quartiles(lengths).first()
    n = len(ws)
    for k, q in enumerate([row["q1"], row["q2"], row["q3"]], start=1):
        rank = sum(1 for w in ws if w <= q)
        assert abs(rank - k * n / 4) <= 0.01 * n or q == brute_quartiles(ws)[k - 1]


def test_approx_cardinality_within_five_percent(spark, sf001):
    reviews = R.read_reviews(spark, sf001)
    est = {r["column_name"]: r["approx_distinct"] for r in R.approx_attribute_cardinality(spark, sf001).collect()}
    exact = reviews.agg(*[F.count_distinct(c).alias(c) for c in est]).first().asDict()
    for c, n in exact.items():
        assert abs(est[c] - n) <= 0.05 * n, (c, est[c], n)


def test_random_split_share(spark, sf001):
    rows = R.random_train_test_split(spark, sf001).collect()
    n = len(rows)
    assert len({r["review_id"] for r in rows}) == n
    share = sum(r["split"] == "train" for r in rows) / n
    assert abs(share - 0.9) <= 4 * math.sqrt(0.09 / n)


def test_keyed_split_is_stable_across_versions(spark, sf001):
    feats = R.split_features(spark, sf001)
    assert feats.groupBy("review_id").agg(F.count_distinct("split").alias("k")).where("k > 1").count() == 0
