"""Chance gains drawn on counts, against shuffling the labels of single rows."""

import math
import random
from collections import Counter

import pytest

from sylva.plans import chance


def gain(values, labels):
    def bits(counts):
        return sum(n * math.log2(n) for n in counts.values())

    n = len(labels)
    return max(0.0, (n * math.log2(n) - bits(Counter(labels)) - bits(Counter(values)) + bits(Counter(zip(values, labels, strict=True)))) / n)


@pytest.mark.parametrize("per_leaf", [500, 4])  # one leaf per attribute, and a tree of many
def test_gain_by_chance(spark, monkeypatch, per_leaf):
    monkeypatch.setattr(chance, "VALUES_PER_LEAF", per_leaf)
    rng = random.Random(3)
    labels = [rng.random() < 0.4 for _ in range(300)]
    columns = {
        "noise": [rng.choice("ab") for _ in labels],
        "hint": [str(x or rng.random() < 0.8) for x in labels],
        "id": [str(rng.randrange(90)) for _ in labels],
        "one": [None for _ in labels],
    }
    rows = []
    for i, (name, values) in enumerate(columns.items()):
        true = Counter(v for v, x in zip(values, labels, strict=True) if x)
        rows += [(name, i, v, n, true[v]) for v, n in Counter(values).items()]
    df = spark.createDataFrame(rows, "attribute string, position int, value string, n_rows long, n_true long")
    got = {r["attribute"]: r for r in chance.gain_by_chance(df).collect()}
    assert got.keys() == columns.keys()
    for name, values in columns.items():
        real, dealt = gain(values, labels), []
        for _ in range(2000):
            rng.shuffle(shuffled := list(labels))
            dealt.append(gain(values, shuffled))
        mean, p = sum(dealt) / len(dealt), sum(round(d, 9) >= round(real, 9) for d in dealt) / len(dealt)
        assert abs(got[name]["gain"] - real) < 1e-9
        assert abs(got[name]["chance_gain"] - mean) <= 0.2 * mean + 1e-9
        assert abs(got[name]["p_value"] - p) <= 0.002 + 6 * math.sqrt(p * (1 - p) / 2000)
    assert tuple(got["one"])[2:] == (0.0, 0.0, 1.0)
    assert sorted(map(tuple, chance.gain_by_chance(df).collect())) == sorted(map(tuple, got.values()))


def test_large_draws_stay_within_bounds():
    rng = chance.np.random.default_rng(1)
    drawn = chance.split_positives(rng, 10**10, 5, chance.np.full(1000, 10**6))
    assert drawn.min() >= 10**6 - 5 and drawn.max() <= 10**6
