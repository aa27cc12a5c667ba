"""Periodic runs against a plain search of all periods."""

import random

from sylva.llm.periodic_runs import periodic_runs
from tests.llm import brute


def _texts(count: int) -> list[str]:
    """Made-up texts: random, periodic with errors, nested periods, and words of two letters that never settle."""
    rng, texts = random.Random(11), []
    for i in range(count):
        n, letters = rng.choice([1, 12, 60, 400]), rng.choice([1, 2, 3, 50])
        words = [f"w{rng.randrange(letters)}" for _ in range(n)]
        if i % 4 == 1:
            unit = words[: rng.randint(1, n)]
            words = (unit * n)[:n]
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(n)] = "x"
        elif i % 4 == 2:
            words = []
            while len(words) < n:
                words += (["a", "b", "c"][: rng.randint(1, 3)] * 60)[: rng.randint(1, 100)] + ["z"] * rng.randint(0, 1)
                words = words * rng.randint(1, 2)
        elif i % 4 == 3:
            one, two = ["a"], ["a", "b"]
            while len(two) < n:
                one, two = two, two + one
            words = two
        texts.append(rng.choice([" ", "\t", " \n "]).join(words))
    return texts


def test_all_runs_of_whole_texts(spark):
    texts = [None, "", " \t", *_texts(240), "é " * 30 + "É", " ".join(f"v{i % 40_000}" for i in range(90_000))]
    rows = [(i % 200, text, "old", i) for i, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id int, text string, runs string, start int").repartition(3)
    got = {r["start"]: r for r in periodic_runs(df).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts[:-1]):
        words = brute.WORDS.findall(text or "")
        runs = [r for r in brute.word_runs(words) if r[1] - r[0] >= 12]
        assert [tuple(r) for r in got[i]["runs"]] == sorted((a, b - a, p) for a, b, p in runs), text
        assert got[i]["collapsed"] == brute.collapsed(words, runs)
    last = got[len(texts) - 1]
    assert [tuple(r) for r in last["runs"]] == [(0, 90_000, 40_000)] and last["collapsed"].count(" ") == 39_999
    assert periodic_runs(df.limit(0)).count() == 0
