"""Stages of the corpus pipeline on made-up rows."""

import random
from collections import Counter

import corpus_pipeline


def test_repeated_and_null_ids(spark):
    def text(i):
        return " ".join(f"w{i}x{k}" for k in range(20 + i % 7))

    rows = [(i, text(i), "ab"[i % 2]) for i in range(40)]
    unnamed = [(None, text(i), "ab"[i % 2]) for i in range(100, 110)]
    again = [(None, text(3), "b"), (90, text(4), "a"), (5, text(500), "b")]
    docs = spark.createDataFrame(rows + rows[:30] + unnamed + unnamed[:5] + again, "doc_id long, text string, source string").repartition(5)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert Counter(map(tuple, kept.collect())) == Counter(rows + unnamed + again[2:])

    landed_twice = docs.selectExpr("*", "length(text) as n_chars")
    words = docs.selectExpr("sum(size(split(text, ' ')))").first()[0]
    mixed = corpus_pipeline.mix(spark, landed_twice, "").collect()
    times = Counter(r["text"] for r in mixed)
    given = Counter(r["text"] for r in docs.collect())
    assert all(times[t] <= 3 * n for t, n in given.items())
    assert abs(sum(len(r["text"].split(" ")) for r in mixed) - words) <= 64
    assert any(r["doc_id"] is None for r in mixed)


def test_whole_pipeline_on_odd_columns(spark, scratch):
    """Nulls, repeated rows and columns named like those that the stages make."""
    rng = random.Random(8)

    def text(i):
        if i % 5 == 0:
            return " ".join(rng.choices(["%%x", "!!y", "||", "@@"], k=80))  # made up: what the labels call bad
        return f"Plain words number {i} to someone{i}@example.com " + " ".join(f"word{rng.randrange(10**5)}" for _ in range(60))

    texts = [text(i) for i in range(300)]
    rows = [(i, t, "ab"[i % 2], 5, i, "p", 1.0, "s", i % 2) for i, t in enumerate(texts)]
    rows += rows[:40] + [(None, texts[1], None, None, None, None, None, None, None), (None, None, "a", 1, 1, "x", 2.0, "y", 1)]
    names = "doc_id long, text string, source string, size int, place long, row_key string, quality double, spans string, taken int"
    spark.createDataFrame(rows, names).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(300)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")

    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        docs.write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        assert docs.columns == [n.split()[0] for n in names.split(", ")]
        kept[name] = docs.collect()
    good = [r["doc_id"] for r in kept["quality classifier"] if r["text"] is not None]
    assert sum(i is not None and i % 5 > 0 for i in good) >= 260 and sum(i is not None and i % 5 == 0 for i in good) <= 6
    assert max(Counter(r["text"] for r in kept["near-duplicate removal"] if r["text"]).values()) == 1
    assert all("@example" not in (r["text"] or "") and r["place"] == r["doc_id"] for r in kept["personal data"] if r["doc_id"] is not None)
    packed = corpus_pipeline.run(spark, scratch).collect()
    assert {r["length"] > 0 for r in packed} == {True} and len(packed) >= 200
