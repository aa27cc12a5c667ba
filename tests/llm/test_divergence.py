"""The divergence audit against plain Python with whole numbers."""

import random
from collections import Counter

import pytest

from sylva.llm import divergence, queries
from sylva.llm.common import read_columns
from tests.llm import brute


def test_transducer_gives_places_and_terms():
    rng = random.Random(2)
    terms = sorted({bytes(rng.choices(b"abc\xc3\xff", k=rng.randint(1, 7))) for _ in range(3000)} | {b"x" * 5000})
    built = divergence.build_transducer(terms)
    absent = [t + b"d" for t in terms] + [t[:-1] + b"e" for t in terms]
    assert built.places(terms).tolist() == list(range(len(terms))) and (built.places(absent) == -1).all()
    assert [built.term(i) for i in range(len(terms))] == terms
    assert len(divergence.build_transducer([a + b for a in (b"ab", b"cb", b"d") for b in (b"ing", b"s")]).final) == 6


def test_odd_rows(spark, monkeypatch):
    rng = random.Random(4)
    words = ["The", "a", "Ünder", "über", "x1y", "日本", "don't", "Ä", "zebra"]
    rows = [(" ".join(rng.choices(words, k=rng.randint(0, 30))), rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "", None, "ß"])) for _ in range(300)]
    rows += [(None, "en", "empty"), ("12 34 !", "en", "none"), ("alone", "xx", "one"), ("rare", "xx", "two"), (None, None, None)] + rows[:20]
    df = spark.createDataFrame([(*r, 1, "n") for r in rows], "text string, lang string, source string, total int, place string")
    expected = brute.divergence(rows, 30, 3)
    assert set(map(tuple, divergence.divergence_audit(df, top=3).collect())) == expected
    for name, value in (("SLICE_TERMS", 3), ("LOAD_BYTES", 1), ("CELLS", 12)):  # many slices, loads and stretches
        monkeypatch.setattr(divergence, name, value)
    got = Counter(map(tuple, divergence.divergence_audit(df, top=3).collect()))
    assert set(got) == expected and max(got.values()) == 1
    assert divergence.divergence_audit(df.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_tables(spark, data_root, folder):
    rows = [tuple(r) for r in read_columns(spark, f"{data_root}/{folder}", "documents", "text", "lang", "source").collect()]
    got = queries.source_divergence(spark, f"{data_root}/{folder}").collect()
    expected = brute.divergence(rows, 30, 50)
    assert len(got) == len(expected) and set(map(tuple, got)) == expected
