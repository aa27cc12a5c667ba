"""Rankings of attributes, words, values and reviews, against plain Python over the same reviews."""

import math
from collections import Counter, defaultdict

from sylva.jobs import rankings
from sylva.operators.frequent import frequent_values
from sylva.sources.tables import REVIEW_FILE_COLUMNS, read_reviews
from tests.test_raw_values import case, impurity, read_int
from tests.test_selection import ATTRS, digest, grown, walk


def entropy(values):
    return -sum(n / len(values) * math.log2(n / len(values)) for n in Counter(values).values())


def encoded(r):
    words = 0 if r["review_body"] is None else len(r["review_body"].split(" "))
    found = {"star_rating": max(read_int(r["star_rating"]) or 0, 0), "helpful_votes": (read_int(r["helpful_votes"]) or 0) > 2}
    found |= {c: r[c] == "Y" for c in ("vine", "verified_purchase")}
    return r | found | {"review_body": "Long" if words > 99 else "Medium" if words > 4 else "Short", "votes": read_int(r["helpful_votes"]) or 0}


def test_attributes_without_overlap(spark, case):
    folder, rows, _ = case
    rows = [encoded(r) for r in rows if digest(r) < "e6666666"]
    columns = {c: [r[c] for r in rows] for c in [*ATTRS, "product_category", "marketplace", "target"]}

    def shared(a, b):
        return entropy(columns[a]) + entropy(columns[b]) - entropy(list(zip(columns[a], columns[b], strict=True)))

    open_, ranked = [c for c in columns if c != "target"], []
    while open_:
        overlap = {c: sum(shared(c, r[0]) for r in ranked) / max(len(ranked), 1) for c in open_}
        best = max(open_, key=lambda c: (round(shared(c, "target") - overlap[c], 9), -open_.index(c)))
        ranked.append((best, len(ranked) + 1, shared(best, "target"), overlap[best]))
        open_.remove(best)
    got = sorted(map(tuple, rankings.rank_attributes_without_overlap(spark, folder).collect()), key=lambda r: r[1])
    assert [r[:2] for r in got] == [r[:2] for r in ranked]
    assert all(abs(a - b) < 2e-9 for g, w in zip(got, ranked, strict=True) for a, b in zip(g[2:], w[2:], strict=True))


def test_top_reviews(spark, case):
    folder, rows, domains = case
    rows = [encoded(r) for r in rows]
    tree = grown([r for r in rows if digest(r) < "e6666666"], domains)
    ends = {id(r): walk(tree, r)[-1] for r in rows}
    seen = Counter((ends[id(r)], r["target"]) for r in rows if digest(r) < "e6666666")
    products = defaultdict(list)
    for r in rows:
        end = ends[id(r)]
        yes, no = seen[end, True], seen[end, False]
        share = None if tree[end][3] else yes / (yes + no) if yes + no else 0.0
        products[r["product_id"]].append((share is None, -(share or 0), -r["votes"], r["review_id"], share))
    want = {(p, k + 1, r[3], r[4]) for p, found in products.items() for k, r in enumerate(sorted(found, key=lambda x: x[:4])[:3])}
    assert set(map(tuple, rankings.top_reviews_per_product(spark, folder).collect())) == want


def test_words(spark, case):
    folder, rows, _ = case
    n, yes = Counter(), Counter()
    for r in rows:
        for word in set((r["review_body"] or "").split(" ")) - {""}:
            n[word] += 1
            yes[word] += r["target"]
    total = len(rows), sum(r["target"] for r in rows)
    got = {r["word"]: r for r in rankings.word_information_gain(spark, folder).collect()}
    assert {w: (r["n_reviews"], r["n_helpful"]) for w, r in got.items()} == {w: (n[w], yes[w]) for w in n}
    for w, r in got.items():
        gain = (impurity(*total) - impurity(n[w], yes[w]) - impurity(total[0] - n[w], total[1] - yes[w])) / total[0]
        assert abs(r["gain"] - gain) < 2e-9


def test_frequent_values(spark, case):
    folder, _, _ = case
    raw = read_reviews(spark, folder).collect()
    got = {(r["column_name"], r["value"]): r["approx_rows"] for r in rankings.frequent_column_values(spark, folder).collect()}
    counts = {(c, v): k for c in REVIEW_FILE_COLUMNS for v, k in Counter(r[c] for r in raw).items() if v is not None}
    assert {x for x, k in counts.items() if k >= 0.01 * len(raw)} <= set(got) <= {x for x, k in counts.items() if k >= 0.009 * len(raw)}
    assert all(abs(counts[x] - k) <= 0.001 * len(raw) for x, k in got.items())


def test_frequent_values_among_many(spark):
    long = "A long text. " * 40
    df = spark.range(300_000).selectExpr(f"case when id % 50 = 0 then '{long}' when id % 40 = 1 then 'often' when id % 9 > 0 then string(id) end as v")
    got = {r["value"]: r["approx_rows"] for r in frequent_values(df.repartition(7), ["v"]).collect()}
    assert set(got) == {long, "often"} and abs(got[long] - 6000) <= 300 and abs(got["often"] - 7500) <= 300
    assert frequent_values(df.limit(0), ["v"]).count() == 0
