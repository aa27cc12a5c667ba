"""Two-way trees and trees with missing values, against plain recursive Python."""

import math
import re

import pytest

from sylva.jobs import raw_values, reviews
from sylva.plans.missing_values import fit_with_missing_values
from sylva.plans.two_way import fit_two_way_tree
from sylva.sources.tables import read_domains, read_reviews
from tests.test_selection import digest


def impurity(n, yes):
    return sum(-c * math.log2(c / n) for c in (yes, n - yes) if c > 0)


def two_way(rows, attributes, path=""):
    """{path: (attribute, cut, left categories, label, rows)} of rows that are dicts with a ``target``."""
    n, yes = len(rows), sum(r["target"] for r in rows)
    best = None
    for position, a in enumerate(attributes):
        counts = {}
        for r in rows:
            seen = counts.setdefault(r[a], [0, 0])
            seen[0] += 1
            seen[1] += r["target"]
        order = sorted(counts, key=lambda v: (counts[v][1] / counts[v][0], v.encode()) if isinstance(v, str) else v)
        left = [0, 0]
        for place, value in enumerate(order[:-1]):
            left = [left[0] + counts[value][0], left[1] + counts[value][1]]
            gain = (impurity(n, yes) - impurity(*left) - impurity(n - left[0], yes - left[1])) / n
            key = (round(max(gain, 0), 9), -position, -place)
            if best is None or key > best[0]:
                best = key, a, order[: place + 1]
    if n < 2 or not 0 < yes < n or best is None:
        return {path: (None, None, None, "true" if 2 * yes > n else "false", n)}
    _, a, lefts = best
    text = isinstance(lefts[0], str)
    found = {path: (a, None if text else lefts[-1], sorted(lefts, key=str.encode) if text else None, None, n)}
    rest = [x for x in attributes if x != a]
    for side, inside in (("L", True), ("R", False)):
        found |= two_way([r for r in rows if (r[a] in lefts) == inside], rest, path + side)
    return found


def read_int(text):
    found = re.fullmatch(r"([+-]?[0-9]+)([.][0-9]*)?", text or "")
    return int(found[1]) if found and -(2**31) <= int(found[1]) < 2**31 else None


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, data_root):
    """Current reviews with their raw fields and target, and the declared values."""
    folder = f"{data_root}/{request.param}"
    raw = {(r["review_id"], r["exported_at"]): r for r in read_reviews(spark, folder).collect()}
    target = {(r["review_id"], r["exported_at"]): r["target"] for r in reviews.current_features(spark, folder).collect()}
    domains = {}
    for r in read_domains(spark, folder, "reviews").select("attribute", "value").distinct().collect():
        domains.setdefault(r[0], []).append(r[1])
    return folder, [raw[key].asDict() | {"target": target[key]} for key in target], domains


def test_two_way_review_tree(spark, case):
    folder, rows, _ = case

    def values(r):
        words = 0 if r["review_body"] is None else len(r["review_body"].split(" "))
        flags = {c: int(r[c] == "Y") for c in ("vine", "verified_purchase")}
        found = {"star_rating": max(read_int(r["star_rating"]) or 0, 0), "votes": read_int(r["helpful_votes"]) or 0, "words": words}
        return found | flags | {"product_category": r["product_category"], "target": r["target"]}

    want = two_way([values(r) for r in rows if digest(r) < "e6666666"], raw_values.TWO_WAY_ATTRIBUTES)
    got = {r["path"]: tuple(r)[1:] for r in raw_values.train_two_way_review_tree(spark, folder).collect()}
    assert got == want and len(got) > 20


def test_category_cuts_are_the_best_of_all_subsets(spark):
    data = [(c, i < yes) for c, n, yes in (("a", 9, 3), ("b", 7, 6), ("c", 4, 1), ("d", 8, 5), (None, 5, 5), ("é", 2, 0)) for i in range(n)]
    got = {r["path"]: r for r in fit_two_way_tree(spark.createDataFrame(data, "c string, target boolean"), ["c"], "target").collect()}
    counts = {}
    for c, t in data:
        n, yes = counts.get(c or "", (0, 0))
        counts[c or ""] = n + 1, yes + t
    values = sorted(counts)
    total = tuple(map(sum, zip(*counts.values(), strict=True)))
    least = min(
        impurity(*left) + impurity(total[0] - left[0], total[1] - left[1])
        for mask in range(1, 2 ** len(values) - 1)
        if (left := tuple(map(sum, zip(*(counts[v] for k, v in enumerate(values) if mask >> k & 1), strict=True))))
    )
    chosen = tuple(map(sum, zip(*(counts[v] for v in got[""]["left_categories"]), strict=True)))
    assert abs(impurity(*chosen) + impurity(total[0] - chosen[0], total[1] - chosen[1]) - least) < 1e-9
    none = fit_two_way_tree(spark.createDataFrame([], "c string, target boolean"), ["c"], "target").collect()
    assert [tuple(r) for r in none] == [("", None, None, None, "false", 0)]


def spread(rows, asked, attributes, domains):
    """Share of true targets for each row in ``asked``; ``rows`` are (values, target, weight), missing values None."""
    weight = sum(w for *_, w in rows)
    yes = sum(w for _, t, w in rows if t)
    best = None
    for position, a in enumerate(attributes):
        parts = {}
        for values, t, w in rows:
            if values[a] is not None:
                seen = parts.setdefault(values[a], [0, 0])
                seen[0] += w
                seen[1] += w * t
        if parts:
            known = [sum(x) for x in zip(*parts.values(), strict=True)]
            gain = (impurity(*known) - sum(impurity(*p) for p in parts.values())) / known[0] * known[0] / weight
            key = (round(max(gain, 0), 9), -position)
            if best is None or key > best[0]:
                best = key, a, {v: parts.get(v, [0])[0] / known[0] for v in domains[a]}
    if round(weight, 9) < 2 or not round(yes, 9) or not round(weight - yes, 9) or best is None:
        return [part * (yes / weight if weight else 0) for _, part in asked]
    _, a, shares = best
    total = [0.0] * len(asked)
    for v, share in shares.items():
        down = [(x, t, w * (share if x[a] is None else x[a] == v)) for x, t, w in rows]
        held = [(k, (x, part * (share if x[a] is None else x[a] == v))) for k, (x, part) in enumerate(asked)]
        held = [h for h in held if h[1][1] > 0]
        found = spread([d for d in down if d[2] > 0], [h[1] for h in held], [b for b in attributes if b != a], domains)
        for (k, _), score in zip(held, found, strict=True):
            total[k] += score
    return total


def test_predictions_with_missing_values(spark, case):
    folder, rows, domains = case

    def values(r):
        rating, votes, body = read_int(r["star_rating"]), read_int(r["helpful_votes"]), r["review_body"]
        flags = {c: {"Y": "true", "N": "false"}.get(r[c]) for c in ("vine", "verified_purchase")}
        words = 0 if body is None else len(body.split(" "))
        found = {"star_rating": str(rating) if rating and rating > 0 else None, "helpful_votes": None if votes is None else str(votes > 2).lower()}
        found |= flags | {"review_body": None if body is None else "Long" if words > 99 else "Medium" if words > 4 else "Short"}
        return {a: v if v in domains[a] else None for a, v in found.items()}

    train = [(values(r), r["target"], 1.0) for r in rows if digest(r) < "e6666666"]
    test = [r for r in rows if digest(r) >= "e6666666"]
    want = spread(train, [(values(r), 1.0) for r in test], reviews.ATTRS, domains)
    got = {r["review_id"]: r for r in raw_values.predict_reviews_with_missing_values(spark, folder).collect()}
    assert len(got) == len(test)
    for r, share in zip(test, want, strict=True):
        found = got[r["review_id"]]
        assert abs(found["helpful_share"] - share) < 1e-9 and found["target"] == r["target"]
        assert found["prediction"] == (round(share, 9) > 0.5)


def test_weights_add_up_on_every_level(spark):
    rows = [("a", "x", 6, 2), ("b", None, 5, 4), (None, "y", 4, 1), (None, None, 3, 3), ("unknown", "x", 2, 0), ("c", "y", 0, 0)]
    table = spark.createDataFrame(rows, "one string, two string, n long, yes long")
    domains = spark.createDataFrame([("one", v) for v in "abc"] + [("two", v) for v in "xy"], "attribute string, value string")
    scored, nodes = fit_with_missing_values(table, ["one", "two"], domains)
    tree = nodes.collect()
    assert len(scored.collect()) == 6 and all(r["helpful_share"] is not None for r in scored.collect())
    for node in tree:
        if node["split_attribute"]:
            below = [r for r in tree if r["depth"] == node["depth"] + 1 and r["path"].startswith(node["path"] + "/")]
            assert abs(sum(r["weight"] for r in below) - node["weight"]) < 1e-6
    assert max(r["weight"] for r in tree) == 20
