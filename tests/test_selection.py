"""Choosing and pruning trees, against plain Python over the same reviews."""

import hashlib
from collections import Counter

import pytest

from sylva.functions.encoders import lenient_number
from sylva.jobs import reviews, selection, trees
from sylva.sources.tables import read_domains, read_reviews
from tests.brute_id3 import id3, majority, spark_text

ATTRS = reviews.ATTRS


def digest(row):
    return hashlib.md5(f"{row['review_id']}:42".encode()).hexdigest()[:8]


def walk(tree, row):
    """The paths of the nodes that a row passes."""
    passed = [""]
    while (split := tree[passed[-1]][3]) is not None:
        step = f"{passed[-1]}/{split}={spark_text(row[split])}"
        if step not in tree:
            break
        passed.append(step)
    return passed


def correct(tree, row):
    end = tree[walk(tree, row)[-1]]
    return end[3] is None and end[4] == spark_text(row["target"])


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, data_root):
    folder = f"{data_root}/{request.param}"
    rows = [r.asDict() for r in reviews.current_features(spark, folder, keep=["product_category"]).collect()]
    domains = {}
    for r in read_domains(spark, folder, "reviews").select("attribute", "value").distinct().collect():
        domains.setdefault(r[0], []).append(r[1])
    return folder, rows, domains


def grown(rows, domains, attributes=ATTRS):
    return id3(rows, attributes, "target", domains, default="false", text=spark_text)


def test_cross_validation(spark, case):
    folder, rows, domains = case
    got = {r["fold"]: r for r in selection.cross_validate_review_tree(spark, folder).collect()}
    assert sorted(got) == list(range(10))
    for fold in range(10):
        test = [r for r in rows if int(digest(r), 16) % 10 == fold]
        tree = grown([r for r in rows if int(digest(r), 16) % 10 != fold], domains)
        right = sum(correct(tree, r) for r in test)
        assert (got[fold]["n_train"], got[fold]["n_test"], got[fold]["n_correct"]) == (len(rows) - len(test), len(test), right)


def test_pruning(spark, case):
    folder, rows, domains = case
    train = [r for r in rows if digest(r) < "e6666666"]
    growing = [r for r in train if digest(r) < "cccccccc"]
    tree, at = grown(growing, domains), {}
    for r in growing:
        for path in walk(tree, r):
            at.setdefault(path, []).append(r)
    held = [r for r in train if digest(r) >= "cccccccc"]
    for path in sorted(tree, key=lambda p: -tree[p][1]):
        parent, depth, branch, split, _, n = tree[path]
        if split is None:
            continue
        label = spark_text(majority(at[path], "target"))
        here = [r for r in held if path in walk(tree, r)]
        if sum(spark_text(r["target"]) != label for r in here) <= sum(not correct(tree, r) for r in here):
            tree = {p: node for p, node in tree.items() if not p.startswith(f"{path}/")}
            tree[path] = parent, depth, branch, None, label, n
    got = {r["path"]: tuple(r)[1:] for r in selection.prune_review_tree(spark, folder).collect()}
    assert got == tree


def test_unvoted_reviews(spark, case):
    folder, rows, domains = case
    votes = read_reviews(spark, folder).select("review_id", "exported_at", lenient_number("helpful_votes").alias("h"), lenient_number("total_votes").alias("t"))
    voted = {(r[0], r[1]) for r in votes.collect() if r["h"] is not None and r["t"]}
    train = [r for r in rows if (r["review_id"], r["exported_at"]) in voted]
    tree = grown(train, domains, [a for a in ATTRS if a != "helpful_votes"])
    seen = Counter((walk(tree, r)[-1], r["target"]) for r in train)
    want = {}
    for r in rows:
        if (r["review_id"], r["exported_at"]) not in voted:
            end = walk(tree, r)[-1]
            yes, no = seen[end, True], seen[end, False]
            leaf = tree[end][3] is None
            want[r["review_id"]] = (tree[end][4] == "true", yes / (yes + no) if yes + no else None) if leaf else (None, None)
    got = {r[0]: (r[1], r[2]) for r in selection.predict_unvoted_reviews(spark, folder).collect()}
    assert got == want


def test_attribute_sets(spark, case):
    folder, rows, domains = case
    got = {r["attribute_set"]: r for r in selection.compare_attribute_sets(spark, folder).collect()}
    words = {}
    for r in read_reviews(spark, folder).select("review_id", "exported_at", "review_body").collect():
        words[r[0], r[1]] = None if r[2] is None else len(r[2].split(" "))
    train, test = ([r for r in rows if (digest(r) < "e6666666") == side] for side in (True, False))
    lengths = sorted(w for r in train if (w := words[r["review_id"], r["exported_at"]]) is not None)
    quartiles = [lengths[-(-len(lengths) * k // 4) - 1] for k in (1, 2, 3)]

    def bucketed(row):
        w = words[row["review_id"], row["exported_at"]]
        return row | {"review_body": None if w is None else f"Q{1 + sum(w > q for q in quartiles)}"}

    categories = {"product_category": sorted({r["product_category"] for r in train})}
    cases = {
        "base": (train, test, ATTRS, domains),
        "no_rating": (train, test, ATTRS[1:], domains),
        "with_category": (train, test, [*ATTRS, "product_category"], domains | categories),
        "quartile_length": ([*map(bucketed, train)], [*map(bucketed, test)], ATTRS, domains | {"review_body": ["Q1", "Q2", "Q3", "Q4"]}),
    }
    assert set(got) == set(cases)
    for name, (learn, held, attributes, values) in cases.items():
        tree = grown(learn, values, attributes)
        leaves = sum(node[3] is None for node in tree.values())
        assert (got[name]["n_leaves"], got[name]["n_test"], got[name]["n_correct"]) == (leaves, len(held), sum(correct(tree, r) for r in held)), name


def test_values_that_look_like_paths(spark):
    from sylva.plans.id3 import Id3Spec, fit_id3
    from sylva.plans.routing import predict_by_path
    from sylva.session import job_dir

    # Made-up values that imitate further steps of a path.
    data = [(i, x, y, f"{x}|{y}") for i, (x, y) in enumerate((x, y) for x in ("a", "a/y=1", "a\\", "a\\/y=1", "b/c") for y in ("1", "2") for _ in range(2))]
    df = spark.createDataFrame(data, "id int, x string, y string, answer string")
    tree = fit_id3(df, Id3Spec(["x", "y"], "answer"), job_dir(spark, "odd_paths"))
    assert tree.count() == tree.select("path").distinct().count() == 16
    assert "/x=b/c" in {r["path"] for r in tree.collect()}
    scored = predict_by_path(df, tree, ["x", "y"], label_type="string").collect()
    assert len(scored) == len(data) and all(r["answer"] == r["prediction"] for r in scored)
    assert trees.combinations(df.withColumnRenamed("answer", "target"), "x").count() == 10
