"""Accuracy of trees cut at each depth, against a hand computation."""

from collections import Counter

from sylva.jobs import trees as T
from sylva.plans.depth_cut import accuracy_by_depth, node_ancestors
from sylva.plans.id3 import Id3Spec, fit_id3
from tests.compare import diff, duckdb_connection, rows_of_duckdb, rows_of_spark
from tests.test_id3 import WEATHER, WEATHER_DOMAINS

ATTRS = list(WEATHER_DOMAINS)
SCHEMA = "Outlook string, Temperature string, Humidity string, Wind string, play string"


def _visits(by_path, row):
    """Paths a row passes from the root to where it stops."""
    node, seen = by_path[""], [""]
    while node["split_attribute"] is not None:
        step = f"{node['path']}/{node['split_attribute']}={row[node['split_attribute']]}"
        if step not in by_path:
            break
        node = by_path[step]
        seen.append(step)
    return seen


def _by_hand(nodes, train, test):
    by_path = {n["path"]: n for n in nodes}
    counts = {}
    for r in train:
        if r["play"] is None:
            continue
        for p in _visits(by_path, r):
            counts.setdefault(p, Counter())[r["play"]] += 1
    majority = {p: sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[0][0] for p, c in counts.items()}
    out = set()
    for d in sorted({n["depth"] for n in nodes}):
        leaves = sum(1 for n in nodes if (n["split_attribute"] is None and n["depth"] <= d) or n["depth"] == d)
        n_rows = n_scored = n_correct = 0
        for r in test:
            if r["play"] is None:
                continue
            seen = _visits(by_path, r)
            n_rows += 1
            if d < len(seen) - 1:
                prediction = majority[seen[d]]
            else:
                stop = by_path[seen[-1]]
                prediction = stop["label"] if stop["split_attribute"] is None else None
            n_scored += prediction is not None
            n_correct += prediction == r["play"]
        out.add((d, leaves, n_rows, n_scored, n_correct, round(n_correct / n_rows, 6) if n_rows else None))
    return out


def test_cut_accuracy_matches_hand_computation(spark, scratch):
    train_rows = [tuple(line.split(",")) for line in WEATHER.split("\n")]
    # Odd training rows: a NULL outlook stays at the root; a NULL label is left out.
    train_rows += [(None, "Hot", "High", "Weak", "No"), ("Sunny", "Mild", "High", "Weak", None)]
    test_rows = [
        ("Sunny", "Cool", "High", "Strong", "No"),
        ("Sunny", "Hot", "Normal", "Weak", "No"),
        ("Rain", "Hot", "High", "Strong", "Yes"),
        ("Overcast", "Cool", "High", "Weak", "Yes"),
        ("Fog", "Mild", "High", "Weak", "No"),
        ("Rain", "Mild", None, None, "Yes"),
        ("Sunny", "Mild", "Normal", "Weak", None),
        ("Sunny", "Mild", "Normal", "Weak", "Yes"),
        ("Sunny", "Mild", "Normal", "Weak", "Yes"),
    ]
    train = spark.createDataFrame(train_rows, SCHEMA)
    test = spark.createDataFrame(test_rows, SCHEMA)
    domains = spark.createDataFrame([(a, v) for a, vs in WEATHER_DOMAINS.items() for v in vs], "attribute string, value string")
    tree = fit_id3(train, Id3Spec(ATTRS, "play", domains), scratch)
    got = {tuple(r) for r in accuracy_by_depth(train, test, tree, ATTRS, "play").collect()}
    got = {(*r[:5], round(r[5], 6) if r[5] is not None else None) for r in got}
    nodes = [r.asDict() for r in tree.collect()]
    train_dicts = [dict(zip(["Outlook", "Temperature", "Humidity", "Wind", "play"], r)) for r in train_rows]
    test_dicts = [dict(zip(["Outlook", "Temperature", "Humidity", "Wind", "play"], r)) for r in test_rows]
    assert got == _by_hand(nodes, train_dicts, test_dicts)
    # The deepest cut is the full tree: its counts equal plain scoring.
    deepest = max(got)
    assert deepest[2] == 8


def test_grouped_cuts_match_hand_computation_per_tree(spark, scratch):
    names = ["Outlook", "Temperature", "Humidity", "Wind", "play"]
    base = [tuple(line.split(",")) for line in WEATHER.split("\n")]
    # Two made-up stations with different days; station "c" has test rows but no training rows.
    train_rows = [("a", *r) for r in base] + [("b", *r) for r in base[:7]]
    test_rows = [
        ("a", "Sunny", "Cool", "High", "Strong", "No"),
        ("a", "Rain", "Mild", None, "Weak", "Yes"),
        ("b", "Sunny", "Hot", "Normal", "Weak", "Yes"),
        ("b", "Rain", "Cool", "Normal", "Strong", "No"),
        ("b", "Fog", "Cool", "Normal", "Strong", "No"),
        ("c", "Sunny", "Hot", "High", "Weak", "No"),
    ]
    schema = "station string, " + SCHEMA
    train = spark.createDataFrame(train_rows, schema)
    test = spark.createDataFrame(test_rows, schema)
    domains = spark.createDataFrame([(a, v) for a, vs in WEATHER_DOMAINS.items() for v in vs], "attribute string, value string")
    tree = fit_id3(train, Id3Spec(ATTRS, "play", domains, group_cols=["station"]), scratch)
    got = accuracy_by_depth(train, test, tree, ATTRS, "play", group_cols=["station"]).collect()
    got = {(r[0], *r[1:6], round(r[6], 6) if r[6] is not None else None) for r in got}
    want = set()
    for station in ("a", "b"):
        nodes = [r.asDict() for r in tree.where(tree.station == station).collect()]
        tr = [dict(zip(names, r[1:])) for r in train_rows if r[0] == station]
        te = [dict(zip(names, r[1:])) for r in test_rows if r[0] == station]
        want |= {(station, *row) for row in _by_hand(nodes, tr, te)}
    assert got == want


def test_empty_test_split_gives_no_accuracy(spark, scratch):
    train = spark.createDataFrame([("Sunny", "Hot", "High", "Weak", "No"), ("Rain", "Hot", "High", "Weak", "Yes")], SCHEMA)
    test = spark.createDataFrame([], SCHEMA)
    domains = spark.createDataFrame([(a, v) for a, vs in WEATHER_DOMAINS.items() for v in vs], "attribute string, value string")
    tree = fit_id3(train, Id3Spec(ATTRS, "play", domains), scratch)
    rows = accuracy_by_depth(train, test, tree, ATTRS, "play").orderBy("depth").collect()
    assert [r["depth"] for r in rows] == [0, 1]
    assert all(r["n_rows"] == 0 and r["accuracy"] is None for r in rows)
    assert [r["n_leaves"] for r in rows] == [1, 3]


def test_ancestors_walk_to_the_root(spark):
    nodes = spark.createDataFrame(
        [("", None, 0), ("/a=1", "", 1), ("/a=1/b=2", "/a=1", 2), ("/a=2", "", 1)], "path string, parent_path string, depth int"
    )
    got = {tuple(r) for r in node_ancestors(nodes, 3).select("path", "ancestor_path", "ancestor_depth").collect()}
    assert got == {
        ("", "", 0),
        ("/a=1", "/a=1", 1),
        ("/a=1", "", 0),
        ("/a=2", "/a=2", 1),
        ("/a=2", "", 0),
        ("/a=1/b=2", "/a=1/b=2", 2),
        ("/a=1/b=2", "/a=1", 1),
        ("/a=1/b=2", "", 0),
    }


def test_review_job_matches_duckdb(spark, odd):
    got = rows_of_spark(T.tree_accuracy_by_depth(spark, odd), 6)
    want = rows_of_duckdb(duckdb_connection(odd), T.TREE_ACCURACY_BY_DEPTH_SQL, 6)
    assert got == want, diff(got, want)
