"""The forest's votes, against walking its node table in plain Python."""

from collections import defaultdict

import pytest

from sylva.jobs.forest import train_review_forest
from sylva.jobs.reviews import split_features
from sylva.operators.features import REVIEW_ATTRIBUTES


def text(value):
    return str(value).lower() if isinstance(value, bool) else str(value)


@pytest.fixture(scope="module")
def forest(spark, sf001, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("forest"))
    return path, {r["review_id"]: r for r in train_review_forest(spark, sf001, path).collect()}


def test_votes_follow_the_node_table(spark, sf001, forest):
    path, got = forest
    trees = defaultdict(dict)
    for r in spark.read.parquet(f"{path}/nodes").collect():
        trees[r["tree"]][r["path"]] = r
    assert len(trees) == 100
    assert len({nodes[""]["split_attribute"] for nodes in trees.values()}) > 2  # nodes choose from random attributes

    def helpful(nodes, row):
        node = nodes[""]
        while node["split_attribute"]:
            node = nodes.get(f"{node['path']}/{node['split_attribute']}={text(row[node['split_attribute']])}")
            if node is None:
                return False
        return node["label"] == "true"

    rows = split_features(spark, sf001).collect()
    assert {r["review_id"] for r in rows} == got.keys()
    votes = {}
    for r in rows:
        key = tuple(r[a] for a in REVIEW_ATTRIBUTES)
        if key not in votes:
            votes[key] = sum(helpful(nodes, r) for nodes in trees.values())
        mine = got[r["review_id"]]
        if r["split"] == "test":
            assert (mine["n_trees"], mine["n_helpful"]) == (100, votes[key])
        assert mine["n_helpful"] <= min(mine["n_trees"], votes[key])
        assert mine["prediction"] == (2 * mine["n_helpful"] > mine["n_trees"])


def test_unseen_reviews_judge_like_test_reviews(spark, forest):
    path, got = forest
    by_split = {s: [r for r in got.values() if r["split"] == s] for s in ("train", "test")}
    train, test = by_split["train"], by_split["test"]
    assert abs(sum(r["n_trees"] for r in train) / len(train) - 36.8) < 25 / len(train) ** 0.5
    roots = [r["n_rows"] for r in spark.read.parquet(f"{path}/nodes").where("depth = 0").collect()]
    assert abs(sum(roots) / len(roots) - len(train)) < 0.5 * len(train) ** 0.5
    report = spark.read.parquet(f"{path}/out_of_bag").first()
    error = sum(r["prediction"] != r["target"] for r in test) / len(test)
    assert report["n_rows"] == len(train) and abs(report["error"] - error) < 0.05


def test_equal_seeds_give_equal_votes(spark, sf001):
    first, again = (sorted(map(tuple, train_review_forest(spark, sf001, trees=3).collect()), key=str) for _ in range(2))
    assert first == again
