"""Accuracy by minimum node size agrees with the main tree's own evaluation."""

from sylva.jobs import trees


def test_smallest_size_is_the_main_tree(spark, sf001):
    rows = sorted(trees.tree_accuracy_by_min_rows(spark, sf001, sizes=(2, 200)).collect())
    cells = trees.evaluate_review_tree(spark, sf001).collect()
    assert [r["min_rows"] for r in rows] == [2, 200]
    assert rows[0]["n_test"] == rows[1]["n_test"] == sum(c["n_rows"] for c in cells)
    assert rows[0]["n_correct"] == sum(c["n_rows"] for c in cells if c["target"] == c["prediction"])
    assert rows[0]["n_leaves"] >= rows[1]["n_leaves"] > 0
