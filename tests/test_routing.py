"""Scoring and routing rows through trained and saved trees."""

from pyspark.sql import functions as F

from sylva.jobs import models as M
from sylva.jobs import reviews as R
from sylva.jobs import trees as T
from sylva.plans import trees as Tr
from sylva.plans.routing import predict_by_path, route_saved, text_values
from sylva.sources.tables import read_tree_nodes


def walk(nodes, row, text):
    """Follow a path-keyed tree by hand; None when no edge matches."""
    by_path = {n["path"]: n for n in nodes}
    node = by_path[""]
    while node["split_attribute"] is not None:
        step = f"{node['path']}/{node['split_attribute']}={text(row[node['split_attribute']])}"
        if step not in by_path:
            return None
        node = by_path[step]
    return node["label"] == "true"


def test_predictions_match_a_hand_walk(spark, sf001):
    tree = T.train_review_tree(spark, sf001)
    test = R.split_features(spark, sf001).where(F.col("split") == "test")
    scored = {r["review_id"]: r["prediction"] for r in predict_by_path(test, tree, R.ATTRS).collect()}
    nodes = [r.asDict() for r in tree.collect()]
    from tests.brute_id3 import spark_text as text
    for row in test.collect():
        assert scored[row["review_id"]] == walk(nodes, row, text)


def test_saved_routing_small_model(spark):
    # A made-up two-level model over attribute x, with one stuck value.
    nodes = spark.createDataFrame(
        [
            ("m_1", 1, None, 0, None, "x", None, 3),
            ("m_1", 2, 1, 1, "a", None, "true", 1),
            ("m_1", 3, 1, 1, "b", "y", None, 2),
            ("m_1", 4, 3, 2, "p", None, "false", 1),
            ("m_1", 5, 3, 2, "q", None, "true", 1),
        ],
        "model_id string, node_id bigint, parent_id bigint, depth int, branch_value string, split_attribute string, label string, n_rows bigint",
    )
    rows = spark.createDataFrame(
        [(1, "a", "p"), (2, "b", "q"), (3, "b", "z"), (4, None, "p"), (5, "c", None)], "id int, x string, y string"
    )
    out = {r["id"]: (r["node_id"], r["at_leaf"]) for r in route_saved(rows, nodes, text_values(["x", "y"]), ["id"]).collect()}
    assert out == {1: (2, True), 2: (5, True), 3: (3, False), 4: (1, False), 5: (1, False)}


def test_node_statistics_add_up(spark, sf001):
    stats = {r["node_id"]: r for r in M.node_statistics(spark, sf001).collect()}
    nodes = read_tree_nodes(spark, sf001).where(F.col("model_id").startswith("reviews_")).collect()
    n_current = R.current_features(spark, sf001).count()
    for n in nodes:
        kids = [c for c in nodes if c["parent_id"] == n["node_id"]]
        if n["parent_id"] is None:
            assert stats[n["node_id"]]["n_rows"] == n_current
        assert sum(stats[c["node_id"]]["n_rows"] for c in kids) <= stats[n["node_id"]]["n_rows"]
        assert 0.0 <= stats[n["node_id"]]["entropy"] <= 1.0


def test_leaf_coverage_counts(spark, sf001):
    for r in M.leaf_coverage(spark, sf001).collect():
        assert r["n_at_leaf"] + r["n_stuck"] == r["n_rows"]


def test_validate_flags_broken_models(spark, sf001):
    good = read_tree_nodes(spark, sf001)
    broken = good.withColumn(
        "label", F.when(F.col("node_id") == 1000, F.lit("true")).otherwise(F.col("label"))
    )
    from sylva.sources.tables import read_domains

    result = {r["model_id"]: r for r in Tr.validate_tree_model(broken, read_domains(spark, sf001)).collect()}
    assert result["reviews_demo_a"]["is_valid"] is False
    assert result["weather_demo"]["is_valid"] is True


def test_validation_matches_sql_on_broken_models(spark):
    import duckdb

    from sylva.sources.tables import DOMAIN_SCHEMA, TREE_NODE_SCHEMA
    from tests.compare import rows_of_duckdb, rows_of_spark

    # Made-up models, each with one kind of fault (and one clean model).
    nodes = [
        ("ok_a", 1, None, 0, None, "x", None, 5), ("ok_a", 2, 1, 1, "p", None, "Yes", 3), ("ok_a", 3, 1, 1, "q", None, "No", 2),
        ("ok_b", 10, None, 0, None, "x", None, 5), ("ok_b", 11, 10, 2, "p", None, "Yes", 3), ("ok_b", 12, 10, 1, "q", None, "No", 2),
        ("ok_c", 20, None, 0, None, "x", None, 5), ("ok_c", 21, 20, 1, "p", None, None, 3), ("ok_c", 22, 20, 1, "q", "x", "No", 2),
        ("ok_d", 30, None, 0, None, "x", None, 5), ("ok_d", 31, 30, 1, "p", None, "Yes", 3), ("ok_d", 32, 30, 1, "p", None, "No", 2),
        ("ok_e", 40, None, 0, None, "x", None, 5), ("ok_e", 41, 40, 1, "p", "x", None, 3), ("ok_e", 42, 40, 1, "q", None, "No", 2),
        ("ok_e", 43, 41, 2, "p", None, "No", 1), ("ok_e", 44, 41, 2, "q", None, "No", 1),
        ("ok_f", 50, None, 0, None, None, "Yes", 5), ("ok_f", 51, None, 0, None, None, "No", 1), ("ok_f", 52, 99, 1, "p", None, "No", 1),
        ("ok_g", 60, None, 0, None, "x", None, 5), ("ok_g", 61, 60, 1, "p", None, "Yes", 3), ("ok_g", 62, 60, 1, "z", None, "No", 2),
        ("ok_h", 70, None, 0, None, "x", None, 5), ("ok_h", 71, 70, 1, "p", None, "Yes", 3), ("ok_h", 72, 70, 1, "q", None, "No", 2),
        ("ok_h", 73, 70, 1, None, None, "No", 0),
    ]
    domains = [("ok", "x", 0, "p"), ("ok", "x", 1, "q")]
    n_df = spark.createDataFrame(nodes, TREE_NODE_SCHEMA)
    d_df = spark.createDataFrame(domains, DOMAIN_SCHEMA)
    got = rows_of_spark(Tr.validate_tree_model(n_df, d_df))
    con = duckdb.connect()
    con.register("tree_nodes", n_df.toPandas())
    con.register("feature_domains", d_df.toPandas())
    want = rows_of_duckdb(con, M.VALIDATE_TREE_MODEL_SQL)
    assert got == want
    valid = {r[0]: r[3] for r in got}
    assert valid == {"ok_a": True, "ok_b": False, "ok_c": False, "ok_d": False, "ok_e": False, "ok_f": False, "ok_g": False, "ok_h": False}
