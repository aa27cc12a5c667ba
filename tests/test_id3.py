"""ID3 training: known trees, degenerate inputs, brute-force agreement and resume."""

import pytest
from pyspark.sql import functions as F

from sylva.jobs import reviews as R
from sylva.jobs import trees as T
from sylva.plans.id3 import DECLARED_ORDER, Id3Spec, fit_id3
from sylva.sources.tables import read_domains, read_weather
from tests.brute_id3 import id3, spark_text

WEATHER = """Sunny,Hot,High,Weak,No
Sunny,Hot,High,Strong,No
Overcast,Hot,High,Weak,Yes
Rain,Mild,High,Weak,Yes
Rain,Cool,Normal,Weak,Yes
Rain,Cool,Normal,Strong,No
Overcast,Cool,Normal,Strong,Yes
Sunny,Mild,High,Weak,No
Sunny,Cool,Normal,Weak,Yes
Rain,Mild,Normal,Weak,Yes
Sunny,Mild,Normal,Strong,Yes
Overcast,Mild,High,Strong,Yes
Overcast,Hot,Normal,Weak,Yes
Rain,Mild,High,Strong,No"""
WEATHER_DOMAINS = {
    "Outlook": ["Sunny", "Overcast", "Rain"],
    "Temperature": ["Hot", "Mild", "Cool"],
    "Humidity": ["High", "Normal"],
    "Wind": ["Weak", "Strong"],
}


def _weather(spark):
    rows = [tuple(line.split(",")) for line in WEATHER.split("\n")]
    df = spark.createDataFrame(rows, "Outlook string, Temperature string, Humidity string, Wind string, `play baseball` string")
    dom = spark.createDataFrame([(a, v) for a, vs in WEATHER_DOMAINS.items() for v in vs], "attribute string, value string")
    return df, dom


def _nodes(tree, groups=()):
    def key(r):
        return (*[r[g] for g in groups], r["path"]) if groups else r["path"]

    return {
        key(r): (r["parent_path"], r["depth"], r["branch_value"], r["split_attribute"], r["label"], r["n_rows"])
        for r in tree.collect()
    }


def test_weather_tree_by_gain(spark, scratch):
    df, dom = _weather(spark)
    tree = fit_id3(df, Id3Spec(list(WEATHER_DOMAINS), "play baseball", dom), scratch)
    nodes = _nodes(tree)
    assert len(nodes) == 8
    assert nodes[""][3] == "Outlook"
    assert nodes["/Outlook=Overcast"][4] == "Yes"
    assert nodes["/Outlook=Rain"][3] == "Wind"
    assert nodes["/Outlook=Sunny"][3] == "Humidity"
    assert nodes["/Outlook=Sunny/Humidity=High"][4:] == ("No", 3)
    assert nodes["/Outlook=Rain/Wind=Weak"][4:] == ("Yes", 3)


@pytest.mark.parametrize("order", [["Outlook", "Temperature", "Humidity", "Wind"], ["Wind", "Humidity", "Temperature", "Outlook"]])
@pytest.mark.parametrize("criterion", ["gain", DECLARED_ORDER])
def test_weather_matches_brute_force(spark, scratch, order, criterion):
    df, dom = _weather(spark)
    tree = fit_id3(df, Id3Spec(order, "play baseball", dom, criterion=criterion), scratch)
    rows = [r.asDict() for r in df.collect()]
    expected = id3(rows, order, "play baseball", WEATHER_DOMAINS, declared_order=criterion == DECLARED_ORDER)
    assert _nodes(tree) == expected


def _bool_frame(spark, rows):
    return spark.createDataFrame(rows, "a boolean, b boolean, target boolean")


def _bool_domains(spark):
    return spark.createDataFrame([("a", "true"), ("a", "false"), ("b", "true"), ("b", "false")], "attribute string, value string")


def test_degenerate_trees(spark, scratch):
    dom = _bool_domains(spark)
    def spec(attrs):
        return Id3Spec(attrs, "target", dom, default_label="false")

    empty = _nodes(fit_id3(_bool_frame(spark, []), spec(["a", "b"]), scratch + "/e"))
    assert empty == {"": (None, 0, None, None, "false", 0)}
    one = _nodes(fit_id3(_bool_frame(spark, [(True, False, True)]), spec(["a", "b"]), scratch + "/o"))
    assert one == {"": (None, 0, None, None, "true", 1)}
    tie = _nodes(fit_id3(_bool_frame(spark, [(True, True, True), (True, True, False)]), spec([]), scratch + "/t"))
    assert tie == {"": (None, 0, None, None, "false", 2)}
    xor = [(a, b, a != b) for a in (True, False) for b in (True, False)]
    tree = _nodes(fit_id3(_bool_frame(spark, xor), spec(["a", "b"]), scratch + "/x"))
    assert len(tree) == 7 and tree[""][3] == "a" and tree["/a=true"][3] == "b"
    only_true = [(True, None, True), (True, None, True), (True, None, False)]
    tree = _nodes(fit_id3(_bool_frame(spark, only_true), spec(["a"]), scratch + "/k"))
    assert tree["/a=false"] == ("", 1, "false", None, "false", 0)
    assert tree["/a=true"][4:] == ("true", 3)
    with_null = [(None, True, True), (True, True, False), (False, True, True), (True, False, True)]
    tree = _nodes(fit_id3(_bool_frame(spark, with_null), spec(["a", "b"]), scratch + "/n"))
    assert tree[""][5] == 4
    assert tree["/a=true"][5] + tree["/a=false"][5] == 3


def test_review_tree_matches_brute_force(spark, sf001):
    tree = T.train_review_tree(spark, sf001)
    train = R.split_features(spark, sf001).where(F.col("split") == "train")
    domains = {}
    for r in read_domains(spark, sf001, "reviews").orderBy("position").collect():
        domains.setdefault(r["attribute"], []).append(r["value"])
    rows = [r.asDict() for r in train.collect()]
    expected = id3(rows, R.ATTRS, "target", domains, default="false", text=spark_text)
    assert _nodes(tree) == expected


def test_declared_order_and_no_rating_match_brute_force(spark, odd):
    train = [r.asDict() for r in R.split_features(spark, odd).where(F.col("split") == "train").collect()]
    domains = {}
    for r in read_domains(spark, odd, "reviews").orderBy("position").collect():
        domains.setdefault(r["attribute"], []).append(r["value"])
    declared = T.train_review_tree_declared_order(spark, odd)
    assert _nodes(declared) == id3(train, R.ATTRS, "target", domains, True, "false", spark_text)
    no_rating = T.train_review_tree_no_rating(spark, odd)
    assert _nodes(no_rating) == id3(train, R.ATTRS[1:], "target", domains, False, "false", spark_text)


def test_weather_job_matches_brute_force(spark, odd):
    tree = T.train_weather_tree(spark, odd)
    rows = [r.asDict() for r in read_weather(spark, odd).where(F.col("play_baseball").isNotNull()).collect()]
    domains = {}
    for r in read_domains(spark, odd, "weather").orderBy("position").collect():
        domains.setdefault(r["attribute"], []).append(r["value"])
    assert _nodes(tree) == id3(rows, T.WEATHER_ATTRIBUTES, "play_baseball", domains)


def test_per_category_trees_equal_separate_trees(spark, sf001, scratch):
    together = _nodes(T.train_trees_per_category(spark, sf001), ["product_category"])
    train = R.split_features(spark, sf001, ["product_category"]).where(F.col("split") == "train")
    domains = {}
    for r in read_domains(spark, sf001, "reviews").orderBy("position").collect():
        domains.setdefault(r["attribute"], []).append(r["value"])
    by_cat = {}
    for r in train.collect():
        by_cat.setdefault(r["product_category"], []).append(r.asDict())
    expected = {}
    for cat, rows in by_cat.items():
        for path, node in id3(rows, R.ATTRS, "target", domains, default="false", text=spark_text).items():
            expected[(cat, path)] = node
    assert together == expected


def test_resume_gives_the_same_tree(spark, sf001, scratch):
    full = _nodes(T.train_review_tree(spark, sf001))
    resumed = _nodes(T.resume_review_tree_training(spark, sf001, output=scratch + "/r", levels_before_stop=1))
    assert resumed == full
    again = _nodes(T.resume_review_tree_training(spark, sf001, output=scratch + "/r"))
    assert again == full


def test_one_level_is_a_prefix_of_the_full_tree(spark, sf001):
    full = _nodes(T.train_review_tree(spark, sf001))
    top = _nodes(T.grow_tree_one_level(spark, sf001))
    assert top == {p: v for p, v in full.items() if v[1] <= 1}


def test_saved_tree_reloads_unchanged(spark, sf001, scratch):
    tree = T.train_review_tree(spark, sf001, output=scratch + "/m")
    reloaded = spark.read.parquet(scratch + "/m/nodes")
    assert _nodes(tree) == _nodes(reloaded)


def _review_domains(spark, folder):
    domains = {}
    for r in read_domains(spark, folder, "reviews").orderBy("position").collect():
        domains.setdefault(r["attribute"], []).append(r["value"])
    return domains


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_category_attribute_tree_matches_brute_force(spark, data_root, folder):
    import os

    path = os.path.join(data_root, folder)
    tree = T.train_review_tree_with_category(spark, path)
    train = [r.asDict() for r in R.split_features(spark, path, ["product_category"]).where(F.col("split") == "train").collect()]
    domains = _review_domains(spark, path)
    domains["product_category"] = sorted({r["product_category"] for r in train})
    attrs = [*R.ATTRS, "product_category"]
    assert _nodes(tree) == id3(train, attrs, "target", domains, default="false", text=spark_text)


def test_gain_tree_on_odd_rows_matches_brute_force(spark, odd):
    tree = T.train_review_tree(spark, odd)
    train = [r.asDict() for r in R.split_features(spark, odd).where(F.col("split") == "train").collect()]
    assert _nodes(tree) == id3(train, R.ATTRS, "target", _review_domains(spark, odd), default="false", text=spark_text)


def test_more_attributes_than_bits_in_a_number(spark, scratch):
    names = [f"a{i}" for i in range(70)]
    rows = [tuple(str(r >> (i - 67) & 1) if i >= 67 else "0" for i in range(70)) + (str((r >> 1 & 1) & (r >> 2)),) for r in range(8)]
    data = spark.createDataFrame(rows, ", ".join(f"{n} string" for n in [*names, "y"]))
    domains = spark.createDataFrame([(n, v) for n in names[67:] for v in "01"], "attribute string, value string")
    tree = fit_id3(data, Id3Spec(names, "y", domains), scratch + "/wide").collect()
    # y is a68 and a69: equal gains go to the earlier one, the other decides below it.
    assert {(r["path"], r["label"], r["n_rows"]) for r in tree} == {
        ("", None, 8), ("/a68=0", "0", 4), ("/a68=1", None, 4), ("/a68=1/a69=0", "0", 2), ("/a68=1/a69=1", "1", 2)
    }


def test_retraining_into_one_folder_and_resuming(spark, scratch):
    domains = spark.createDataFrame([(a, v) for a in "ab" for v in "01"], "attribute string, value string")
    spec, schema = Id3Spec(["a", "b"], "y", domains), "a string, b string, y string"
    xor = spark.createDataFrame([(x, y, str(int(x != y))) for x in "01" for y in "01"] * 2, schema)
    only_b = spark.createDataFrame([(x, y, y) for x in "01" for y in "01"] * 3, schema)
    out = scratch + "/tree"
    assert fit_id3(xor, spec, out, source="first").where("depth = 0").first()["n_rows"] == 8
    assert fit_id3(only_b, spec, out, source="second").where("depth = 0").first()["n_rows"] == 12
    assert fit_id3(xor, spec, out, max_levels=1, source="third") is None
    # The resumed run takes level 0 from its progress: other rows now would change the root.
    assert fit_id3(only_b, spec, out, source="third").where("depth = 0").first()["n_rows"] == 8
