"""Training and evaluating ID3 trees on reviews and weather observations.

Review trees learn the helpfulness label from the five encoded attributes of
the current version of each review, on the keyed train split. Weather trees
learn ``play_baseball`` from four raw attributes. Every training job writes
its node table to a folder (by default a new folder under the session's
checkpoint directory) and returns it as read back from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.functions import sql_fragments as Q
from sylva.operators import current as C
from sylva.operators import features as Fe
from sylva.operators.lines import review_records
from sylva.operators.stats import WEIGHT
from sylva.plans.depth_cut import accuracy_by_depth
from sylva.plans.id3 import DECLARED_ORDER, GAIN, Id3Spec, fit_id3, grow_levels, q
from sylva.plans.routing import predict_by_path
from sylva.session import job_dir, written
from sylva.sources.csv import read_csv
from sylva.sources.tables import read_domains, read_weather
from sylva.sources.text import read_lines
from sylva.jobs.reviews import split_features

REVIEW_DEFAULT_LABEL = "false"
WEATHER_ATTRIBUTES = ["outlook", "temperature", "humidity", "wind"]
WEATHER_TARGET = "play_baseball"


def review_training_rows(
    spark: SparkSession, data_dir: str, seed: int = C.SPLIT_SEED, keep: list[str] | None = None, only: str | None = None
) -> DataFrame:
    """Current review features with their keyed split; ``only`` keeps one split."""
    return split_features(spark, data_dir, keep, only, seed)


def review_tree(
    spark: SparkSession,
    data_dir: str,
    name: str,
    attributes: list[str],
    criterion: str = GAIN,
    output: str | None = None,
    seed: int = C.SPLIT_SEED,
    group_cols: tuple[str, ...] = (),
    domains: DataFrame | None = None,
    infer: tuple[str, ...] = (),
    weight: str | None = None,
    rows: DataFrame | None = None,
    max_levels: int | None = None,
    progress_dir: str | None = None,
    min_rows: int = 2,
) -> DataFrame | None:
    keep = list(group_cols) + [a for a in attributes if a not in Fe.REVIEW_ATTRIBUTES]
    if rows is None:
        rows = review_training_rows(spark, data_dir, seed, keep, only="train")
    spec = Id3Spec(
        attributes=attributes,
        target=Fe.REVIEW_TARGET,
        domains=read_domains(spark, data_dir, "reviews") if domains is None else domains,
        infer=infer,
        weight=weight,
        criterion=criterion,
        group_cols=group_cols,
        default_label=REVIEW_DEFAULT_LABEL,
        min_rows=min_rows,
    )
    return fit_id3(rows, spec, output or job_dir(spark, name), progress_dir, max_levels, source=f"{data_dir} seed {seed}")


def train_review_tree(spark: SparkSession, data_dir: str, output: str | None = None, seed: int = C.SPLIT_SEED) -> DataFrame:
    """The main job: an ID3 tree by information gain over the five review attributes."""
    return review_tree(spark, data_dir, "review_tree", Fe.REVIEW_ATTRIBUTES, GAIN, output, seed)


MIN_ROWS_TO_SPLIT = 50


def train_review_tree_min_rows(
    spark: SparkSession, data_dir: str, output: str | None = None, min_rows: int = MIN_ROWS_TO_SPLIT
) -> DataFrame:
    """The main tree with a larger minimum node size: nodes under ``min_rows`` rows become leaves."""
    return review_tree(spark, data_dir, "review_tree_min_rows", Fe.REVIEW_ATTRIBUTES, GAIN, output, min_rows=min_rows)


def train_review_tree_declared_order(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Same job, but every node splits on its first unused attribute."""
    return review_tree(spark, data_dir, "review_tree_declared", Fe.REVIEW_ATTRIBUTES, DECLARED_ORDER, output)


def train_review_tree_no_rating(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Four-attribute variant without star rating."""
    return review_tree(spark, data_dir, "review_tree_no_rating", Fe.REVIEW_ATTRIBUTES_NO_RATING, GAIN, output)


def train_review_tree_with_category(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Product category as a sixth attribute; its domain is the categories seen in training."""
    attrs = [*Fe.REVIEW_ATTRIBUTES, "product_category"]
    return review_tree(spark, data_dir, "review_tree_category", attrs, GAIN, output, infer=("product_category",))


def train_tree_from_landing_files(
    spark: SparkSession, landing_dir: str, domains: DataFrame, output: str | None = None, seed: int = C.SPLIT_SEED
) -> DataFrame:
    """The main tree trained straight from tab-separated landing files.

    Repeated headers and blank lines are skipped; every other line is one record, repeats
    included. ``domains`` holds the declared ``attribute, value`` rows.
    """
    features = Fe.featurize_reviews(review_records(read_lines(spark, landing_dir)), keep=["review_id"])
    train = features.where(C.keyed_split(seed=seed) == "train")
    return review_tree(spark, landing_dir, "landing_tree", Fe.REVIEW_ATTRIBUTES, GAIN, output, seed, rows=train, domains=domains)


def train_tree_from_csv(spark: SparkSession, csv_dir: str, target: str, output: str | None = None) -> DataFrame:
    """A tree for column ``target`` of headered CSV files, with every other column as an attribute.

    Attributes stand in header order and take the values seen in training as their domains.
    Empty fields are NULL; rows without a target are left out.
    """
    table = read_csv(spark, csv_dir)
    rows = table.select(*[F.when(q(c) != "", q(c)).alias(c) for c in table.columns])
    spec = Id3Spec(attributes=[c for c in table.columns if c != target], target=target)
    return fit_id3(rows, spec, output or job_dir(spark, "csv_tree"), source=csv_dir)


def train_trees_per_category(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """One tree per product category, all grown together in one level-wise job."""
    return review_tree(
        spark, data_dir, "review_trees_per_category", Fe.REVIEW_ATTRIBUTES, GAIN, output, group_cols=("product_category",)
    )


def grow_tree_one_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """The root's decision and its children's own decisions: levels 0 and 1 of the main tree."""
    train = review_training_rows(spark, data_dir, only="train")
    spec = Id3Spec(
        attributes=Fe.REVIEW_ATTRIBUTES,
        target=Fe.REVIEW_TARGET,
        domains=read_domains(spark, data_dir, "reviews"),
        default_label=REVIEW_DEFAULT_LABEL,
    )
    return grow_levels(train, spec, job_dir(spark, "review_tree_levels"), 2)


def resume_review_tree_training(
    spark: SparkSession, data_dir: str, output: str | None = None, levels_before_stop: int = 2
) -> DataFrame:
    """Train the main tree in two runs: stop after some levels, restart, finish.

    The second run continues from the progress the first one saved and gives
    the same node table as an uninterrupted run.
    """
    out = output or job_dir(spark, "review_tree_resumed")
    progress = f"{out}_progress"
    first = review_tree(spark, data_dir, "review_tree", Fe.REVIEW_ATTRIBUTES, GAIN, out, max_levels=levels_before_stop, progress_dir=progress)
    if first is not None:
        return first
    return review_tree(spark, data_dir, "review_tree", Fe.REVIEW_ATTRIBUTES, GAIN, out, progress_dir=progress)


# -- evaluation --------------------------------------------------------------

def _test_rows(spark: SparkSession, data_dir: str, keep: list[str] | None = None) -> DataFrame:
    return review_training_rows(spark, data_dir, keep=keep, only="test")


def combinations(rows: DataFrame, *columns: str) -> DataFrame:
    """Each combination of ``columns`` and the label with its number of rows.

    Rows with equal features end at one leaf, so only the few combinations are routed.
    """
    return rows.groupBy(*columns, Fe.REVIEW_TARGET).agg(F.count(F.lit(1)).alias(WEIGHT))


def held_out_accuracy(tree: DataFrame, test: DataFrame, attributes: list[str]) -> DataFrame:
    """One row: ``n_leaves`` of ``tree``, and ``n_test``, ``n_correct`` and ``accuracy`` on weighted test rows."""
    leaves = tree.agg(F.count_if(F.col("split_attribute").isNull()).alias("n_leaves"))
    right = F.when(F.col("prediction") == F.col(Fe.REVIEW_TARGET), F.col(WEIGHT)).otherwise(0)
    sums = predict_by_path(test, tree, attributes).agg(
        F.coalesce(F.sum(WEIGHT), F.lit(0)).alias("n_test"), F.coalesce(F.sum(right), F.lit(0)).alias("n_correct")
    )
    return leaves.crossJoin(sums).withColumn("accuracy", F.try_divide("n_correct", "n_test"))  # one row each


def evaluate_review_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the train split, score the test split, count (target, prediction)."""
    tree = train_review_tree(spark, data_dir)
    scored = predict_by_path(combinations(_test_rows(spark, data_dir), *Fe.REVIEW_ATTRIBUTES), tree, Fe.REVIEW_ATTRIBUTES)
    return scored.groupBy(Fe.REVIEW_TARGET, "prediction").agg(F.sum(WEIGHT).alias(WEIGHT))


def predict_reviews_with_trained_tree(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Train the main tree, then score every current review with it and write the predictions."""
    tree = train_review_tree(spark, data_dir)
    rows = review_training_rows(spark, data_dir)
    scored = predict_by_path(rows, tree, Fe.REVIEW_ATTRIBUTES).select("review_id", "split", Fe.REVIEW_TARGET, "prediction")
    path = output or job_dir(spark, "review_tree_predictions")
    scored.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def compare_tree_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the gain-ordered and the declared-order trees for every test review."""
    by_gain = train_review_tree(spark, data_dir)
    declared = train_review_tree_declared_order(spark, data_dir)
    test = _test_rows(spark, data_dir)
    scored = predict_by_path(test, by_gain, Fe.REVIEW_ATTRIBUTES, name="prediction_gain")
    scored = predict_by_path(scored, declared, Fe.REVIEW_ATTRIBUTES, name="prediction_declared")
    return scored.select("review_id", Fe.REVIEW_TARGET, "prediction_gain", "prediction_declared")


def confusion_matrix_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's test reviews scored by that category's own tree."""
    trees = train_trees_per_category(spark, data_dir)
    test = combinations(_test_rows(spark, data_dir, ["product_category"]), "product_category", *Fe.REVIEW_ATTRIBUTES)
    scored = predict_by_path(test, trees, Fe.REVIEW_ATTRIBUTES, group_cols=["product_category"])
    return scored.groupBy("product_category", Fe.REVIEW_TARGET, "prediction").agg(F.sum(WEIGHT).alias(WEIGHT))


def tree_accuracy_by_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-split accuracy of the main tree cut at every depth.

    At each cut, internal nodes of that depth answer with their training
    majority; the table shows how much each extra level adds on held-out
    reviews, and where it starts to overfit.
    """
    tree = train_review_tree(spark, data_dir)
    # Both splits come from one current-version pass; the plan reads the
    # reviews once and reuses that shuffle for the two sides.
    rows = review_training_rows(spark, data_dir)
    train, test = rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")
    return accuracy_by_depth(train, test, tree, Fe.REVIEW_ATTRIBUTES, Fe.REVIEW_TARGET)


def tree_accuracy_by_min_rows(spark: SparkSession, data_dir: str, sizes: tuple[int, ...] = (2, 10, 50, 200)) -> DataFrame:
    """Test-split accuracy and leaves of the main tree for several minimum node sizes.

    Smaller nodes become leaves. The reviews are read and compressed to weighted attribute
    combinations once for all trees; the few combinations then stand for the test rows.
    """
    rows = written(combinations(review_training_rows(spark, data_dir), "split", *Fe.REVIEW_ATTRIBUTES), "split_features")
    train, test = rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")
    found = None
    for size in sizes:
        tree = review_tree(spark, data_dir, f"review_tree_min_{size}", Fe.REVIEW_ATTRIBUTES, rows=train, min_rows=size, weight=WEIGHT)
        one = held_out_accuracy(tree, test, Fe.REVIEW_ATTRIBUTES).select(F.lit(size).alias("min_rows"), "*")
        found = one if found is None else found.union(one)
    return found


def category_tree_accuracy_by_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product category, test-split accuracy of that category's own tree cut at every depth.

    Small categories grow deep trees on few rows; this shows per category
    whether the deeper levels still help on held-out reviews.
    """
    trees = train_trees_per_category(spark, data_dir)
    rows = review_training_rows(spark, data_dir, keep=["product_category"])
    train, test = rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")
    return accuracy_by_depth(
        train, test, trees, Fe.REVIEW_ATTRIBUTES, Fe.REVIEW_TARGET, group_cols=["product_category"]
    )


# -- weather -------------------------------------------------------------------

def _weather_tree(spark: SparkSession, data_dir: str, criterion: str, output: str | None) -> DataFrame:
    rows = read_weather(spark, data_dir).where(F.col(WEATHER_TARGET).isNotNull())
    spec = Id3Spec(
        attributes=WEATHER_ATTRIBUTES,
        target=WEATHER_TARGET,
        domains=read_domains(spark, data_dir, "weather"),
        criterion=criterion,
        default_label=None,
    )
    return fit_id3(rows, spec, output or job_dir(spark, f"weather_tree_{criterion}"), source=data_dir)


def train_weather_tree(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """ID3 tree by gain predicting play_baseball from the raw weather attributes."""
    return _weather_tree(spark, data_dir, GAIN, output)


def train_weather_tree_declared_order(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Weather tree where every node splits on its first unused attribute."""
    return _weather_tree(spark, data_dir, DECLARED_ORDER, output)



# -- reference SQL (DuckDB, tables as views under their names) ----------------

_TEXT_ATTRS = ", ".join(f"CAST({a} AS VARCHAR) AS {a}" for a in Fe.REVIEW_ATTRIBUTES)
_SPLIT = "CASE WHEN substr(md5(review_id || ':42'), 1, 8) < 'e6666666' THEN 'train' ELSE 'test' END"
_CURRENT = (
    f"SELECT {Q.review_features('review_id, exported_at, product_category')}, {_SPLIT} AS split FROM product_reviews "
    "QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY exported_at DESC) = 1"
)
_TRAIN = f"SELECT review_id, product_category, {_TEXT_ATTRS}, target FROM ({_CURRENT}) WHERE split = 'train'"
_TEST = f"SELECT review_id, product_category, {_TEXT_ATTRS}, target FROM ({_CURRENT}) WHERE split = 'test'"
_REVIEW_DOMAINS = "SELECT attribute, value FROM feature_domains WHERE dataset = 'reviews'"
_CATEGORY_DOMAINS = f"{_REVIEW_DOMAINS} UNION ALL SELECT DISTINCT 'product_category', product_category FROM ({_TRAIN})"

TRAIN_REVIEW_TREE_SQL = Q.id3_sql(_TRAIN, Fe.REVIEW_ATTRIBUTES, "target", _REVIEW_DOMAINS, default_label="'false'")
TRAIN_REVIEW_TREE_MIN_ROWS_SQL = Q.id3_sql(
    _TRAIN, Fe.REVIEW_ATTRIBUTES, "target", _REVIEW_DOMAINS, default_label="'false'", min_rows=MIN_ROWS_TO_SPLIT
)
TRAIN_REVIEW_TREE_DECLARED_ORDER_SQL = Q.id3_sql(
    _TRAIN, Fe.REVIEW_ATTRIBUTES, "target", _REVIEW_DOMAINS, declared_order=True, default_label="'false'"
)
TRAIN_REVIEW_TREE_NO_RATING_SQL = Q.id3_sql(
    _TRAIN, Fe.REVIEW_ATTRIBUTES_NO_RATING, "target", _REVIEW_DOMAINS, default_label="'false'"
)
TRAIN_REVIEW_TREE_WITH_CATEGORY_SQL = Q.id3_sql(
    _TRAIN, [*Fe.REVIEW_ATTRIBUTES, "product_category"], "target", _CATEGORY_DOMAINS, default_label="'false'"
)
TRAIN_TREES_PER_CATEGORY_SQL = Q.id3_sql(
    _TRAIN, Fe.REVIEW_ATTRIBUTES, "target", _REVIEW_DOMAINS, group="product_category", default_label="'false'"
)
GROW_TREE_ONE_LEVEL_SQL = Q.id3_sql(_TRAIN, Fe.REVIEW_ATTRIBUTES, "target", _REVIEW_DOMAINS, default_label="'false'", levels=2)
RESUME_REVIEW_TREE_TRAINING_SQL = TRAIN_REVIEW_TREE_SQL
_WEATHER_ROWS = "SELECT outlook, temperature, humidity, wind, play_baseball FROM weather_days"
_WEATHER_DOMAINS = "SELECT attribute, value FROM feature_domains WHERE dataset = 'weather'"
TRAIN_WEATHER_TREE_SQL = Q.id3_sql(_WEATHER_ROWS, WEATHER_ATTRIBUTES, WEATHER_TARGET, _WEATHER_DOMAINS)
TRAIN_WEATHER_TREE_DECLARED_ORDER_SQL = Q.id3_sql(
    _WEATHER_ROWS, WEATHER_ATTRIBUTES, WEATHER_TARGET, _WEATHER_DOMAINS, declared_order=True
)


def _routed(tree_sql: str, name: str, group: str | None = None, rows: str = "test_rows") -> str:
    route = Q.route_sql(f"SELECT * FROM {rows}", tree_sql, Fe.REVIEW_ATTRIBUTES, "review_id", group)
    return route.replace("tree AS MATERIALIZED", f"tree_{name} AS MATERIALIZED").replace(
        "JOIN tree ", f"JOIN tree_{name} "
    ).replace("walk", f"walk_{name}").replace("stops", f"stops_{name}").replace("routed", f"routed_{name}")


_PREDICT = "CASE WHEN at_leaf THEN label = 'true' END"
EVALUATE_REVIEW_TREE_SQL = (
    f"WITH RECURSIVE test_rows AS MATERIALIZED ({_TEST}), {_routed(TRAIN_REVIEW_TREE_SQL, 'g')} "
    f"SELECT t.target, {_PREDICT} AS prediction, count(*) AS n_rows FROM routed_g r JOIN test_rows t USING (review_id) GROUP BY ALL"
)
COMPARE_TREE_PREDICTIONS_SQL = (
    f"WITH RECURSIVE test_rows AS MATERIALIZED ({_TEST}), {_routed(TRAIN_REVIEW_TREE_SQL, 'g')}, "
    f"{_routed(TRAIN_REVIEW_TREE_DECLARED_ORDER_SQL, 'd')} "
    f"SELECT t.review_id, t.target, CASE WHEN g.at_leaf THEN g.label = 'true' END AS prediction_gain, "
    f"CASE WHEN d.at_leaf THEN d.label = 'true' END AS prediction_declared "
    "FROM test_rows t JOIN routed_g g USING (review_id) JOIN routed_d d USING (review_id)"
)
CONFUSION_MATRIX_BY_CATEGORY_SQL = (
    f"WITH RECURSIVE test_rows AS MATERIALIZED ({_TEST}), {_routed(TRAIN_TREES_PER_CATEGORY_SQL, 'c', 'product_category')} "
    f"SELECT t.product_category, t.target, {_PREDICT} AS prediction, count(*) AS n_rows "
    "FROM routed_c r JOIN test_rows t USING (review_id) GROUP BY ALL"
)
PREDICT_REVIEWS_WITH_TRAINED_TREE_SQL = (
    f"WITH RECURSIVE all_rows AS MATERIALIZED (SELECT review_id, split, {_TEXT_ATTRS}, target FROM ({_CURRENT})), "
    f"{_routed(TRAIN_REVIEW_TREE_SQL, 'a', rows='all_rows')} "
    f"SELECT t.review_id, t.split, t.target, {_PREDICT} AS prediction FROM routed_a r JOIN all_rows t USING (review_id)"
)

# Every test review judged at every cut depth of its tree: above its stop node
# by the training majority of the node it passes at that depth, else by its
# stop node.
def _accuracy_by_depth_sql(tree_sql: str, group: str | None = None) -> str:
    def cols(alias: str) -> str:
        return f"{alias}.{group}, " if group else ""

    def same(a: str, b: str) -> str:
        return f" AND {a}.{group} = {b}.{group}" if group else ""

    plain = f"{group}, " if group else ""
    return f"""
WITH RECURSIVE train_rows AS MATERIALIZED (SELECT * FROM ({_TRAIN}) WHERE target IS NOT NULL),
test_rows AS MATERIALIZED (SELECT * FROM ({_TEST}) WHERE target IS NOT NULL),
{_routed(tree_sql, 'tr', group, rows='train_rows')},
{_routed(tree_sql, 'te', group, rows='test_rows')},
majority AS (
    SELECT {plain}path, CAST(target AS VARCHAR) AS majority FROM (
        SELECT {cols('w')}w.path, t.target, count(*) AS n FROM walk_tr w JOIN train_rows t ON t.review_id = w.review_id
        GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY {plain}path ORDER BY n DESC, CAST(target AS VARCHAR)) = 1),
stop_te AS (
    SELECT {cols('r')}r.review_id, r.path, r.at_leaf, r.label, w.depth AS stop_depth
    FROM routed_te r JOIN walk_te w ON w.review_id = r.review_id AND w.path = r.path),
cuts AS (SELECT DISTINCT {plain}depth FROM tree_te),
judged AS (
    SELECT {cols('c')}c.depth,
           CASE WHEN c.depth < s.stop_depth THEN m.majority = CAST(t.target AS VARCHAR)
                ELSE coalesce(s.at_leaf AND s.label = CAST(t.target AS VARCHAR), false) END AS correct,
           c.depth < s.stop_depth OR s.at_leaf AS scored
    FROM cuts c JOIN stop_te s ON TRUE{same('s', 'c')} JOIN test_rows t ON t.review_id = s.review_id
    LEFT JOIN walk_te w ON w.review_id = s.review_id AND w.depth = c.depth
    LEFT JOIN majority m ON m.path = w.path{same('m', 'w')}),
per_cut AS (
    SELECT {plain}depth, count(*) AS n_rows, count(*) FILTER (WHERE scored) AS n_scored,
           count(*) FILTER (WHERE correct) AS n_correct
    FROM judged GROUP BY ALL),
leaves AS (
    SELECT {cols('c')}c.depth, count(*) FILTER (WHERE (t.split_attribute IS NULL AND t.depth <= c.depth)
                                        OR (t.split_attribute IS NOT NULL AND t.depth = c.depth)) AS n_leaves
    FROM cuts c JOIN tree_te t ON TRUE{same('t', 'c')} GROUP BY ALL)
SELECT {cols('l')}l.depth, l.n_leaves, coalesce(p.n_rows, 0) AS n_rows, coalesce(p.n_scored, 0) AS n_scored,
       coalesce(p.n_correct, 0) AS n_correct, CASE WHEN p.n_rows > 0 THEN p.n_correct / p.n_rows END AS accuracy
FROM leaves l LEFT JOIN per_cut p ON p.depth = l.depth{same('p', 'l')}
"""


TREE_ACCURACY_BY_DEPTH_SQL = _accuracy_by_depth_sql(TRAIN_REVIEW_TREE_SQL)
CATEGORY_TREE_ACCURACY_BY_DEPTH_SQL = _accuracy_by_depth_sql(TRAIN_TREES_PER_CATEGORY_SQL, "product_category")
