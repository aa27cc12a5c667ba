"""Jobs over saved tree models: inspection, validation, routing and scoring.

Saved models live in ``tree_nodes.parquet``; a model's dataset is the part
of its id before the first '_'. Review models score the encoded current
reviews; weather models score raw weather observations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.functions import sql_fragments as Q
from sylva.jobs.reviews import current_features
from sylva.operators import features as Fe
from sylva.operators.stats import WEIGHT
from sylva.plans import trees as Tr
from sylva.plans.routing import route_saved, text_values
from sylva.session import job_dir
from sylva.sources.tables import read_domains, read_tree_nodes, read_weather
from sylva.jobs.trees import WEATHER_ATTRIBUTES

REVIEW_MODELS = "reviews_"
WEATHER_MODELS = "weather_"


def _models(spark: SparkSession, data_dir: str, prefix: str) -> DataFrame:
    return read_tree_nodes(spark, data_dir).where(F.col("model_id").startswith(prefix))


def _routed_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = current_features(spark, data_dir)
    return route_saved(rows, _models(spark, data_dir, REVIEW_MODELS), text_values(Fe.REVIEW_ATTRIBUTES), ["review_id"])


def _routed_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where reviews stop, with their number: equal features end at one node, so each combination is routed once."""
    features = [*Fe.REVIEW_ATTRIBUTES, Fe.REVIEW_TARGET]
    rows = current_features(spark, data_dir).groupBy(*features).agg(F.count(F.lit(1)).alias(WEIGHT))
    return route_saved(rows, _models(spark, data_dir, REVIEW_MODELS), text_values(Fe.REVIEW_ATTRIBUTES), [Fe.REVIEW_TARGET, WEIGHT])


def _write_and_reload(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    path = job_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def tree_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tr.tree_summary(read_tree_nodes(spark, data_dir))


def tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tr.tree_rules(read_tree_nodes(spark, data_dir))


def validate_tree_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tr.validate_tree_model(read_tree_nodes(spark, data_dir), read_domains(spark, data_dir))


def route_rows_to_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    return _routed_reviews(spark, data_dir).select("review_id", "model_id", "node_id", "at_leaf")


def leaf_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tr.leaf_coverage(_routed_combinations(spark, data_dir))


def node_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tr.node_statistics(_routed_combinations(spark, data_dir), _models(spark, data_dir, REVIEW_MODELS))


def score_reviews_with_saved_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every current review with every saved review model; predictions are written to a table."""
    routed = _routed_reviews(spark, data_dir)
    scored = routed.select(
        "review_id", "model_id", F.when(F.col("at_leaf"), F.coalesce(F.col("label") == F.lit("true"), F.lit(False))).alias("prediction")
    )
    return _write_and_reload(scored, spark, "review_predictions")


def score_weather_with_saved_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict play_baseball for every observation with every saved weather model."""
    rows = read_weather(spark, data_dir)
    routed = route_saved(rows, _models(spark, data_dir, WEATHER_MODELS), text_values(WEATHER_ATTRIBUTES), ["day_id"])
    scored = routed.select("day_id", "model_id", F.when(F.col("at_leaf"), F.col("label")).alias("prediction"))
    return _write_and_reload(scored, spark, "weather_predictions")


# -- reference SQL (DuckDB, tables as views under their names) ----------------

TREE_SUMMARY_SQL = (
    "SELECT model_id, count(*) AS n_nodes, count_if(split_attribute IS NULL) AS n_leaves, "
    "count_if(split_attribute IS NULL AND n_rows = 0) AS n_empty_leaves, CAST(max(depth) AS INTEGER) AS max_depth, "
    "max(CASE WHEN parent_id IS NULL THEN split_attribute END) AS root_attribute FROM tree_nodes GROUP BY model_id"
)
TREE_RULES_SQL = """
WITH RECURSIVE walk(model_id, leaf_id, node_id, depth, term) AS (
    SELECT model_id, node_id, node_id, depth, CAST(NULL AS VARCHAR) FROM tree_nodes WHERE split_attribute IS NULL
    UNION ALL
    SELECT w.model_id, w.leaf_id, p.node_id, p.depth, p.split_attribute || ' = ' || c.branch_value
    FROM walk w JOIN tree_nodes c ON c.node_id = w.node_id AND c.model_id = w.model_id
    JOIN tree_nodes p ON p.node_id = c.parent_id AND p.model_id = c.model_id
)
SELECT l.model_id, l.node_id, coalesce(string_agg(w.term, ' AND ' ORDER BY w.depth), '') AS rule, l.label, l.n_rows
FROM tree_nodes l LEFT JOIN walk w ON w.leaf_id = l.node_id AND w.term IS NOT NULL
WHERE l.split_attribute IS NULL GROUP BY l.model_id, l.node_id, l.label, l.n_rows
"""


def _walk_sql(rows: str, values: dict[str, str], prefix: str, keys: str) -> str:
    """A recursive walk of every row through every model; one output row per node on each route."""
    pick = " ".join(f"WHEN '{a}' THEN w.{c}" for a, c in values.items())
    cols = ", ".join(values.values())
    wcols = ", ".join(f"w.{c}" for c in values.values())
    rcols = ", ".join(f"r.{c}" for c in values.values())
    kcols = ", ".join(f"w.{k.strip()}" for k in keys.split(","))
    rkeys = ", ".join(f"r.{k.strip()}" for k in keys.split(","))
    return f"""
    models AS (SELECT * FROM tree_nodes WHERE starts_with(model_id, '{prefix}')),
    walk AS (
        SELECT {rkeys}, m.model_id, m.node_id, m.depth, {rcols}
        FROM ({rows}) r CROSS JOIN (SELECT model_id, node_id, depth FROM models WHERE parent_id IS NULL) m
        UNION ALL
        SELECT {kcols}, c.model_id, c.node_id, c.depth, {wcols}
        FROM walk w
        JOIN models p ON p.model_id = w.model_id AND p.node_id = w.node_id AND p.split_attribute IS NOT NULL
        JOIN models c ON c.model_id = p.model_id AND c.parent_id = p.node_id
             AND c.branch_value = CASE p.split_attribute {pick} END
    ),
    stops AS (
        SELECT {keys}, model_id, arg_max(node_id, depth) AS node_id FROM walk GROUP BY ALL
    ),
    routed AS (
        SELECT s.*, m.split_attribute IS NULL AS at_leaf, m.label FROM stops s JOIN models m USING (model_id, node_id)
    )"""


_REVIEW_VALUES = {a: f"v_{a}" for a in Fe.REVIEW_ATTRIBUTES}
_REVIEW_ROWS = (
    "SELECT review_id, target, " + ", ".join(f"CAST({a} AS VARCHAR) AS v_{a}" for a in Fe.REVIEW_ATTRIBUTES) + " FROM feat"
)
_REVIEW_WALK = f"WITH RECURSIVE {Q.current_features_cte()}, {_walk_sql(_REVIEW_ROWS, _REVIEW_VALUES, REVIEW_MODELS, 'review_id, target')}"
ROUTE_ROWS_TO_LEAVES_SQL = f"{_REVIEW_WALK} SELECT review_id, model_id, node_id, at_leaf FROM routed"
LEAF_COVERAGE_SQL = (
    f"{_REVIEW_WALK} SELECT model_id, count(*) AS n_rows, count_if(at_leaf) AS n_at_leaf, count_if(NOT at_leaf) AS n_stuck "
    "FROM routed GROUP BY model_id"
)
NODE_STATISTICS_SQL = (
    f"{_REVIEW_WALK}, reach AS (SELECT model_id, node_id, count(*) AS n, count_if(target) AS t FROM walk GROUP BY ALL) "
    "SELECT m.model_id, m.node_id, coalesce(n, 0) AS n_rows, coalesce(t, 0) AS n_true, "
    "CASE WHEN coalesce(n, 0) = 0 OR t = 0 OR t = n THEN 0.0 "
    "ELSE -((t / n) * log2(t / n) + ((n - t) / n) * log2((n - t) / n)) END AS entropy "
    "FROM models m LEFT JOIN reach r ON r.model_id = m.model_id AND r.node_id = m.node_id"
)
SCORE_REVIEWS_WITH_SAVED_TREE_SQL = (
    f"{_REVIEW_WALK} SELECT review_id, model_id, CASE WHEN at_leaf THEN coalesce(label = 'true', false) END AS prediction FROM routed"
)
_WEATHER_VALUES = {a: f"v_{a}" for a in WEATHER_ATTRIBUTES}
_WEATHER_ROWS = "SELECT day_id, " + ", ".join(f"{a} AS v_{a}" for a in WEATHER_ATTRIBUTES) + " FROM weather_days"
SCORE_WEATHER_WITH_SAVED_TREE_SQL = (
    f"WITH RECURSIVE {_walk_sql(_WEATHER_ROWS, _WEATHER_VALUES, WEATHER_MODELS, 'day_id')} "
    "SELECT day_id, model_id, CASE WHEN at_leaf THEN label END AS prediction FROM routed"
)
VALIDATE_TREE_MODEL_SQL = """
WITH RECURSIVE n AS (SELECT * FROM tree_nodes),
dom AS (SELECT DISTINCT dataset, attribute, value FROM feature_domains),
dsize AS (SELECT dataset, attribute, count(*) AS k FROM dom GROUP BY ALL),
checked AS (
    SELECT n.model_id, n.node_id, n.parent_id, n.split_attribute,
           (n.parent_id IS NOT NULL AND par.node_id IS NULL) AS bad_parent,
           CASE WHEN n.parent_id IS NULL THEN n.depth <> 0
                ELSE par.node_id IS NULL OR n.depth <> par.depth + 1 END AS bad_depth,
           ((n.split_attribute IS NULL) = (n.label IS NULL)) AS bad_kind
    FROM n LEFT JOIN n par ON par.model_id = n.model_id AND par.node_id = n.parent_id
),
kids AS (
    SELECT i.model_id, i.node_id, count(c.node_id) AS n_children, count(DISTINCT c.branch_value) AS n_distinct,
           count(d.value) AS n_matching, max(coalesce(ds.k, 0)) AS k
    FROM (SELECT model_id, node_id, split_attribute, split_part(model_id, '_', 1) AS dataset FROM n
          WHERE split_attribute IS NOT NULL) i
    LEFT JOIN n c ON c.model_id = i.model_id AND c.parent_id = i.node_id
    LEFT JOIN dom d ON d.dataset = i.dataset AND d.attribute = i.split_attribute AND d.value = c.branch_value
    LEFT JOIN dsize ds ON ds.dataset = i.dataset AND ds.attribute = i.split_attribute
    GROUP BY ALL
),
anc AS (
    SELECT model_id, node_id, parent_id AS ancestor_id, 1 AS hops FROM n WHERE parent_id IS NOT NULL
    UNION ALL
    SELECT a.model_id, a.node_id, p.parent_id, a.hops + 1 FROM anc a
    JOIN n p ON p.model_id = a.model_id AND p.node_id = a.ancestor_id
    WHERE p.parent_id IS NOT NULL AND a.hops < (SELECT count(*) FROM n)
),
repeats AS (
    SELECT DISTINCT a.model_id, a.node_id FROM anc a
    JOIN n x ON x.model_id = a.model_id AND x.node_id = a.ancestor_id
    JOIN n me ON me.model_id = a.model_id AND me.node_id = a.node_id
    WHERE x.split_attribute = me.split_attribute
)
SELECT c.model_id, count_if(c.parent_id IS NULL) AS n_roots,
       count_if(c.bad_parent OR c.bad_depth OR c.bad_kind
                OR coalesce(k.n_children <> k.k OR k.n_distinct <> k.n_children OR k.n_matching <> k.n_children, false)
                OR r.node_id IS NOT NULL) AS n_faulty,
       count_if(c.parent_id IS NULL) = 1 AND n_faulty = 0 AS is_valid
FROM checked c
LEFT JOIN kids k ON k.model_id = c.model_id AND k.node_id = c.node_id
LEFT JOIN repeats r ON r.model_id = c.model_id AND r.node_id = c.node_id
GROUP BY c.model_id
"""
