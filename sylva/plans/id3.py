"""Multiway ID3 trees grown level by level with distributed aggregations.

Training reads the input once and compresses it to weighted rows, one per
distinct ``(group, attributes, target)`` combination. Each level of the tree
is then decided for all of its nodes together:

1. sum weights per ``(node, attribute, value, target)`` over the attributes
   not yet used on the node's path, and per ``(node, target)``;
2. derive each node's size, class count, majority label and the best
   attribute (highest gain rounded to 9 decimals, ties to the earlier
   attribute, or simply the first unused attribute in declared order);
3. a node is a leaf when it has under ``min_rows`` rows, no attribute left
   or a single class; otherwise it gets one child per declared value of its
   split attribute, and rows move to the child their value names. Rows with
   a NULL or undeclared value stay at the node.

Every level's decisions, the next level's nodes and the routed rows are
written under the run's progress folder before the next level starts. That
cuts the lineage, survives lost executors, and lets a stopped run resume at
the first unfinished level with the same result. Nothing is collected to
the driver: the tree stays a DataFrame and is written once as a node table

    path, parent_path, depth, branch_value, split_attribute, label, n_rows

where ``path`` is ``''`` for the root and ``parent path + '/' + attribute +
'=' + value`` below it (see ``child_path`` for values that look like a path).
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from sylva.functions.entropy import entropy_from_sums, xlog2x
from sylva.operators.stats import WEIGHT
from sylva.sources.storage import committed, exists, read_parquet, write_parquet

NODE_COLUMNS = ["path", "parent_path", "depth", "branch_value", "split_attribute", "label", WEIGHT]
# Names the trainer uses for its own columns while growing a tree.
RESERVED_COLUMNS = {*NODE_COLUMNS, "used", "offered", "kind", "value", "n", "best"}

GAIN = "gain"
DECLARED_ORDER = "declared_order"
# Pseudo-attribute (position -1) under which every row is counted once, for
# class counts; it is told apart by its position, never by its name.
NODE_ATTRIBUTE = "(node)"


def q(name: str) -> Column:
    """A column by name, quoted so names with spaces or dots work."""
    return F.col(f"`{name}`")


def child_path(path: Column, attribute: Column, value: Column) -> Column:
    """The path of the child that ``value`` leads to; different branches never share one.

    A ``/`` that starts something like a further step (``/y=``) inside a value gets a
    backslash, and backslashes before it or at the value's end are doubled. Other values
    stand as they are.
    """
    text = F.regexp_replace(F.regexp_replace(value, r"(\\*)(/[^/]*=)", r"$1$1\\$2"), r"(\\+)\z", "$1$1")
    return F.concat(path, F.lit("/"), attribute, F.lit("="), text)


@dataclass
class Id3Spec:
    """What to learn and how.

    ``domains`` holds ``attribute, value`` (text) rows: the declared values of
    each attribute, one child per value. Attributes in ``infer``, or all of them
    without ``domains``, take their distinct values in the training rows instead.
    ``default_label`` labels empty nodes. ``group_cols`` grows one independent
    tree per group. ``weight`` names a column that says how many rows a row stands for. With
    ``choices`` each node splits on the best of that many attributes, drawn at random by ``seed``
    from those left.
    """

    attributes: Sequence[str]
    target: str
    domains: DataFrame | None = None
    criterion: str = GAIN
    group_cols: Sequence[str] = field(default_factory=tuple)
    default_label: str | None = None
    min_rows: int = 2
    decimals: int = 9
    infer: Sequence[str] = ()
    weight: str | None = None
    choices: int = 0
    seed: int = 0

    def __post_init__(self):
        if self.criterion not in (GAIN, DECLARED_ORDER):
            raise ValueError(f"unknown criterion {self.criterion!r}")
        if len(set(self.attributes)) != len(self.attributes):
            raise ValueError("attributes repeat")
        clash = {*self.attributes, self.target, *self.group_cols} & RESERVED_COLUMNS
        if clash:
            raise ValueError(f"attribute, target or group names clash with node-table columns: {sorted(clash)}")


def _sql_string(text: str) -> str:
    """``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_ident(name: str) -> str:
    """``name`` as a quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


class Id3Trainer:
    """Grows ID3 trees for one ``Id3Spec``, with progress kept in ``progress_dir``.

    Layout of the progress folder:

    * ``rows0`` -- the compressed weighted rows, all at the roots;
    * ``roots`` -- the root nodes (one per group);
    * ``domains`` -- the declared values, deduplicated;
    * ``level=k`` -- one write per level, partitioned by ``kind``:
      ``decisions`` (the decided nodes of level ``k``), ``rows`` (the rows
      routed to level ``k + 1``) and, when level ``k + 1`` has no attribute
      left, ``leaves`` (its nodes, all leaves, decided at once).

    Level ``k`` is complete once ``level=k`` is committed, so a restarted run
    continues at the first level without a commit marker.
    """

    def __init__(self, spark: SparkSession, spec: Id3Spec, progress_dir: str):
        self.spark = spark
        self.spec = spec
        self.dir = progress_dir.rstrip("/")
        self.groups = list(spec.group_cols)
        self.keys = [*self.groups, "path"]
        self.attrs = list(spec.attributes)
        self.schemas: dict[str, StructType] = {}
        self.levels = 0

    # -- storage -----------------------------------------------------------
    def _level_dir(self, level: int) -> str:
        return f"{self.dir}/level={level}"

    def _part(self, level: int, kind: str) -> str:
        return f"{self._level_dir(level)}/kind={kind}"

    def _rows_schema(self) -> StructType:
        if "rows" not in self.schemas:
            self.schemas["rows"] = self.spark.read.parquet(f"{self.dir}/rows0").schema
        return self.schemas["rows"]

    def _decision_schema(self) -> StructType:
        if "decisions" not in self.schemas:
            by_name = {f.name: f for f in self._rows_schema().fields}
            self.schemas["decisions"] = StructType(
                [by_name[g] for g in self.groups]
                + [
                    StructField("path", StringType()),
                    StructField("parent_path", StringType()),
                    StructField("depth", IntegerType()),
                    StructField("branch_value", StringType()),
                    StructField("split_attribute", StringType()),
                    StructField("label", StringType()),
                    StructField(WEIGHT, LongType()),
                    StructField("used", ArrayType(StringType())),
                ]
            )
        return self.schemas["decisions"]

    def _read_part(self, level: int, kind: str) -> DataFrame:
        """One kind of a level's output; empty when the level wrote no row of that kind."""
        schema = self._rows_schema() if kind == "rows" else self._decision_schema()
        path = self._part(level, kind)
        if not exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return read_parquet(self.spark, path, schema)

    def _rows(self, level: int) -> DataFrame:
        if level == 0:
            return read_parquet(self.spark, f"{self.dir}/rows0", self._rows_schema())
        return self._read_part(level - 1, "rows")

    def _decisions(self, level: int) -> DataFrame:
        return self._read_part(level, "decisions")

    def _write_level(self, level: int, parts: dict[str, DataFrame]) -> None:
        """Write every kind of a level's output in one job."""
        out = None
        for kind, df in parts.items():
            tagged = df.withColumn("kind", F.lit(kind))
            out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
        out.write.mode("overwrite").partitionBy("kind").parquet(self._level_dir(level))

    def _finished_at(self, level: int) -> bool:
        """True when level ``level`` is decided and has no internal node."""
        return self._decisions(level).where(F.col("split_attribute").isNotNull()).isEmpty()

    def _written_levels(self) -> int:
        level = 0
        while committed(self.spark, self._level_dir(level)):
            level += 1
        return level

    def resume_point(self) -> tuple[int, bool]:
        """(first level to decide, whether training is already finished); sets ``levels``."""
        if not (committed(self.spark, f"{self.dir}/rows0") and committed(self.spark, f"{self.dir}/roots")):
            return 0, False
        written = self._written_levels()
        self.levels = written
        if written == 0:
            return 0, False
        last = written - 1
        if exists(self.spark, self._part(last, "leaves")):
            self.levels = written + 1
            return written + 1, True
        if self._finished_at(last):
            return written, True
        return written, False

    # -- level 0 -----------------------------------------------------------
    def _start(self, data: DataFrame) -> None:
        s = self.spec
        text_attrs = [q(a).cast("string").alias(a) for a in self.attrs]
        weight = q(s.weight) if s.weight else F.lit(1)
        rows = data.where(q(s.target).isNotNull()).select(*[q(g) for g in self.groups], *text_attrs, q(s.target), weight.alias(WEIGHT))
        # The only pass over the input: partial aggregation keeps hot keys
        # from reaching one task, and the result is bounded by the number of
        # distinct attribute combinations, not by the input size.
        compressed = rows.groupBy(*self.groups, *self.attrs, s.target).agg(F.sum(WEIGHT).alias(WEIGHT))
        level0 = compressed.select(
            *self.groups, F.lit("").alias("path"), F.array().cast("array<string>").alias("used"), *self.attrs, s.target, WEIGHT
        )
        self.schemas["rows"] = write_parquet(level0, f"{self.dir}/rows0")
        root = [
            F.lit("").alias("path"),
            F.lit(None).cast("string").alias("parent_path"),
            F.lit(0).alias("depth"),
            F.lit(None).cast("string").alias("branch_value"),
            F.array().cast("array<string>").alias("used"),
        ]
        if self.groups:
            nodes = self._rows(0).select(*self.groups).distinct().select(*self.groups, *root)
        else:
            nodes = self.spark.range(1).select(*root)
        self.schemas["roots"] = write_parquet(nodes, f"{self.dir}/roots")

    # -- one level ---------------------------------------------------------
    def _value_of(self, attribute: Column) -> Column:
        """The row's value of the attribute named in column ``split_attribute``."""
        whens = " ".join(f"WHEN {_sql_string(a)} THEN {_sql_ident(a)}" for a in self.attrs)
        return F.expr(f"CASE split_attribute {whens} END") if self.attrs else F.lit(None).cast("string")

    def _domains(self) -> DataFrame:
        """Declared and inferred values per attribute, collected once per run and kept with the progress."""
        path = f"{self.dir}/domains"
        if "domains" not in self.schemas and not committed(self.spark, path):
            declared = self.spec.domains
            inferred = self.attrs if declared is None else self.spec.infer
            values = self.spark.createDataFrame([], "attribute string, value string")
            if declared is not None:
                values = declared.select("attribute", F.col("value").cast("string").alias("value"))
            if inferred:
                seen = F.inline(F.array(*[F.struct(F.lit(a).alias("attribute"), q(a).alias("value")) for a in inferred]))
                values = values.union(self._rows(0).select(seen).where("value IS NOT NULL"))
            self.schemas["domains"] = write_parquet(values.distinct().withColumnRenamed("attribute", "split_attribute"), path)
        return read_parquet(self.spark, path, self.schemas.get("domains"))

    def _children(self, internal: DataFrame, level: int) -> DataFrame:
        """One node of ``level`` per declared value of each split node's attribute."""
        return internal.join(self._domains(), "split_attribute").select(
            *self.groups,
            child_path(F.col("path"), F.col("split_attribute"), F.col("value")).alias("path"),
            F.col("path").alias("parent_path"),
            F.lit(level).alias("depth"),
            F.col("value").alias("branch_value"),
            F.array_append("used", F.col("split_attribute")).alias("used"),
        )

    def _nodes(self, level: int) -> DataFrame:
        """The nodes of ``level``: the roots, or the children of the level above."""
        if level == 0:
            return read_parquet(self.spark, f"{self.dir}/roots", self.schemas.get("roots"))
        internal = self._decisions(level - 1).where(F.col("split_attribute").isNotNull())
        return self._children(internal, level)

    def _first_unused(self) -> Column:
        whens = " ".join(f"WHEN NOT array_contains(used, {_sql_string(a)}) THEN {_sql_string(a)}" for a in self.attrs)
        return F.expr(f"CASE {whens} END") if self.attrs else F.lit(None).cast("string")

    def _offered(self) -> Column:
        """The attributes that a node chooses between."""
        s = self.spec
        free = F.filter(F.array(*map(F.lit, self.attrs)).cast("array<string>"), lambda a: ~F.array_contains("used", a))
        if not s.choices:
            return free
        node = [F.lit(s.seed), *map(q, self.keys)]
        drawn = F.array_sort(F.transform(free, lambda a: F.struct(F.xxhash64(*node, a).alias("rank"), a.alias("name"))))
        return F.slice(drawn, 1, s.choices)["name"]

    def _cells(self, rows: DataFrame) -> DataFrame:
        """Weights per ``(node, attribute, value, class)`` for the attributes still free at each node.

        Every row also counts under a pseudo-attribute holding one value, which
        gives the node's class counts even when no attribute is left. The sums
        use partial aggregation before the shuffle, so a node holding most of
        the rows (the root, a hot group) never sends its rows to one task:
        only per-task partial cell counts move. The result is small (nodes x
        values x classes) and is partitioned and cached by node, so every
        later aggregate, window and join of the level runs without a shuffle.
        """
        s = self.spec
        entries = [f"named_struct('attribute', {_sql_string(NODE_ATTRIBUTE)}, 'position', -1, 'value', '')"] + [
            f"named_struct('attribute', {_sql_string(a)}, 'position', {i}, 'value', CAST({_sql_ident(a)} AS STRING))"
            for i, a in enumerate(self.attrs)
        ]
        long = rows.withColumn("offered", self._offered()).select(
            *self.keys, "used", "offered", s.target, WEIGHT, F.expr(f"inline(array({', '.join(entries)}))")
        )
        free = F.expr("position < 0 OR array_contains(offered, attribute)")
        cells = long.where(free).groupBy(*self.keys, "used", "attribute", "position", "value", s.target).agg(
            F.sum(WEIGHT).alias("n_vc")
        )
        return cells.repartition(*self.keys).persist()

    def _node_stats(self, cells: DataFrame) -> DataFrame:
        """Per node: size, class count, majority label, entropy and best attribute."""
        s = self.spec
        keys = self.keys
        classes = cells.where(F.col("position") < 0)
        stats = classes.groupBy(*keys, "used").agg(
            F.sum("n_vc").alias("n"),
            F.count(F.lit(1)).alias("n_classes"),
            F.min_by(s.target, F.struct(-F.col("n_vc"), F.col(s.target))).alias("majority"),
            F.sum(xlog2x("n_vc")).alias("s_c"),
        )
        if not self.attrs:
            return stats.select(*keys, "n", "n_classes", "majority", F.lit(None).cast("string").alias("best"))
        if s.criterion == DECLARED_ORDER:
            return stats.select(*keys, "n", "n_classes", "majority", self._first_unused().alias("best"))

        by_value = Window.partitionBy(*keys, "attribute", "value")
        attr_cells = cells.where(F.col("position") >= 0).select(
            "*",
            F.sum("n_vc").over(by_value).alias("n_v"),
            (F.row_number().over(by_value.orderBy(s.target)) == 1).alias("first_of_value"),
        )
        per_attr = attr_cells.groupBy(*keys, "attribute", "position").agg(
            F.sum(F.when(F.col("first_of_value"), xlog2x("n_v"))).alias("s_v"),
            F.sum(xlog2x("n_vc")).alias("s_vc"),
        )
        # Both sides are partitioned by node already: merge joins need no shuffle.
        scored = per_attr.join(stats.hint("merge"), keys).select(
            *keys,
            "attribute",
            "position",
            F.greatest(
                entropy_from_sums(F.col("n"), F.col("s_c")) - (F.col("s_v") - F.col("s_vc")) / F.col("n").cast("double"),
                F.lit(0.0),
            ).alias("gain"),
        )
        rank = F.struct(F.round("gain", s.decimals), -F.col("position"))
        best = scored.groupBy(*keys).agg(F.max_by("attribute", rank).alias("best"))
        return stats.join(best.hint("merge"), keys, "left").select(*keys, "n", "n_classes", "majority", "best")

    def _decision_columns(self, is_leaf: Column, split: Column, label: Column, n: Column) -> list[Column]:
        return [
            *self.groups,
            "path",
            "parent_path",
            F.col("depth").cast("int").alias("depth"),
            "branch_value",
            F.when(~is_leaf, split).alias("split_attribute"),
            F.when(is_leaf, label).alias("label"),
            n.alias(WEIGHT),
            "used",
        ]

    def _route(self, rows: DataFrame, internal: DataFrame) -> DataFrame:
        """Move rows of split nodes to the child their value names; NULL or undeclared values stay."""
        s = self.spec
        return (
            rows.drop("used")
            .join(internal.select(*self.keys, "split_attribute", "used"), self.keys)
            .withColumn("value", self._value_of(F.col("split_attribute")))
            .join(self._domains(), ["split_attribute", "value"], "left_semi")
            .select(
                *self.groups,
                child_path(F.col("path"), F.col("split_attribute"), F.col("value")).alias("path"),
                F.array_append("used", F.col("split_attribute")).alias("used"),
                *self.attrs,
                s.target,
                WEIGHT,
            )
        )

    def _leaves(self, children: DataFrame, rows: DataFrame) -> DataFrame:
        """Decide nodes with no attribute left: each is a leaf with its majority label."""
        s = self.spec
        counts = rows.groupBy(*self.keys, s.target).agg(F.sum(WEIGHT).alias(WEIGHT))
        stats = counts.groupBy(*self.keys).agg(
            F.sum(WEIGHT).alias("n"), F.min_by(s.target, F.struct(-F.col(WEIGHT), F.col(s.target))).alias("majority")
        )
        n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
        label = F.when(n == 0, F.lit(s.default_label).cast("string")).otherwise(F.col("majority").cast("string"))
        return children.join(stats, self.keys, "left").select(
            *self._decision_columns(F.lit(True), F.lit(None).cast("string"), label, n)
        )

    def _decide(self, level: int, last_too: bool = True) -> int:
        """Decide every node of ``level`` in one job; return the levels decided, 0 when none splits.

        The same job writes the rows routed to the next level, or, when the
        next level has no attribute left and ``last_too`` holds, that level's
        nodes, which are all leaves (then 2 is returned).
        """
        s = self.spec
        rows = self._rows(level)
        cells = self._cells(rows)
        stats = self._node_stats(cells)
        n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
        is_leaf = (
            (n < s.min_rows) | (F.size("used") == len(self.attrs)) | (F.col("n_classes") == 1) | F.col("best").isNull()
        )
        label = F.when(n == 0, F.lit(s.default_label).cast("string")).otherwise(F.col("majority").cast("string"))
        decided = self._nodes(level).join(stats, self.keys, "left").select(
            *self._decision_columns(is_leaf, F.col("best"), label, n)
        )
        internal = decided.where(F.col("split_attribute").isNotNull())
        moved = self._route(rows, internal)
        # The number of splitting nodes is observed while the level is
        # written, so deciding whether to go on costs no extra job.
        watch = Observation(f"level-{level}")
        parts = {"decisions": decided.observe(watch, F.count_if(F.col("split_attribute").isNotNull()).alias("n_internal"))}
        last = last_too and level + 1 == len(self.attrs)
        if last:
            parts["leaves"] = self._leaves(self._children(internal, level + 1), moved)
        else:
            parts["rows"] = moved
        try:
            self._write_level(level, parts)
        finally:
            cells.unpersist()
        if watch.get["n_internal"] == 0:
            return 0
        return 2 if last else 1

    # -- driver loop -------------------------------------------------------
    def run(self, data: DataFrame, max_levels: int | None = None) -> bool:
        """Grow the trees; stop after ``max_levels`` new levels. True when finished.

        Afterwards ``levels`` is the number of decided levels.
        """
        level, finished = self.resume_point()
        if finished:
            return True
        if level == 0:
            self._start(data)
        grown = 0
        while max_levels is None or grown < max_levels:
            decided = self._decide(level, last_too=max_levels is None or grown + 2 <= max_levels)
            if decided == 0:
                self.levels = level + 1
                return True
            level += decided
            grown += decided
            self.levels = level
            if decided == 2:
                return True
        return False

    def node_table(self) -> DataFrame:
        """All decided nodes of all levels, as the node table."""
        parts = []
        for level in range(self._written_levels()):
            parts.append(self._decisions(level))
            if exists(self.spark, self._part(level, "leaves")):
                parts.append(self._read_part(level, "leaves"))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.select(*self.groups, *NODE_COLUMNS)


def fit_id3(
    data: DataFrame,
    spec: Id3Spec,
    output: str,
    progress_dir: str | None = None,
    max_levels: int | None = None,
    source: str = "",
) -> DataFrame | None:
    """Train, write the node table to ``output`` and return it as read back.

    ``progress_dir`` (default ``output + '_progress'``) holds the progress of
    every run by level. A stopped run resumes where it ended if it had the
    same settings and ``source``, which names the input and its seed; any other
    call trains afresh and replaces the node table. With ``max_levels`` at most
    that many levels are grown in this call; if the tree is not finished then,
    None is returned.
    """
    spark = data.sparkSession
    output = output.rstrip("/")
    trainer = Id3Trainer(spark, spec, _run_dir(spark, spec, progress_dir or f"{output}_progress", source))
    finished = trainer.run(data, max_levels)
    if not finished:
        return None
    final = f"{output}/nodes"
    trainer.node_table().write.mode("overwrite").parquet(final)
    return spark.read.parquet(final)


def _run_dir(spark: SparkSession, spec: Id3Spec, progress_dir: str, source: str) -> str:
    """The folder of the last run if it stopped early and had the same settings, else a new one."""
    names = ("attributes", "target", "criterion", "group_cols", "default_label", "min_rows", "decimals", "infer", "weight", "choices", "seed")
    settings = json.dumps([source, *(str(getattr(spec, n)) for n in names)])
    run = 0
    while committed(spark, f"{progress_dir}/run-{run}/settings"):
        run += 1
    if run:
        last = f"{progress_dir}/run-{run - 1}"
        same = spark.read.text(f"{last}/settings").first()[0] == settings
        if same and not Id3Trainer(spark, spec, last).resume_point()[1]:
            return last
    new = f"{progress_dir}/run-{run}"
    spark.createDataFrame([(settings,)], "value string").coalesce(1).write.mode("overwrite").text(f"{new}/settings")
    return new


def grow_levels(data: DataFrame, spec: Id3Spec, progress_dir: str, levels: int) -> DataFrame:
    """Decide the first ``levels`` levels and return those nodes, as in the full tree."""
    trainer = Id3Trainer(data.sparkSession, spec, progress_dir)
    trainer.run(data, max_levels=levels)
    return trainer.node_table().where(F.col("depth") < levels)


def load_tree(spark: SparkSession, output: str) -> DataFrame:
    """Reload a node table written by ``fit_id3``."""
    return spark.read.parquet(f"{output.rstrip('/')}/nodes")
