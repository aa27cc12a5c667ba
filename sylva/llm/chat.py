"""Format reply trees as training conversations, with DataFrame operations only.

A tree holds messages that answer each other. Self-joins find the ancestors 1, 2, 4, ...
replies above every message, and combine them to all messages on the path from each leaf
to its root: their number grows with the logarithm of the depth. Paths are ranked by
score, and each chosen path becomes one text with a loss mask.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sylva.llm.common import stored

# Strings that this template or common chat tokenizers treat as control tokens. Inside texts
# a backslash after their first character disarms them; one that is there gets company.
CONTROL = r"(?=\||/?s>|/?INST\])"
END = "<|end|>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*+){CONTROL}", r"$1\\$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*+){CONTROL}", "$1$2")


def reply_paths(messages: DataFrame) -> DataFrame:
    """Every message on the path from each leaf to its root: ``tree_id``, ``leaf_id``, ``node_id``, ``height`` above the leaf.

    ``messages`` has ``tree_id``, ``node_id`` (unique in its tree) and ``parent_id`` (null, or
    absent from the tree: a root). Messages must not answer each other in a circle.
    """
    nodes = messages.select("tree_id", "node_id")
    parents = messages.select("tree_id", "node_id", F.col("parent_id").alias("above"))
    parents = parents.join(nodes.withColumnRenamed("node_id", "above"), ["tree_id", "above"]).select("tree_id", "node_id", "above")
    jumps = [stored(parents, "replies")]
    paths = nodes.join(jumps[0].select("tree_id", F.col("above").alias("node_id")), ["tree_id", "node_id"], "left_anti")
    while not jumps[-1].isEmpty():
        further = jumps[-1].toDF("tree_id", "above", "top")
        jumps.append(stored(jumps[-1].join(further, ["tree_id", "above"]).select("tree_id", "node_id", F.col("top").alias("above")), "replies"))
    paths = paths.select("tree_id", F.col("node_id").alias("leaf_id"), "node_id", F.lit(0).alias("height"))
    for k in reversed(range(len(jumps) - 1)):
        paths = stored(paths, "paths")
        higher = paths.join(jumps[k], ["tree_id", "node_id"])
        paths = paths.union(higher.select("tree_id", "leaf_id", F.col("above").alias("node_id"), F.col("height") + 2**k))
    return paths


def format_conversations(messages: DataFrame, best: int | None = None, learn: str = "assistant") -> DataFrame:
    """One formatted text per chosen root-to-leaf path.

    ``messages`` has ``tree_id``, ``node_id``, ``parent_id``, ``role``, ``text`` and ``score``. Each tree keeps
    its ``best`` paths by mean score (null: 0; ties to the smaller leaf), or all of them. Returns
    ``tree_id``, ``leaf_id``, ``formatted`` and ``loss``, the code-point ranges with the texts of role
    ``learn``. Null roles and texts count as empty; a ``|`` in a role becomes ``/``.
    """
    messages = stored(messages.select("tree_id", "node_id", "parent_id", "role", "text", "score"), "messages")
    turn = F.struct((-F.col("height")).alias("place"), F.translate(F.coalesce("role", F.lit("")), "|", "/").alias("role"), escaped(F.coalesce("text", F.lit(""))).alias("text"))
    paths = reply_paths(messages).join(messages.drop("parent_id"), ["tree_id", "node_id"])
    paths = paths.groupBy("tree_id", "leaf_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"), F.avg(F.coalesce("score", F.lit(0.0))).alias("mean"))
    if best is not None:
        rank = F.row_number().over(Window.partitionBy("tree_id").orderBy(F.desc("mean"), "leaf_id"))
        paths = paths.withColumn("rank", rank).where(F.col("rank") <= best)

    def marked(turn: Column) -> Column:
        return F.concat(F.lit("<|"), turn["role"], F.lit("|>"), turn["text"], F.lit(END))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, end: int>>").alias("spans"))

    def masked(state: Column, turn: Column) -> Column:
        begin = state["at"] + F.length(turn["role"]) + 4
        end = begin + F.length(turn["text"])
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        spans = F.when(turn["role"] == learn, F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct((end + len(END)).alias("at"), spans.alias("spans"))

    formatted = F.concat_ws("", F.transform("turns", marked))
    return paths.select("tree_id", "leaf_id", formatted.alias("formatted"), F.aggregate("turns", start, masked)["spans"].alias("loss"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of ``role`` and ``text``."""

    def turn(part: Column) -> Column:
        role = F.regexp_extract(part, r"^<\|([^|]*)\|>", 1)
        return F.struct(role.alias("role"), unescaped(F.substring(part, F.length(role) + 5, F.length(part))).alias("text"))

    parts = F.split(formatted, r"<\|end\|>", -1)
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)


def learned_texts(formatted: Column, loss: Column) -> Column:
    """The unescaped texts under the loss mask."""
    return F.transform(loss, lambda s: unescaped(F.substring(formatted, s["start"] + 1, s["end"] - s["start"])))
