"""Counting statistics behind ID3: value counts, entropy and information gain.

Every statistic starts from one compressed table: ``groupBy(keys +
attributes + target).count()``. On review data that table has a few hundred
rows however large the input is, and Spark builds it with partial
aggregation, so a hot key never reaches a single task. Unpivoting,
per-attribute sums and gains then run on the compressed table only.

All functions take and return DataFrames; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylva.functions.entropy import entropy_from_sums, plog2p, xlog2x

WEIGHT = "n_rows"


def weighted_counts(df: DataFrame, columns: Sequence[str], weight: str | None = None) -> DataFrame:
    """Rows per distinct combination of ``columns`` (NULL is a value), as ``n_rows``.

    With ``weight`` the input is already weighted and weights are summed.
    """
    agg = F.sum(weight) if weight else F.count(F.lit(1))
    return df.groupBy(*columns).agg(agg.cast("bigint").alias(WEIGHT))


def unpivot_attributes(
    df: DataFrame, attributes: Sequence[str], keep: Sequence[str], value_name: str = "value"
) -> DataFrame:
    """One row per input row and attribute: ``keep..., attribute, position, value``.

    Values are cast to text (integers as digits, booleans 'true'/'false') so
    attributes of different types share one column.
    """
    entries = [
        F.struct(
            F.lit(a).alias("attribute"),
            F.lit(i).alias("position"),
            F.col(a).cast("string").alias(value_name),
        )
        for i, a in enumerate(attributes)
    ]
    return df.select(*keep, F.inline(F.array(*entries)))


def contingency_counts(
    df: DataFrame,
    attributes: Sequence[str],
    target: str,
    group_cols: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Rows per ``(group, attribute, value, target)``: ``attribute, position, value, target, n_rows``."""
    compressed = weighted_counts(df, [*group_cols, *attributes, target], weight)
    long = unpivot_attributes(compressed, attributes, [*group_cols, target, WEIGHT])
    return long.groupBy(*group_cols, "attribute", "position", "value", target).agg(
        F.sum(WEIGHT).cast("bigint").alias(WEIGHT)
    )


def attribute_gains(contingency: DataFrame, target: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """Entropy, conditional entropy and information gain per ``(group, attribute)``.

    Input is a contingency table (``attribute, position, value, target,
    n_rows`` plus group columns) in which every occurring value, NULL
    included, is a group. Output: group columns, ``attribute, position,
    n_rows, target_entropy, conditional_entropy, gain``; a gain below 0 from
    rounding is reported as 0.
    """
    keys = [*group_cols, "attribute", "position"]
    # One pass over the contingency table builds both the per-value and the
    # per-class sums, told apart by grouping_id().
    level = contingency.groupingSets(
        [[*keys, "value"], [*keys, target]], *keys, "value", target
    ).agg(
        F.sum(WEIGHT).alias("m"),
        F.sum(xlog2x(WEIGHT)).alias("s_fine"),
        F.grouping_id().alias("gid"),
    )
    by_value = F.col("gid") == 1  # target is aggregated away
    sums = level.groupBy(*keys).agg(
        F.sum(F.when(by_value, F.col("m"))).cast("bigint").alias(WEIGHT),
        F.sum(F.when(by_value, xlog2x("m"))).alias("s_v"),
        F.sum(F.when(by_value, F.col("s_fine"))).alias("s_vc"),
        F.sum(F.when(~by_value, xlog2x("m"))).alias("s_c"),
    )
    n = F.col(WEIGHT)
    h = entropy_from_sums(n, F.col("s_c"))
    cond = F.when(n > 0, (F.col("s_v") - F.col("s_vc")) / n.cast("double")).otherwise(F.lit(0.0))
    return sums.select(
        *keys,
        WEIGHT,
        h.alias("target_entropy"),
        cond.alias("conditional_entropy"),
        F.greatest(h - cond, F.lit(0.0)).alias("gain"),
    )


def information_gain(
    df: DataFrame, attributes: Sequence[str], target: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Gain of every attribute for ``target`` in one scan of ``df``."""
    return attribute_gains(contingency_counts(df, attributes, target, group_cols), target, group_cols)


def best_attribute(gains: DataFrame, group_cols: Sequence[str] = (), decimals: int = 9) -> DataFrame:
    """The attribute with the highest gain rounded to ``decimals``; ties go to the lower position."""
    rank = F.struct(F.round("gain", decimals), -F.col("position"))
    return gains.groupBy(*group_cols).agg(
        F.max_by("attribute", rank).alias("attribute"),
        F.max_by("gain", rank).alias("gain"),
    )


def class_counts(df: DataFrame, target: str, group_cols: Sequence[str] = (), weight: str | None = None) -> DataFrame:
    """Rows per ``(group, target)`` as ``n_rows``."""
    return weighted_counts(df, [*group_cols, target], weight)


def entropy(df: DataFrame, target: str, group_cols: Sequence[str] = (), weight: str | None = None) -> DataFrame:
    """``n_rows`` and the entropy of ``target`` per group (0 for an empty input)."""
    counts = class_counts(df, target, group_cols, weight)
    out = counts.groupBy(*group_cols).agg(
        F.sum(WEIGHT).cast("bigint").alias(WEIGHT), F.sum(xlog2x(WEIGHT)).alias("s_c")
    )
    if not group_cols:
        # A global aggregate yields one row even on empty input.
        out = out.select(F.coalesce(F.col(WEIGHT), F.lit(0).cast("bigint")).alias(WEIGHT), "s_c")
    return out.select(*group_cols, WEIGHT, entropy_from_sums(F.col(WEIGHT), F.coalesce("s_c", F.lit(0.0))).alias("entropy"))


def entropy_terms(df: DataFrame, target: str) -> DataFrame:
    """Per class: ``label, n_rows, term`` with ``term = p log2 p``."""
    counts = class_counts(df, target)
    total = F.sum(WEIGHT).over(_whole())
    return counts.select(F.col(target).alias("label"), WEIGHT, plog2p(F.col(WEIGHT), total).alias("term"))


def _whole():
    from pyspark.sql import Window

    return Window.partitionBy()


def majority_label(
    class_table: DataFrame, target: str, group_cols: Sequence[str] = (), label_name: str = "label"
) -> DataFrame:
    """Most frequent ``target`` per group from a class-count table; ties go to the smaller value."""
    return class_table.groupBy(*group_cols).agg(
        F.sum(WEIGHT).cast("bigint").alias(WEIGHT),
        F.min_by(target, F.struct(-F.col(WEIGHT), F.col(target))).alias(label_name),
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows per value of each column: ``attribute, value, n_rows`` with values as text."""
    compressed = weighted_counts(df, list(columns))
    long = unpivot_attributes(compressed, columns, [WEIGHT])
    return long.groupBy("attribute", "value").agg(F.sum(WEIGHT).cast("bigint").alias(WEIGHT))


def expand_branches(df: DataFrame, attributes: Sequence[str], domains: DataFrame) -> DataFrame:
    """Rows per declared ``(attribute, value)``, 0 for an empty branch.

    ``domains`` holds ``attribute, position, value``; occurring values that are
    not declared appear in no row.
    """
    counts = value_counts(df, attributes)
    declared = domains.where(F.col("attribute").isin(list(attributes)))
    return declared.join(counts, ["attribute", "value"], "left").select(
        "attribute", "position", "value", F.coalesce(F.col(WEIGHT), F.lit(0).cast("bigint")).alias(WEIGHT)
    )


def stop_test(df: DataFrame, node_cols: Sequence[str], target: str, min_rows: int = 2) -> DataFrame:
    """Per node: ``n_rows``, ``n_classes`` and ``is_leaf`` (too few rows or one class)."""
    counts = class_counts(df, target, node_cols)
    nodes = counts.groupBy(*node_cols).agg(
        F.sum(WEIGHT).cast("bigint").alias(WEIGHT), F.count(F.lit(1)).cast("bigint").alias("n_classes")
    )
    return nodes.withColumn("is_leaf", (F.col(WEIGHT) < min_rows) | (F.col("n_classes") == 1))
