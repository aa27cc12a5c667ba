"""Text quality scores from a support vector machine on Naive Bayes features.

A text is the set of its character n-grams. Each n-gram indicator is scaled by the log
ratio of its frequency in the two classes, and a linear hinge-loss model is fitted on the
scaled indicators by dual coordinate descent. A logistic curve, fitted on rows kept out of
that fit, turns its margins into scores.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylva.llm.common import sliced, utf8_bytes

GRAM_BITS = 18  # n-grams are hashed to this many bits


@dataclass(frozen=True)
class QualityModel:
    """One weight per hashed n-gram, and the logistic curve from margin to score."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def score(self, grams: np.ndarray) -> float:
        margin = self.weights[grams].sum() / np.sqrt(max(len(grams), 1)) + self.bias
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30))))


def gram_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct hashed 1- to 3-byte n-grams of every text (null: none)."""
    data, offsets = utf8_bytes(column)
    data = data.astype(np.uint32)
    for start, end in zip(offsets[:-1], offsets[1:], strict=True):
        one = data[start:end] + 1
        two = one[:-1] * np.uint32(257) + one[1:]
        three = two[:-1] * np.uint32(257) + one[2:]
        present = np.zeros(1 << GRAM_BITS, bool)
        for codes in (one, two, three):
            present[(codes * np.uint32(2654435769)) >> np.uint32(32 - GRAM_BITS)] = True
        yield np.flatnonzero(present).astype(np.int32)


def fit_quality_model(labelled: DataFrame, max_rows: int = 12_000, rounds: int = 12, seed: int = 0) -> QualityModel:
    """Fit on ``labelled``: columns ``doc_id``, ``text`` and ``label`` (1 good, 0 bad).

    At most about ``max_rows`` rows are used, chosen by a hash of their id, so the fit costs
    the same however many labels there are; one task does it, and the driver gets the weights alone.
    Rows whose label is neither 0 nor 1 are ignored.
    With fewer than two rows of a class every text gets the share of label 1 (0.5 without labels).
    """
    labelled = labelled.where(F.col("label").isin(0, 1))
    share = min(1.0, max_rows / max(labelled.count(), 1))
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_000)) < share * 1_000_000)

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            sets = pa.array([g.tobytes() for g in gram_sets(batch.column("text"))], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sets, batch.column("label")], ["doc_id", "grams", "label"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, labels = [], [np.empty(0, np.int32)]
        for batch in batches:
            data, offsets = utf8_bytes(batch.column("grams"))
            sets += [data[a:b].view(np.int32) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            labels.append(batch.column("label").to_numpy())
        model = _fitted(sets, np.concatenate(labels), rounds, np.random.default_rng(seed))
        yield pa.RecordBatch.from_pydict({"model": [pickle.dumps(model)]})

    rows = chosen.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.col("label").cast("int").alias("label"))
    rows = rows.mapInArrow(grams, "doc_id long, grams binary, label int")
    found = rows.repartition(1).sortWithinPartitions("doc_id").mapInArrow(fit, "model binary").first()
    return pickle.loads(found["model"]) if found else _fitted([], np.empty(0, np.int32), rounds, np.random.default_rng(seed))


def _fitted(sets: list[np.ndarray], labels: np.ndarray, rounds: int, rng: np.random.Generator) -> QualityModel:
    size, good = 1 << GRAM_BITS, labels == 1
    if min(good.sum(), (~good).sum()) < 2:
        share = (good.sum() + 1) / (len(labels) + 2)
        return QualityModel(np.zeros(size), 0.0, 0.0, float(np.log(share / (1 - share))))
    order = rng.permutation(len(labels))
    held = np.zeros(len(labels), bool)
    for members in (order[good[order]], order[~good[order]]):
        held[members[: max(1, len(members) // 5)]] = True

    counts = np.ones((2, size))
    for row in np.flatnonzero(~held):
        counts[int(good[row]), sets[row]] += 1
    totals = [(~held & ~good).sum() + 2, (~held & good).sum() + 2]
    ratio = np.log(counts[1] / totals[1]) - np.log(counts[0] / totals[0])

    # Dual coordinate descent: each step solves one row's multiplier, between 0 and its cost, exactly.
    sign = np.where(good, 1.0, -1.0)
    cost = np.where(good, 0.5 * len(labels) / good.sum(), 0.5 * len(labels) / (~good).sum())
    scales = [1 / np.sqrt(max(len(s), 1)) for s in sets]
    norms = [float(np.square(ratio[s] * scale).sum()) + 1 for s, scale in zip(sets, scales, strict=True)]
    weights, bias, alpha = np.zeros(size), 0.0, np.zeros(len(labels))
    for _ in range(rounds):
        for i in rng.permutation(np.flatnonzero(~held)):
            columns, x = sets[i], ratio[sets[i]] * scales[i]
            slack = 1 - sign[i] * (weights[columns] @ x + bias)
            new = min(max(alpha[i] + slack / norms[i], 0.0), cost[i])
            if new != alpha[i]:
                step = (new - alpha[i]) * sign[i]
                weights[columns] += step * x
                bias += step
                alpha[i] = new
    margins = np.array([weights[sets[i]] @ ratio[sets[i]] * scales[i] + bias for i in np.flatnonzero(held)])
    slope, offset = _logistic(margins, good[held])
    return QualityModel(weights * ratio, bias, slope, offset)


def _logistic(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the curve that fits the classes best, by Newton's method with a weak prior."""
    x = np.stack([margins, np.ones(len(margins))], axis=1)
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    found = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ found, -30, 30)))
        slope = x.T @ (target - p) - 1e-2 * (found - [1.0, 0.0])
        found = found + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), slope)
    return max(float(found[0]), 1e-3), float(found[1])


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``documents`` (any columns, a ``text`` among them) with a ``quality`` from 0 to 1.

    A null text scores as an empty one. A column that is already named ``quality`` is replaced.
    """
    documents = documents.drop("quality")
    schema = documents.selectExpr("*", "double(0) as quality").schema
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            scores = [shared.value.score(grams) for grams in gram_sets(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, "quality"])

    return documents.mapInArrow(scored, schema)
