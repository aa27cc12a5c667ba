"""Stretches of text that repeat themselves: maximal runs of words with a period.

A run is found from two places a period apart that have equal surroundings. To compare few
places, each scale (2, 4, 8, ... words) has its synchronising set: the positions whose hash
is the least of their neighbourhood, at one of its ends. Membership depends on the words
right behind a position only, so a run has the same positions in each of its periods.

1. Periods of up to five words come from comparing neighbours directly.
2. At scale ``t``, pairs of synchronising positions with equal surroundings that lie 3 to 6
   ``t`` words apart propose their distance as a period. How far the text agrees with itself
   at that distance, both ways, gives the run.
3. Where words repeat with a much smaller period, hashes repeat too and such positions are
   left out. The runs found at smaller scales mark these regions. A larger period can then
   only lie between two of them that touch; those periods are supplied from the places where
   they meet.

Words are numbered exactly, and documents are laid end to end with unique marks between
them, so that one array operation serves many documents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylva.llm.common import mixed, utf8_bytes

PORTION = 4 << 20  # bytes of text handled at once, or one text if it is longer
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_NONE = np.uint64(2**64 - 1)

Runs = np.ndarray  # one row per run: start, end, period


class Spans:
    """Equality of stretches of ``words``, by hashes of 1, 8, 64, ... words from every position."""

    def __init__(self, words: np.ndarray) -> None:
        self.hashes = mixed(words.astype(np.uint64) + np.uint64(1))
        self.kept, self.size = {1: self.hashes}, 1

    def double(self) -> None:
        """Go from hashes of ``size`` words to those of twice as many."""
        later = np.zeros_like(self.hashes)
        later[: max(0, len(later) - self.size)] = self.hashes[self.size :]
        self.hashes, self.size = mixed(self.hashes * _FACTOR + later), self.size * 2
        if self.size in (8, 64, 512, 4096):
            self.kept[self.size] = self.hashes

    def agreement(self, one: np.ndarray, other: np.ndarray, step: int) -> np.ndarray:
        """How many words agree from ``one`` and ``other`` on (``step`` 1), or before them (``step`` -1)."""
        length = np.zeros(len(one), np.int64)
        for size in sorted(self.kept, reverse=True):
            hashes, open_ = self.kept[size], np.arange(len(one))
            while len(open_):
                moved = length[open_] if step > 0 else -length[open_] - size
                a, b = one[open_] + moved, other[open_] + moved
                inside = (np.minimum(a, b) >= 0) & (np.maximum(a, b) + size <= len(hashes))
                open_, a, b = open_[inside], a[inside], b[inside]
                open_ = open_[hashes[a] == hashes[b]]
                length[open_] += size
        return length

    def runs(self, places: np.ndarray, periods: np.ndarray) -> Runs:
        """The maximal stretches around ``places`` with these periods, if they hold each at least twice."""
        start = places - self.agreement(places, places + periods, -1)
        end = places + periods + self.agreement(places, places + periods, 1)
        return np.stack([start, end, periods], axis=1)[end - start >= 2 * periods]


def find_runs(words: np.ndarray, lengths: np.ndarray) -> Runs:
    """All maximal runs in ``words`` that hold their smallest period at least twice, by start and end.

    ``words`` are documents of ``lengths`` words, longest first, each followed by a number
    that occurs nowhere else.
    """
    spans, found = Spans(words), [np.empty((0, 3), np.int64)]
    for period in range(1, 6):
        equal = np.concatenate([[False], words[period:] == words[:-period], [False]])
        start, end = np.flatnonzero(equal[1:] & ~equal[:-1]), np.flatnonzero(equal[:-1] & ~equal[1:])
        runs = np.stack([start, end + period, np.full(len(start), period)], axis=1)
        found.append(runs[end - start >= period])
    ends = np.cumsum(lengths + 1)
    spans.double()
    while fitting := int(np.searchsorted(-lengths, -6 * spans.size, side="right")):
        places, periods = _proposed(spans, int(ends[fitting - 1]), np.concatenate(found))
        found.append(_proper(spans.runs(places, periods)))
        spans.double()
    runs = _proper(np.concatenate(found))
    return _proper(np.concatenate([runs, spans.runs(*_between_regions(spans, runs))]))


def _proper(runs: Runs) -> Runs:
    """Distinct stretches, each with its smallest period."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    return runs[np.concatenate([[True], (runs[1:, :2] != runs[:-1, :2]).any(axis=1)])] if len(runs) else runs


def _proposed(spans: Spans, upto: int, runs: Runs) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods proposed by the synchronising set of the present scale, in the first ``upto`` words."""
    size, hashes = spans.size, spans.hashes[:upto].copy()
    small = runs[(3 * runs[:, 2] <= size) & (runs[:, 1] - runs[:, 0] >= size) & (runs[:, 1] <= upto)]
    depth = np.zeros(upto + 1, np.int64)
    np.add.at(depth, small[:, 0], 1)
    np.add.at(depth, small[:, 1] - size + 1, -1)
    hashes[np.cumsum(depth[:-1]) > 0] = _NONE

    least, width = hashes, 1
    while width < size:
        least, width = np.minimum(least[:-width], least[width:]), width * 2
    least = np.minimum(least[:-1], least[1:])  # over size + 1 positions
    chosen = np.flatnonzero((least != _NONE) & ((least == hashes[: len(least)]) | (least == hashes[size:])))
    context = mixed(spans.hashes[chosen] * _FACTOR + spans.hashes[chosen + size])
    order = np.lexsort((chosen, context))
    chosen, context = chosen[order], context[order]
    places, periods = [], []
    for after in range(1, len(chosen)):
        apart = chosen[after:] - chosen[:-after]
        near = (context[after:] == context[:-after]) & (apart < 6 * size)
        if not near.any():
            break
        near &= apart >= 3 * size
        places.append(chosen[:-after][near])
        periods.append(apart[near])
    place, period = (np.concatenate([*x, np.empty(0, np.int64)]) for x in (places, periods))
    order = np.lexsort((place, period))
    place, period = place[order], period[order]
    # Surroundings of 2 * size words are equal, so a pair that begins within the last one's lies in the same run.
    new = (np.diff(period, prepend=-1) != 0) | (np.diff(place, prepend=-1) > 2 * size)
    return place[new], period[new]


def _between_regions(spans: Spans, runs: Runs) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods proposed where two highly periodic regions with one small period touch."""
    regions = runs[runs[:, 1] - runs[:, 0] >= 9 * runs[:, 2]]
    regions = regions[np.lexsort((regions[:, 0], regions[:, 2]))]
    one, other = regions[:-1], regions[1:]
    touch = (one[:, 2] == other[:, 2]) & (other[:, 0] <= one[:, 1])
    one, other = one[touch], other[touch]
    meet, small = one[:, 1], one[:, 2]
    longest = np.minimum(one[:, 1] - one[:, 0], other[:, 1] - other[:, 0]) + small
    # Which shift by less than two small periods brings the first region in step with the second?
    row, shift = _counted(small)
    shift = shift + small[row]
    in_step = spans.agreement(meet[row] - shift, meet[row], 1) >= small[row]
    row, shift = row[in_step], shift[in_step]
    again, times = _counted(np.maximum(0, (longest[row] - shift) // small[row] + 1))
    period = shift[again] + times * small[row[again]]
    return meet[row[again]] - period, period


def _counted(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each index as often as its count says, with a running number from 0."""
    row = np.repeat(np.arange(len(counts)), counts)
    return row, np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)


def _portions(column: pa.Array) -> Iterator[tuple[int, list[list[bytes]]]]:
    """The words of some texts at a time, with the row of the first one."""
    data, offsets = utf8_bytes(column)
    start = 0
    while start < len(column):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + PORTION, side="right")) - 1)
        yield start, [data[a:b].tobytes().split() for a, b in zip(offsets[start:end], offsets[start + 1 : end + 1], strict=True)]
        start = end


def _runs_of(texts: list[list[bytes]]) -> tuple[np.ndarray, Runs]:
    """All runs of some texts, with the text of each; places count from the text's start."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    order = np.argsort(-lengths, kind="stable")
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    ends = np.cumsum(lengths[order] + 1)
    words = np.full(int(ends[-1]), -1, np.int64)
    for k, end in zip(order, ends, strict=True):
        words[end - 1 - lengths[k] : end - 1] = np.fromiter(map(numbers.__getitem__, texts[k]), np.int64, lengths[k])
    words[ends - 1] = len(numbers) + np.arange(len(ends))
    runs = find_runs(words, lengths[order])
    at = np.searchsorted(ends, runs[:, 0], side="right")
    runs[:, :2] -= (ends - 1 - lengths[order])[at, None]
    return order[at], runs


def periodic_runs(documents: DataFrame, min_words: int = 12) -> DataFrame:
    """All periodic runs of every document, and its text without their repetitions.

    ``documents`` has a ``text``, split at ASCII white space into words. A run is a stretch of
    at least ``min_words`` words that holds its smallest period at least twice and cannot be
    extended. Columns ``runs`` (``start`` word from 0, ``length`` and ``period``, by start, then
    period) and ``collapsed`` (all words but those after the first period of a run, joined by one
    space) are added, or replaced if there; other columns stay. Null and empty texts have no runs
    and collapse to an empty text. Rows that repeat are handled each; an empty table stays empty.
    """
    documents = documents.drop("runs", "collapsed")
    run = "array<struct<start: bigint, length: bigint, period: bigint>>"
    schema = documents.select("*", F.expr(f"cast(array() as {run})").alias("runs"), F.lit("").alias("collapsed")).schema

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in _portions(batch.column("text")):
                row, runs = _runs_of(texts)
                long = runs[:, 1] - runs[:, 0] >= min_words
                row, runs = row[long], runs[long]
                order = np.lexsort((runs[:, 2], runs[:, 0], row))
                row, (start, end, period) = row[order], runs[order].T
                fields = [pa.array(x) for x in (start, end - start, period)]
                bounds = np.searchsorted(row, np.arange(len(texts) + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(bounds), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
                for k in np.unique(row):
                    depth = np.zeros(len(texts[k]) + 1, np.int64)
                    own = slice(bounds[k], bounds[k + 1])
                    np.add.at(depth, start[own] + period[own], 1)
                    np.add.at(depth, end[own], -1)
                    texts[k] = [texts[k][i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
                collapsed = pa.array([b" ".join(t).decode() for t in texts], pa.string())
                part = batch.slice(first, len(texts))
                yield pa.RecordBatch.from_arrays([*part.columns, lists, collapsed], schema.names)

    return documents.mapInArrow(found, schema)
