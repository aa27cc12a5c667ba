"""Remove passages that repeat across or within documents, with sampled suffix arrays.

Every run of ``LENGTH`` bytes (a window) that also starts earlier is a repeat. Sorting all
suffixes of a corpus would take many times its size, so suffixes are sampled by content:
each window belongs to its smallest ``GRAM``-byte substring, the anchor, and neighbouring
windows with one anchor form a stretch. Equal windows have equal anchors.

1. Stretches are dealt out by anchor. Each partition keeps a logarithmic family of sorted
   arrays (``SuffixLevels``): a new batch is sorted, merge-scanned against the existing
   levels, and levels of similar size merge. Of equal stretches the earliest stays; the
   others are repeats as a whole.
2. Different stretches with one anchor may share some windows. Only these are read again,
   and their windows go through the same kind of family one by one.

Arrays are ordered by a 64-bit fingerprint of the suffixes' bytes, not alphabetically: only
equality over the full length matters here.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylva.llm.common import mixed, sliced, stored, utf8_bytes

LENGTH = 100
GRAM = 24
SEGMENT = 1 << 21  # bytes handled at a time; longer texts are cut into overlapping segments
RUN = 100_000  # stretches sorted together before they meet the levels
CROWD = 20_000  # different stretches with one anchor, beyond which their windows are dealt out singly

_BASE = np.uint64(0x9E3779B97F4A7C15)
_POWERS = {n: np.uint64(pow(0x9E3779B97F4A7C15, n, 1 << 64)) for n in (1, 2, 4, 8)}
_OTHER = np.uint64(0xC2B2AE3D27D4EB4F)
_PLACE = np.uint64((1 << 22) - 1)


class SuffixLevels:
    """Sorted arrays of fingerprints, each with the earliest place where it was seen."""

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Take in a batch; returns the rows, old or new, that repeat an earlier one.

        The first two columns of ``rows``, document and start, say which is earlier.
        """
        order = np.lexsort((rows[:, 1], rows[:, 0], keys))
        keys, rows = keys[order], rows[order]
        first = np.r_[True, keys[1:] != keys[:-1]] if len(keys) else np.empty(0, bool)
        repeats = [rows[~first]]
        keys, rows = keys[first], rows[first]
        for known, places in self.levels:
            at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
            hit = np.flatnonzero(known[at] == keys)
            at, new = at[hit], rows[hit]
            old = places[at]
            earlier = (new[:, 0] < old[:, 0]) | ((new[:, 0] == old[:, 0]) & (new[:, 1] < old[:, 1]))
            places[at[earlier]] = new[earlier]
            repeats += [old[earlier], new[~earlier]]
            keys, rows = np.delete(keys, hit), np.delete(rows, hit, axis=0)
        if len(keys):
            self.levels.append((keys, rows))
        while len(self.levels) > 1 and len(self.levels[-2][0]) <= 2 * len(self.levels[-1][0]):
            self._merge()
        return np.concatenate(repeats)

    def _merge(self) -> None:
        (keys, rows), (more, other) = self.levels.pop(), self.levels.pop()
        keys = np.concatenate([more, keys])
        order = np.argsort(keys, kind="stable")
        self.levels.append((keys[order], np.concatenate([other, rows])[order]))

    def rows(self) -> np.ndarray:
        """The earliest place of every fingerprint."""
        while len(self.levels) > 1:
            self._merge()
        return self.levels[0][1] if self.levels else np.empty((0, 5), np.int64)


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``GRAM`` bytes from every position."""
    total = data.astype(np.uint64) + np.uint64(1)
    for step in (1, 2, 4):
        total = total[:-step] * _POWERS[step] + total[step:]
    return mixed((total[:-16] * _POWERS[8] + total[8:-8]) * _POWERS[8] + total[16:])


def window_hashes(grams: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``LENGTH`` bytes from each of ``starts``, made of hashes that cover them."""
    total = grams[starts]
    for step in (GRAM, 2 * GRAM, 3 * GRAM, LENGTH - GRAM):
        total = total * _BASE + grams[starts + step]
    return mixed(total)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    step = 1
    while step * 2 <= width:
        values, step = np.minimum(values[:-step], values[step:]), step * 2
    return np.minimum(values[: len(values) - width + step], values[width - step :])


def stretches(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor in texts laid end to end; ``ends`` has each byte's text's end.

    Returns anchor, fingerprint, first window and number of windows of every run.
    """
    if len(data) < LENGTH:
        return tuple(np.empty(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64))
    grams = gram_hashes(data)
    placed = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    anchor = (_smallest(placed, LENGTH - GRAM + 1) & _PLACE).astype(np.int64)
    inside = np.arange(len(anchor)) + LENGTH <= ends[: len(anchor)]
    cut = np.r_[True, (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1]), True]
    first, last = np.flatnonzero(cut[:-1] & inside), np.flatnonzero(cut[1:] & inside)
    content = window_hashes(grams, first) * _BASE + window_hashes(grams, last) * _OTHER
    return grams[anchor[first]], mixed(content + (last - first).astype(np.uint64)), first, last - first + 1


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts laid end to end, up to about ``SEGMENT`` bytes: the bytes, and per byte its text's end, id and place."""
    for batch in sliced(batches):
        data, offsets = utf8_bytes(batch.column("text"))
        held, size = [], 0
        for doc_id, begin, end in zip(batch.column("doc_id").to_numpy(), offsets[:-1], offsets[1:], strict=True):
            for start in range(begin, max(end - LENGTH + 1, begin), SEGMENT - LENGTH + 1):
                part = data[start : min(start + SEGMENT, end)]
                if size + len(part) > SEGMENT:
                    yield _laid(held)
                    held, size = [], 0
                held.append((doc_id, start - begin, part))
                size += len(part)
        if held:
            yield _laid(held)


def _laid(parts: list[tuple[int, int, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    ids, starts, texts = zip(*parts, strict=True)
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    places = np.arange(ends[-1]) - np.repeat(ends - sizes - np.array(starts), sizes)
    return np.concatenate(texts), np.repeat(ends, sizes), np.repeat(np.array(ids, np.int64), sizes), places


def _rows(columns: list[np.ndarray], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], names)


_STRETCH = ["anchor", "content", "doc_id", "start", "windows"]


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All stretches. Those that repeat one in the same segment are settled here: their anchor is
    replaced by their own place, so that a frequent passage does not crowd one partition, and
    their number of windows is negative."""
    for data, ends, ids, places in _segments(batches):
        anchor, content, first, windows = stretches(data, ends)
        rows = np.stack([ids[first], places[first], windows, np.arange(len(first))], axis=1)
        repeats = SuffixLevels().add(content, rows)[:, 3]
        windows[repeats] = -windows[repeats]
        anchor[repeats] = mixed(content[repeats] + first[repeats].astype(np.uint64))
        yield _rows([anchor.view(np.int64), content.view(np.int64), rows[:, 0], rows[:, 1], windows], _STRETCH)


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated stretches (``key`` null), and those that share only their anchor with another one."""
    levels, names = SuffixLevels(), ["doc_id", "start", "windows", "key"]

    def settled(rows: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*(pa.array(np.ascontiguousarray(c)) for c in rows.T[:3]), pa.nulls(len(rows), pa.int64())], names)

    for table in _runs(batches):
        anchor, content, ids, start, windows = (table.column(c).to_numpy() for c in _STRETCH)
        rows = np.stack([ids, start, np.abs(windows), anchor], axis=1)
        yield settled(rows[windows < 0])
        fresh = windows > 0
        yield settled(levels.add(content.view(np.uint64)[fresh], rows[fresh]))
    rows = levels.rows()
    if len(rows):
        _, inverse, count = np.unique(rows[:, 3], return_inverse=True, return_counts=True)
        shared, crowd = rows[count[inverse] > 1], count[inverse][count[inverse] > 1] > CROWD
        singly = np.repeat(np.arange(len(shared)), np.where(crowd, shared[:, 2], 1))
        within = np.arange(len(singly)) - np.searchsorted(singly, singly)
        shared, crowd = shared[singly], crowd[singly]
        keys = np.where(crowd, 0, shared[:, 3] | 1)  # 0: by the window's own bytes
        yield _rows([shared[:, 0], shared[:, 1] + within, np.where(crowd, 1, shared[:, 2]), keys], names)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= RUN:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _read_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of every stretch that still has to be compared window by window."""
    for batch in sliced(batches):
        data, offsets = utf8_bytes(batch.column("text"))
        columns: list[list] = [[], [], [], []]
        for doc_id, begin, found in zip(batch.column("doc_id").to_pylist(), offsets[:-1], batch.column("open"), strict=True):
            for one in found.as_py() or ():
                start = begin + one["start"]
                part = data[start : start + one["windows"] + LENGTH - 1]
                key = one["key"] or int(window_hashes(gram_hashes(part), np.array([0])).view(np.int64)[0])
                for column, value in zip(columns, (key, doc_id, one["start"], part.tobytes()), strict=True):
                    column.append(value)
        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["key", "doc_id", "start", "part"])


def _repeated_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    levels = SuffixLevels()
    for batch in batches:
        if not batch.num_rows:
            continue
        data, offsets = utf8_bytes(batch.column("part"))
        windows = np.diff(offsets) - LENGTH + 1
        row = np.repeat(np.arange(len(windows)), windows)
        within = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
        keys = window_hashes(gram_hashes(data), offsets[:-1][row] + within)
        ids, start = batch.column("doc_id").to_numpy()[row], batch.column("start").to_numpy()[row] + within
        found = levels.add(keys, np.stack([ids, start], axis=1))
        found = found[np.lexsort((found[:, 1], found[:, 0]))]
        new = np.flatnonzero(np.r_[True, (np.diff(found[:, 0]) != 0) | (np.diff(found[:, 1]) != 1)]) if len(found) else np.empty(0, int)
        yield _rows([found[new, 0], found[new, 1], np.diff(np.r_[new, len(found)])], ["doc_id", "start", "windows"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches):
        data, offsets = utf8_bytes(batch.column("text"))
        removed, kept = [], []
        for begin, end, *found in zip(offsets[:-1], offsets[1:], batch.column("settled"), batch.column("late"), strict=True):
            spans: list[list[int]] = []
            for one in sorted((s["start"], s["start"] + s["windows"] + LENGTH - 1) for f in found for s in f.as_py() or ()):
                if spans and one[0] <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], one[1])
                else:
                    spans.append(list(one))
            text, at, parts = data[begin:end].tobytes(), 0, []
            for start, stop in spans:
                parts.append(text[at:start])
                at = stop
            removed.append([{"start": a, "end": b} for a, b in spans])
            kept.append(b"".join([*parts, text[at:]]))
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        columns = [batch.column("doc_id"), pa.array(np.diff(offsets)), pa.array(removed, span), pa.array(kept, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "removed", "kept"])


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """Cut every byte covered by a ``LENGTH``-byte string that also starts earlier.

    ``documents`` has a unique ``doc_id`` and a ``text``, compared as UTF-8; earlier means a
    smaller id, or an earlier start in the same text. Repeats are judged on the input, and
    matches never cross documents. Returns ``doc_id``, ``n_bytes``, ``removed`` (maximal byte
    ranges, end exclusive) and ``kept``, the remaining bytes; a cut can split a character.
    Null, empty and short texts stay whole (null: empty).
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sampled = texts.mapInArrow(_sampled, "anchor long, content long, doc_id long, start long, windows long")
    found = sampled.repartition("anchor").mapInArrow(_compared, "doc_id long, start long, windows long, key long")
    place = F.struct("start", "windows", "key")
    settled, still_open = F.when(F.isnull("key"), F.struct("start", "windows")), F.when(F.isnotnull("key"), place)
    found = found.groupBy("doc_id").agg(F.collect_list(settled).alias("settled"), F.collect_list(still_open).alias("open"))
    found = stored(found, "stretches")

    # Both joins read the same shuffled texts.
    again = texts.join(found.select("doc_id", "open"), "doc_id", "left").select("doc_id", "text", "open")
    parts = again.mapInArrow(_read_again, "key long, doc_id long, start long, part binary").repartition("key")
    late = parts.mapInArrow(_repeated_windows, "doc_id long, start long, windows long")
    late = late.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("late"))
    texts = texts.join(found.select("doc_id", "settled"), "doc_id", "left").join(late, "doc_id", "left")
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return texts.select("doc_id", "text", "settled", "late").mapInArrow(_cut, schema)
