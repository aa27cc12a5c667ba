"""How far the sources of each language differ in their vocabulary.

1. Terms that occur in enough documents of a language are kept. They are sorted over all
   tasks, and each slice becomes a minimal acyclic transducer: an automaton that shares equal
   beginnings and endings of terms and gives each term its place in the sorted order.
2. The texts are read again and stream through the transducers, so that only occurrences of
   kept terms are counted, per source and place in the order.
3. Counts become smoothed shares in whole billionths, and shares are compared between
   sources and with the whole language. All arithmetic is on whole numbers. Equal values
   are ranked by place in the order, which is the order of the terms themselves.

Transducers are sent to the tasks in loads of bounded size; a larger vocabulary takes more
loads, each with a pass over the texts.
"""

from __future__ import annotations

import pickle
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sylva.llm.common import row_groups, sliced, stored, utf8_bytes

SLICE_TERMS = 200_000  # terms of one transducer
LOAD_BYTES = 64 << 20  # transducers sent to the tasks at once
HELD_TERMS = 200_000  # distinct terms that a task counts before it passes them on
CELLS = 2_000_000  # shares that one comparison of sources holds

# ASCII letters in lower case and all bytes of other characters stay; the rest separates terms.
TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


@dataclass(frozen=True)
class Transducer:
    """Maps each of its terms to its place in their order, and back.

    A transition's key is ``state * 256 + byte``; keys are sorted. ``before`` counts the terms
    that come earlier because they end in the state or take one of its smaller bytes.
    """

    keys: np.ndarray
    targets: np.ndarray
    before: np.ndarray
    final: np.ndarray
    size: int

    def places(self, terms: list[bytes]) -> np.ndarray:
        """The place of every (non-empty) term, -1 if it is not among the terms. All advance together, byte by byte."""
        data, lengths = np.frombuffer(b"".join(terms), np.uint8), np.fromiter(map(len, terms), np.int64, len(terms))
        starts, found = np.cumsum(lengths) - lengths, np.full(len(terms), -1, np.int64)
        state, total = np.full(len(terms), len(self.final) - 1, np.int64), np.zeros(len(terms), np.int64)
        left, depth = np.arange(len(terms)), 0
        while len(left):
            ended = left[lengths[left] == depth]
            ended = ended[self.final[state[ended]]]
            found[ended] = total[ended]
            left = left[lengths[left] > depth]
            key = state[left] * 256 + data[starts[left] + depth]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            left, at = left[self.keys[at] == key], at[self.keys[at] == key]
            total[left] += self.before[at]
            state[left] = self.targets[at]
            depth += 1
        return found

    def term(self, place: int) -> bytes:
        """The term at a place."""
        state, spelled = len(self.final) - 1, bytearray()
        while place or not self.final[state]:
            first, last = np.searchsorted(self.keys, [state * 256, state * 256 + 256])
            at = first + np.searchsorted(self.before[first:last], place, side="right") - 1
            spelled.append(int(self.keys[at]) & 255)
            place, state = place - int(self.before[at]), int(self.targets[at])
        return bytes(spelled)


def build_transducer(terms: list[bytes]) -> Transducer:
    """The minimal acyclic transducer of distinct terms in ascending order.

    Only the path of the latest term is open. What the next one leaves behind never changes
    again, so it is replaced at once by an equal state, if there is one.
    """
    known: dict[tuple, int] = {}
    sizes: list[int] = []

    def closed(final: bool, edges: list[tuple[int, int]]) -> int:
        state = known.setdefault((final, *edges), len(sizes))
        if state == len(sizes):
            sizes.append(final + sum(sizes[target] for _, target in edges))
        return state

    path: list[list] = [[False, []]]
    latest = b""
    for term in [*terms, b""]:
        shared = len(commonprefix([latest, term]))
        while len(path) > shared + 1:
            state = closed(*path.pop())
            path[-1][1].append((latest[len(path) - 1], state))
        if term:
            path += [[False, []] for _ in term[shared:]]
            path[-1][0] = True
        latest = term
    closed(*path[0])  # the root comes last: no other state leads to as many terms
    rows = []
    for state, (final, *edges) in enumerate(known):
        before = int(final)
        for byte, target in edges:
            rows.append((state * 256 + byte, target, before))
            before += sizes[target]
    keys, targets, before = np.array(rows, np.int64).reshape(-1, 3).T.copy()
    return Transducer(keys, targets, before, np.array([final for final, *_ in known], bool), len(terms))


class Vocabulary:
    """The transducers of one load: by language, in the order of their terms."""

    def __init__(self, slices: list[tuple[str, bytes, int, bytes]]) -> None:
        self.parts: dict[str, list[tuple[bytes, int, Transducer]]] = defaultdict(list)
        for lang, first, offset, transducer in slices:
            self.parts[lang].append((first, offset, pickle.loads(transducer)))

    def places(self, lang: str, terms: list[bytes]) -> np.ndarray:
        """Each term's place in the order of its language, -1 if it is not kept or not in this load."""
        found, parts = np.full(len(terms), -1, np.int64), self.parts.get(lang, [])
        firsts = [first for first, _, _ in parts]
        part = np.fromiter((bisect_right(firsts, t) - 1 for t in terms), np.int64, len(terms))
        for k, (_, offset, transducer) in enumerate(parts):
            own = np.flatnonzero(part == k)
            if len(own):
                place = transducer.places([terms[i] for i in own])
                found[own] = np.where(place >= 0, place + offset, -1)
        return found

    def term(self, lang: str, place: int) -> bytes | None:
        """The term at a place in the order of a language, if it is in this load."""
        parts = self.parts.get(lang, [])
        k = bisect_right([offset for _, offset, _ in parts], place) - 1
        if k < 0 or place - parts[k][1] >= parts[k][2].size:
            return None
        return parts[k][2].term(place - parts[k][1])


def _terms(column: pa.Array) -> Iterator[list[bytes]]:
    data, offsets = utf8_bytes(column)
    return (data[a:b].tobytes().translate(TERM_BYTES).split() for a, b in zip(offsets[:-1], offsets[1:], strict=True))


def divergence_audit(documents: DataFrame, least_documents: int = 30, top: int = 50) -> DataFrame:
    """Compare the vocabularies of all sources of each language.

    ``documents`` has ``text``, ``lang`` and ``source``; null counts as empty, other columns are
    ignored. Terms are runs of letters: ASCII letters in lower case and any other character
    beyond ASCII. A language keeps the V terms that occur in at least ``least_documents`` of its
    documents. Where a source, or the whole language, has ``count`` of its N occurrences of kept
    terms, the term's share is ``1 + floor(10^9 * (count + 5) / (N + 5 * V))``.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``, from 1 per source and
    part by falling value, then item. Part ``pair`` has each other source of the language with the
    sum of differences over all kept terms; part ``term`` has the ``top`` terms of the source by
    how far their share exceeds that in the language. Sources without terms have pairs, a
    language without kept terms has distance 0 between its sources, repeated rows count each, and
    an empty table gives an empty table.
    """
    texts = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    slices = _sliced_vocabulary(texts, least_documents)
    counts = _loaded(slices, texts, _recount, "lang string, source string, place long, n long")
    counts = stored(counts.groupBy("lang", "source", "place").agg(F.sum("n").alias("n")), "counts")

    kept = slices.groupBy("lang").agg(F.sum("terms").alias("terms"))
    sources = counts.groupBy("lang", "source").agg(F.sum("n").alias("total")).join(kept, "lang", "left").fillna(0, "terms")
    sources = stored(sources.withColumn("none", F.coalesce(_share(F.lit(0)), F.lit(0))), "sources")
    in_lang = Window.partitionBy("lang", "place")
    shares = counts.where("place >= 0").withColumn("n_lang", F.sum("n").over(in_lang)).join(sources, ["lang", "source"])
    shares = stored(shares.withColumn("share", _share(F.col("n"))).drop("none"), "shares")

    whole = sources.groupBy("lang").agg(F.sum("total").alias("total"), F.max("terms").alias("terms"))
    above = shares.drop("total", "terms").join(whole, "lang").withColumn("value", F.col("share") - _share(F.col("n_lang")))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "place")
    above = above.where("value > 0").withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top)
    above = _loaded(slices, above.select("lang", "source", "place", "value", "rank"), _spelled, "lang string, source string, item string, value long, rank int")

    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = _distances(shares, sources).withColumn("rank", F.row_number().over(by_value))
    parts = [df.select("lang", "source", F.lit(name).alias("part"), "item", "value", "rank") for name, df in (("pair", pairs), ("term", above))]
    return parts[0].union(parts[1])


def _share(count) -> F.Column:
    """The smoothed share of ``count``, exact beyond 64 bits; null without kept terms."""
    billions = F.lit(1_000_000_000).cast("decimal(10,0)") * (count + 5).cast("decimal(20,0)")
    return F.lit(1) + F.call_function("div", billions, F.expr("nullif(total + 5 * terms, 0)"))


def _sliced_vocabulary(texts: DataFrame, least_documents: int) -> DataFrame:
    """Transducers of all kept terms: ``lang``, ``first`` term, number of ``terms`` and ``transducer``."""

    def document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = defaultdict(Counter)
        for batch in sliced(batches):
            for lang, terms in zip(batch.column("lang").to_pylist(), _terms(batch.column("text")), strict=True):
                counts[lang].update(set(terms))
            if sum(map(len, counts.values())) > HELD_TERMS:
                yield from _counted(counts)
                counts.clear()
        yield from _counted(counts)

    def _counted(counts: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for lang, found in counts.items():
            columns = [pa.array([lang] * len(found), pa.string()), pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "term", "n"])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms: dict[str, list[bytes]] = defaultdict(list)
        for batch in batches:
            for lang, term in zip(batch.column("lang").to_pylist(), batch.column("term").to_pylist(), strict=True):
                terms[lang].append(term)
        for lang, own in terms.items():
            row = {"lang": [lang], "first": [own[0]], "terms": [len(own)], "transducer": [pickle.dumps(build_transducer(own))]}
            yield pa.RecordBatch.from_pydict(row)

    counts = texts.select("lang", "text").mapInArrow(document_counts, "lang string, term binary, n long")
    kept = stored(counts.groupBy("lang", "term").agg(F.sum("n").alias("n")).where(F.col("n") >= least_documents).select("lang", "term"), "terms")
    dealt = kept.repartitionByRange(kept.count() // SLICE_TERMS + 1, "lang", "term").sortWithinPartitions("lang", "term")
    return stored(dealt.mapInArrow(build, "lang string, first binary, terms long, transducer binary"), "vocabulary")


def _loaded(slices: DataFrame, rows: DataFrame, use: Callable, schema: str) -> DataFrame:
    """``rows`` once through each load of the vocabulary, by ``use(vocabulary, batches)``; all results together."""
    offsets, loads, held = Counter(), [[]], 0
    for lang, first, terms, size in slices.selectExpr("lang", "first", "terms", "length(transducer)").orderBy("lang", "first").collect():
        if held + size > LOAD_BYTES and loads[-1]:
            loads, held = [*loads, []], 0
        loads[-1].append((lang, bytes(first), offsets[lang]))
        offsets[lang] += terms
        held += size
    found = []
    for load in loads:
        low, high = (load[0][:2], load[-1][:2]) if load else (("", b""), ("", b""))
        within = F.struct("lang", "first").between(*(F.struct(F.lit(a), F.lit(b)) for a, b in (low, high)))
        data = {(r["lang"], bytes(r["first"])): bytes(r["transducer"]) for r in (slices.where(within).collect() if load else [])}
        shared = rows.sparkSession.sparkContext.broadcast([(lang, first, offset, data[lang, first]) for lang, first, offset in load])
        found.append(stored(rows.mapInArrow(lambda batches, shared=shared: use(Vocabulary(shared.value), batches), schema), "loaded"))
        shared.destroy()
    return reduce(DataFrame.union, found)


def _recount(vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of kept terms by source and place, and a count of 0 at place -1 for every source."""
    counts: dict[tuple[str, str], Counter] = defaultdict(Counter)

    def placed() -> Iterator[pa.RecordBatch]:
        for (lang, source), found in counts.items():
            places = vocabulary.places(lang, list(found))
            n = np.fromiter(found.values(), np.int64, len(found))[places >= 0]
            places, n = np.append(places[places >= 0], -1), np.append(n, 0)
            names = [pa.array([name] * len(n), pa.string()) for name in (lang, source)]
            yield pa.RecordBatch.from_arrays([*names, pa.array(places), pa.array(n)], ["lang", "source", "place", "n"])

    for batch in sliced(batches):
        names = zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), strict=True)
        for name, terms in zip(names, _terms(batch.column("text")), strict=True):
            counts[name].update(terms)
        if sum(map(len, counts.values())) > HELD_TERMS:
            yield from placed()
            counts.clear()
    yield from placed()


def _spelled(vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows whose place is in this load, with its term as ``item``."""
    for batch in batches:
        terms = [vocabulary.term(*x) for x in zip(batch.column("lang").to_pylist(), batch.column("place").to_pylist(), strict=True)]
        columns = [batch.column("lang"), batch.column("source"), pa.array(terms, pa.binary()).cast(pa.string()), batch.column("value"), batch.column("rank")]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "item", "value", "rank"]).filter(pa.array([t is not None for t in terms], pa.bool_()))


def _distances(shares: DataFrame, sources: DataFrame) -> DataFrame:
    """Sum over all kept terms of the difference between two sources' shares: ``lang``, ``source``, ``item``, ``value``.

    Terms are dealt out by their place, so a task compares all sources over a stretch of places
    at a time. Each source brings its share of absent terms to every stretch.
    """
    most = sources.groupBy("lang").count().agg(F.max("count")).first()[0] or 1
    width = max(1, CELLS // most)
    stretches = F.explode(F.expr(f"sequence(0L, greatest(terms - 1, 0) div {width})")).alias("stretch")
    absent = sources.select("lang", "source", "terms", F.lit(-1).cast("long").alias("place"), F.col("none").alias("share"), stretches)
    present = shares.select("lang", "source", "terms", "place", "share", F.expr(f"place div {width}").alias("stretch"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in row_groups(batches, ["lang", "stretch"]):
            place, share = group.column("place").to_numpy(), group.column("share").to_numpy()
            names = group.column("source").to_pylist()
            n, start = int((place < 0).sum()), group.column("stretch")[0].as_py() * width
            row = {name: k for k, name in enumerate(names[:n])}
            table = np.repeat(share[:n, None], min(width, group.column("terms")[0].as_py() - start), axis=1)
            table[[row[name] for name in names[n:]], place[n:] - start] = share[n:]
            for k in range(n):
                apart = np.delete(np.abs(table - table[k]).sum(axis=1), k)
                others = names[:k] + names[k + 1 : n]
                columns = [pa.array([x] * len(others), pa.string()) for x in (group.column("lang")[0].as_py(), names[k])]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(others, pa.string()), pa.array(apart)], ["lang", "source", "item", "value"])

    dealt = absent.unionByName(present).repartition("lang", "stretch").sortWithinPartitions("lang", "stretch", "place")
    found = dealt.mapInArrow(compare, "lang string, source string, item string, value long")
    return found.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
