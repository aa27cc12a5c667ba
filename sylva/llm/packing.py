"""Pack tokenised documents into sequences of fixed length with minimum slack.

Only documents longer than a sequence are cut. Each remaining piece goes to a bounded
shard, which fills one sequence after the other: around the longest piece left, a
subset-sum bitset over the available lengths finds the fullest combination, which is then
removed. Equal lengths are interchangeable, so a combination is reused while it lasts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylva.llm.common import portioned, row_groups


class TokenBytes:
    """Token ids of words as little-endian 32-bit integers, remembered in two generations.

    When the younger one is full it becomes the older, which is dropped. A word that is used
    again moves to the younger, so frequent words stay and memory is bounded.
    """

    MARK = "\ue000"  # stands between words that are tokenised together

    def __init__(self, path: str, limit: int):
        from tokenizers import Tokenizer

        self.tokenizer, self.limit = Tokenizer.from_file(path), limit
        self.mark = self._encoded(self.MARK)
        self.young: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def words(self, words: list[str]) -> list[bytes]:
        """The ids of distinct ``words``. Those not remembered are tokenised many at a time."""
        if len(self.young) + len(words) > self.limit:
            self.old, self.young = self.young, {}
        new = []
        for word in words:
            if word not in self.young:
                found = self.old.get(word)
                if found is None and self.MARK in word:
                    found = self._encoded(word).tobytes()
                if found is None:
                    new.append(word)
                else:
                    self.young[word] = found
        for start in range(0, len(new), 5000):  # the tokenizer needs some hundred bytes for each of a text
            some = new[start : start + 5000]
            ids, size = self._encoded(f" {self.MARK} ".join(some)), len(self.mark)
            marks = np.flatnonzero(np.logical_and.reduce([ids[k : len(ids) - size + 1 + k] == each for k, each in enumerate(self.mark)]))
            parts = map(slice, [0, *(4 * (marks + size)).tolist()], [*(4 * marks).tolist(), 4 * len(ids)])
            self.young.update(zip(some, map(ids.tobytes().__getitem__, parts), strict=True))
        return list(map(self.young.__getitem__, words))

    def _encoded(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's begin (null: none)."""
        texts = pc.replace_substring(pc.fill_null(texts, ""), "\n", " ")
        split = pc.split_pattern(texts, " ")
        coded = split.flatten().dictionary_encode()
        known = self.words(coded.dictionary.to_pylist())
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
        held, begins = np.frombuffer(b"".join(known), "<u4"), np.cumsum(sizes) - sizes
        words, parts = coded.indices.to_numpy(), [np.empty(0, "<u4")]
        for start in range(0, len(words), 1 << 17):
            some = words[start : start + (1 << 17)]
            ends = np.cumsum(sizes[some])
            parts.append(held[np.repeat(begins[some] - ends + sizes[some], sizes[some]) + np.arange(ends[-1])])
        ends = np.concatenate([[0], np.cumsum(sizes[words])])
        return np.concatenate(parts), ends[np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())])]


@cache
def known_tokens(path: str, limit: int) -> TokenBytes:
    """One memory of words per worker process, so that its tasks share it."""
    return TokenBytes(path, limit)


def tokenized_pieces(
    documents: DataFrame, tokenizer: str, length: int = 4096, end_id: int = 1, remembered: int = 600_000, portion_bytes: int = 4 << 20
) -> DataFrame:
    """Token ids of every ``text`` and ``end_id``, cut into pieces of at most ``length`` ids.

    ``tokenizer`` is a tokenizer file that drops white space and never joins tokens across
    it, so each word is tokenised once and remembered: up to twice ``remembered`` words, some 200
    bytes each, in every worker process. ``portion_bytes`` of text are handled at once. Returns ``doc_id``, ``piece`` (from 0),
    ``start`` (ids before it), ``length`` and ``ids`` (little-endian unsigned 32-bit). A null or
    empty text is ``end_id`` alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, end = known_tokens(tokenizer, remembered), np.array([end_id], "<u4").tobytes()
        for batch in portioned(batches, portion_bytes):
            found, bounds = known.ids(batch.column("text"))
            rows = []
            for doc_id, first, last in zip(batch.column("doc_id").to_pylist(), bounds[:-1], bounds[1:], strict=True):
                ids = found[first:last].tobytes() + end
                for piece, start in enumerate(range(0, len(ids) // 4, length)):
                    part = ids[start * 4 : (start + length) * 4]
                    rows.append((doc_id, piece, start, len(part) // 4, part))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "piece", "start", "length", "ids"])

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, schema)


def fullest_combination(counts: dict[int, int], lengths: list[int], room: int) -> dict[int, int]:
    """The available lengths, with multiplicity, whose sum comes closest to ``room`` from below.

    ``lengths`` are the keys of ``counts`` in the order to try them.
    """
    reach, mask, steps = 1, (1 << (room + 1)) - 1, []
    for each in lengths:
        if each > room:
            continue
        copies, group = min(counts[each], room // each), 1
        while copies > 0:
            group = min(group, copies)
            steps.append((each, group, reach))
            reach |= reach << (each * group) & mask
            copies, group = copies - group, group * 2
        if reach >> room:
            break
    total, chosen = reach.bit_length() - 1, {}
    for each, group, before in reversed(steps):
        if not before >> total & 1:
            chosen[each] = chosen.get(each, 0) + group
            total -= each * group
    return chosen


def fill_sequences(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece; no sequence exceeds ``capacity``."""
    order = np.argsort(-lengths, kind="stable")
    found, first, count = np.unique(-lengths[order], return_index=True, return_counts=True)
    left = {int(-v): int(c) for v, c in zip(found, count, strict=True)}
    following = {int(-v): int(i) for v, i in zip(found, first, strict=True)}
    sequence, offset, number = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    descending = list(left)
    while left:
        longest = next(iter(left))
        left[longest] -= 1
        chosen = fullest_combination(left, descending, capacity - longest) if longest < capacity else {}
        left[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        for _ in range(min(left[each] // n for each, n in chosen.items())):
            at = 0
            for each, n in chosen.items():
                rows = order[following[each] : following[each] + n]
                sequence[rows], offset[rows] = number, at + each * np.arange(n)
                following[each] += n
                left[each] -= n
                at += each * n
            number += 1
        if not all(left[each] for each in chosen):
            left = {each: n for each, n in left.items() if n}
            descending = list(left)
    return sequence, offset


def pack_sequences(pieces: DataFrame, documents: int, capacity: int = 4096, shard_pieces: int = 20_000) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` that each one gets.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``); further columns are
    carried along. ``documents`` is the number of packed documents: each has one piece that may
    be short, and a shard gets about ``shard_pieces`` of these. A shard leaves about one sequence
    partly filled. Repeated rows are packed once each; rows without an id are dealt out by all
    that they hold. An empty table gives an empty table.
    """
    shards = max(1, -(-documents // shard_pieces))
    pieces = pieces.drop("sequence_id", "offset", "shard")
    schema = pieces.selectExpr("*", "0L as sequence_id", "0L as offset").schema
    spread = F.when(F.col("doc_id").isNull(), F.xxhash64(*pieces.columns)).otherwise(F.xxhash64("doc_id", "piece"))
    sharded = pieces.withColumn("shard", F.pmod(spread, F.lit(shards)))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in row_groups(batches, ["shard"]):
            sequence, offset = fill_sequences(shard.column("length").to_numpy(), capacity)
            sequence += shard.column("shard")[0].as_py() << 32
            kept = shard.select(schema.names[:-2])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(sequence), pa.array(offset)], schema.names)

    dealt = sharded.repartition(shards, "shard").sortWithinPartitions("shard", "doc_id", "piece")
    return dealt.mapInArrow(pack, schema)
