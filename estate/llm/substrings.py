"""Removal of long strings that an earlier document already holds, by prefix doubling.

Positions are ranked by the string that starts there, and the strings grow
from round to round: Spark sorts pairs of a position's last rank and the rank
of what a longer string adds, positions whose string occurs in one document
only drop out, and the rest go on until the strings are past the threshold.

Ranks are 64-bit hashes, so any task can rank a string on its own.  Long
repeats would keep most positions of a copy alive through every round.  So the
first round ranks only chosen positions, those with the smallest rank among
the starts of some string of `LENGTH` bytes: every such string holds one, in
all its copies the same.  Around them, strings grow in both directions:

1. GRAM bytes at the chosen position: unique ones drop out, with all strings around them;
2. everything that strings of LENGTH bytes through it can reach: if an earlier
   document holds that too, all of them are repeats and settled;
3. where those larger surroundings differ, what each few neighbouring strings have in common;
4. the strings of LENGTH bytes themselves, where that stands in several documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estate.llm.common import numbered, slices, written
from estate.llm.words import mix

LENGTH = 50  # bytes of a string that counts as a repeat
GRAM = 20  # bytes of the first round
REACH = LENGTH - GRAM  # a string through a chosen position starts at most so far before it
SEGMENT = 1 << 20  # long texts are hashed in segments of this size
MARGIN = 2 * LENGTH  # bytes that a segment looks beyond its ends
NEIGHBOURS = 8  # starts of strings that the third round takes together
ALL = (1 << REACH + 1) - 1  # mask of all starts of strings through a position
_TABLE = np.random.default_rng(1).integers(0, 1 << 64, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15


@cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base, and of its inverse."""
    factors = np.empty((2, 2 * SEGMENT + 4 * MARGIN), np.uint64)
    factors[0], factors[1], factors[:, 0] = _BASE, pow(_BASE, -1, 1 << 64), 1
    return tuple(np.cumprod(factors, axis=1))


def _extreme(values: np.ndarray, width: int, choose) -> np.ndarray:
    """The smallest or largest of each `width` neighbouring values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = choose(values[:-step], values[step:])
        have += step
    return values


class Chosen:
    """Chosen positions of some segments: `text`, `place` in the text, and the ranks `gram` and `near` of the first two rounds."""

    def __init__(self, segments: list[tuple[int, int, int, int, bytes]]):
        text, first, begin, end, data = (np.array(c) if i < 4 else c for i, c in enumerate(zip(*segments)))
        size = np.array([len(d) for d in data])
        base = np.cumsum(size) - size
        buffer = np.frombuffer(b"".join(data), np.uint8)
        power, self.inverse = _powers()
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_TABLE[buffer] * power[:len(buffer)])])
        stop = np.repeat(base + size, size)
        at = np.arange(len(buffer))
        if len(buffer) < LENGTH:
            at = at[:0]
        grams = self.rank(at[:len(buffer) - GRAM + 1], GRAM) if len(at) else np.zeros(0, np.uint64)
        # grams across the end of a segment take part only in strings that are left out next
        self.least = _extreme(grams, REACH + 1, np.minimum)
        self.least[at[:len(self.least)] + LENGTH > stop[:len(self.least)]] = 0
        most = _extreme(np.concatenate([np.zeros(REACH, np.uint64), self.least, np.zeros(REACH, np.uint64)]), REACH + 1, np.maximum)
        at = np.flatnonzero((grams == most) & (grams > 0)) if len(grams) else at
        segment = np.searchsorted(base, at, "right") - 1
        place = at - base[segment] + first[segment]
        own = (place >= begin[segment]) & (place < end[segment])
        self.at, segment, self.place = at[own], segment[own], place[own]
        self.text, self.gram = text[segment], grams[self.at]
        self.low, self.high = base[segment], (base + size)[segment]
        left, right = np.maximum(self.at - REACH, self.low), np.minimum(self.at + LENGTH, self.high)
        shape = ((self.at - left) * 128 + right - self.at).astype(np.uint64)
        self.near = mix(self._hash(left, right) + shape * _TABLE[0])

    def _hash(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (self.sums[right] - self.sums[left]) * self.inverse[left]

    def rank(self, at: np.ndarray, length: int) -> np.ndarray:
        return mix(self._hash(at, at + length))

    def strings(self, masks: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(position, start, rank) of what each `width` neighbouring strings of LENGTH bytes through a position have in common.

        Bit i of a position's mask says that the string which starts REACH - i bytes before it is still open.
        """
        found, which = [], np.flatnonzero(masks)
        for start in range(0, REACH + 1, width):
            last, there = min(start + width - 1, REACH), np.zeros(len(which), bool)
            for i in range(start, last + 1):
                at = self.at[which] - REACH + i
                ok = (masks[which] >> i & 1 > 0) & (at >= self.low[which]) & (at + LENGTH <= self.high[which])
                ok[ok] = self.least[at[ok]] == self.gram[which[ok]]
                there |= ok
            found.append((which[there], np.full(there.sum(), start), self.rank(self.at[which[there]] - REACH + last, LENGTH - last + start)))
        return tuple(np.concatenate(c) for c in zip(*found))


def chosen(texts: list[bytes]) -> Iterator[Chosen]:
    """The chosen positions of `texts`, a bounded number of bytes at a time."""
    waiting, size = [], 0
    for i, text in enumerate(texts):
        for begin in range(0, len(text), SEGMENT):
            end = min(begin + SEGMENT, len(text))
            first = max(begin - MARGIN, 0)
            waiting.append((i, first, begin, end, text[first:end + MARGIN]))
            size += len(waiting[-1][-1])
            if size >= SEGMENT:
                yield Chosen(waiting)
                waiting, size = [], 0
    if waiting:
        yield Chosen(waiting)


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return pc.fill_null(batch.column("text").cast(pa.binary()), b"").to_pylist()


def _reduced(columns: list[np.ndarray], names: list[str], partners: bool = False) -> pa.RecordBatch:
    """Rows (a, b, doc, ...) whose pair (a, b) also stands in a smaller doc of the batch marked `known` and moved to a pair of their own.

    So a string that very many documents share sends one row per batch to its
    group.  With `partners`, that row is marked as well.
    """
    a, b, doc, *rest = columns
    order = np.lexsort((doc, b, a))
    a, b, doc, *rest = (c[order] for c in (a, b, doc, *rest))
    new = np.ones(len(a), bool)
    new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    least = doc[new][np.cumsum(new) - 1] if len(a) else doc
    known = doc > least
    again = np.zeros(len(a), bool)  # of equal pairs in one document, one is enough, unless more columns tell them apart
    again[1:] = ~new[1:] & (doc[1:] == doc[:-1]) & np.logical_and.reduce([np.ones(max(len(a) - 1, 0), bool), *(c[1:] == c[:-1] for c in rest)])
    a = np.where(known, mix(doc.astype(np.uint64) + b), a)
    if partners and len(a):
        known = np.logical_or.reduceat(known, np.flatnonzero(new))[np.cumsum(new) - 1]
    return pa.record_batch([pa.array(c[~again].view(np.int64) if c.dtype == np.uint64 else c[~again]) for c in (a, b, doc, *rest, known)], names=names)


def _first_rounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        docs = batch.column("doc_id").to_numpy()
        found = [(c.gram, c.near, docs[c.text]) for c in chosen(_texts(batch))]
        if found:
            yield _reduced([np.concatenate(c) for c in zip(*found)], ["gram", "near", "doc_id", "known"])


def _masks(batch: pa.RecordBatch, found: Chosen) -> np.ndarray:
    """For each chosen position the mask that column `marks` of its document gives its surroundings, 0 for none."""
    out = np.zeros(len(found.at), np.int64)
    cuts = np.flatnonzero(np.diff(found.text, prepend=-1))
    for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(out)]):
        marks = batch.column("marks")[int(found.text[a])].values
        if marks is None or not len(marks):
            continue
        near, mask = (marks.field(i).to_numpy() for i in (0, 1))
        order = np.argsort(near, kind="stable")
        near, mask = near[order], mask[order]
        starts = np.flatnonzero(np.concatenate([[True], near[1:] != near[:-1]]))
        near, mask = near[starts], np.bitwise_or.reduceat(mask, starts)
        own = found.near[a:b].view(np.int64)
        place = np.minimum(np.searchsorted(near, own), len(near) - 1)
        out[a:b] = np.where(near[place] == own, mask[place], 0)
    return out


def _strings(docs: DataFrame, marks: DataFrame, width: int) -> DataFrame:
    """What each `width` neighbouring strings that `marks` leaves open have in common, ranked: gram, string, doc_id, near, start, known."""
    names = ["gram", "string", "doc_id", "near", "start", "known"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            ids, found = batch.column("doc_id").to_numpy(), []
            for c in chosen(_texts(batch)):
                which, start, rank = c.strings(_masks(batch, c), width)
                found.append((c.gram[which], rank, ids[c.text[which]], c.near[which], start))
            if found:
                yield _reduced([np.concatenate(c) for c in zip(*found)], names, partners=width > 1)

    return _with_marks(docs, marks, "inner").mapInArrow(run, "gram long, string long, doc_id long, near long, start long, known boolean")


def _spans(starts: np.ndarray) -> np.ndarray:
    """(begin, end) of the runs that strings of LENGTH bytes at the sorted `starts` cover."""
    if not len(starts):
        return np.zeros((0, 2), np.int64)
    apart = np.flatnonzero(np.diff(starts) > LENGTH)
    return np.column_stack([starts[np.concatenate([[0], apart + 1])], starts[np.concatenate([apart, [len(starts) - 1]])] + LENGTH])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        texts = _texts(batch)
        starts = [np.zeros(0, bool)] * len(texts)
        for c in chosen(texts):
            masks = _masks(batch, c)
            hit = np.flatnonzero(masks)
            cuts = np.flatnonzero(np.diff(c.text[hit], prepend=-1)).tolist()
            for own in (hit[a:b] for a, b in zip(cuts, [*cuts[1:], len(hit)])):
                text = int(c.text[own[0]])
                if not len(starts[text]):
                    starts[text] = np.zeros(len(texts[text]), bool)
                for start in range(REACH + 1):
                    at = c.place[own[masks[own] >> start & 1 > 0]] - REACH + start
                    starts[text][at[(at >= 0) & (at + LENGTH <= len(texts[text]))]] = True
        spans = [_spans(np.flatnonzero(s)).tolist() for s in starts]
        left = [b"".join(t[a:b] for a, b in zip([0, *(e for _, e in s)], [*(b for b, _ in s), len(t)])) for s, t in zip(spans, texts)]
        yield pa.record_batch([batch.column("doc_id"), pa.array([len(t) for t in texts], pa.int64()), pa.array(spans, pa.list_(pa.list_(pa.int64()))),
                               pa.array(left, pa.binary())], names=["doc_id", "n_bytes", "spans", "kept"])


def _with_marks(docs: DataFrame, marks: DataFrame, how: str) -> DataFrame:
    """`docs` with a list of (near, mask) for each document; it holds at most one entry per string that starts in the text."""
    lists = marks.groupBy("doc_id").agg(F.collect_list(F.struct("near", F.col("mask").cast("long").alias("mask"))).alias("marks"))
    return docs.join(lists, "doc_id", how).select("doc_id", "text", "marks")


def without_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, spans, kept) of every row: its text without strings of LENGTH bytes that also start in an earlier document.

    Texts are UTF-8 bytes, NULL is empty, and `kept` holds the bytes that
    remain, which may begin or end within a character.  `spans` are the
    removed runs as [begin, end).  Strings are compared in the texts as given,
    and repeats within one document stay.  Documents are ordered by doc_id, an
    integer; if some are NULL or repeated, rows are ordered as `common.numbered` says.
    """
    rows = numbered(docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"]))
    texts = rows.select("doc_id", "row.text")
    positions = texts.mapInArrow(_first_rounds, "gram long, near long, doc_id long, known boolean")
    same, group = Window.partitionBy("gram", "near"), Window.partitionBy("gram")
    ranked = (positions.withColumn("repeat", F.col("known") | (F.min("doc_id").over(same) < F.col("doc_id")))
              .withColumn("shared", (F.min("doc_id").over(group) < F.max("doc_id").over(group)) & (F.min("near").over(group) < F.max("near").over(group)))
              .filter("repeat or shared"))
    ranked = written(ranked.select("doc_id", "near", "repeat"))
    equal, first, last = Window.partitionBy("gram", "string"), F.min("doc_id"), F.max("doc_id")
    going_on = _strings(texts, ranked.filter("not repeat").withColumn("mask", F.lit(ALL)), NEIGHBOURS)
    going_on = going_on.withColumn("shared", F.col("known") | (first.over(equal) < last.over(equal))).filter("shared")
    going_on = written(going_on.select("doc_id", "near", F.expr(f"shiftleft({(1 << NEIGHBOURS) - 1}L, cast(start as int)) & {ALL}L").alias("mask")))
    late = _strings(texts, going_on, 1).withColumn("repeat", F.col("known") | (first.over(equal) < F.col("doc_id"))).filter("repeat")
    late = written(late.select("doc_id", "near", F.expr("shiftleft(1L, cast(start as int))").alias("mask")))
    marks = ranked.filter("repeat").select("doc_id", "near", F.lit(ALL).alias("mask")).unionByName(late)
    return _with_marks(texts, marks, "left").mapInArrow(_cut, "doc_id long, n_bytes long, spans array<array<long>>, kept binary")
