"""Removing lines that repeat earlier ones, by an exact set-similarity join.

A line is the set of its words.  Two lines match if the Jaccard similarity of
their sets reaches the threshold.  Equal sets are reduced to their first
occurrence beforehand.  The rest is a prefix-filter join:

* The words of each line are ordered by rarity in the whole corpus.  Matching
  lines share a word among the first few of each, so only those are keys.  A
  key of frequent words would gather too many lines: it is made longer by
  further words, up to four, which matching lines share as well.
* Pairs that meet in a key must pass bounds from their lengths, from the
  places of the shared word and from a 128-bit parity map of their words.
* What passes is verified on the words themselves.

A line needs one earlier match to go, not all of them.  So each line is first
compared with a few lines of each of its keys, which settles large groups of
near copies in linear work, and only unmatched lines meet more and more others.

Lines made from one template share keys of any such length without matching.
A crowded key is therefore divided into parts, and lines are compared within
these first.  Lines still unmatched then get keys for each size of a match:
sets of s and t words match if at most d words are in only one of them, so if
words are dealt into d + k boxes, at least k boxes are equal, and all choices of
k boxes are keys.  For short lines these hold nearly all words.  Keys that are
crowded even so are compared as pairs of blocks, each on its own.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estate.llm import words
from estate.llm.common import ROWS_AT_ONCE, kept, numbered, short_batches, slices, stored, tidy
from estate.operators.lookup import is_small, small

LEAST_WORDS = 1  # only blank lines are never removed
SIMILARITY = 0.8
BLOCKS, BLOCK = 1 << 8, 1 << 16
BUCKETS = BLOCKS * BLOCK  # words are counted by hash, so the counts have a fixed size; sharing a count only costs time
STEPS = 8  # counts are kept as logarithms, in one byte with so many steps for each doubling
FARTHEST = 127  # a key's place in its line is kept in seven bits, beside one that tells keys of several words
LONG = FARTHEST + 1
FREQUENT = 1_000  # a key expected in more lines gets another word
PARTNERS = 4  # lines of a key that a line is compared with at first
ROWS = 1 << 16  # entries that are compared at once, or one key's if it has more
MORE = 50  # while a line has no match, it is compared with so many times more
LONGEST_KEY = 4  # matching lines of four or more distinct words share at least four; smaller sets match only equal ones
CROWD = 2_000  # a key with more lines is divided, so this bounds what is compared in one place
CHOICES = 64  # keys of a line for each size of a match, if its first keys are crowded
NEEDED_BITS = 1 << 23
SLICE_BYTES = 2 << 20  # smaller than for other operators, since all words of a slice are sorted at once
_LINE = ["doc_id", "line"]
_COUNT = np.dtype([("at", "<u2"), ("n", "<u4")])


class Counts(NamedTuple):
    levels: np.ndarray  # logarithm of how many words of all lines fall into each bucket
    words: int


class _Lines:
    """The lines of a slice of texts as sets of words, in one flat array ordered by line and rarity."""

    def __init__(self, texts: pa.Array, counts: np.ndarray | None = None, wanted=None):
        lists = pc.split_pattern(pc.fill_null(texts, ""), "\n")
        first = lists.offsets.to_numpy().astype(np.int64)
        per_text = np.diff(first)
        self.doc = np.repeat(np.arange(len(texts)), per_text)
        self.line = np.arange(len(self.doc)) - np.repeat(first[:-1] - first[0], per_text)
        flat = lists.flatten()
        if wanted is not None:
            chosen = wanted(self.doc, self.line)
            self.doc, self.line, flat = self.doc[chosen], self.line[chosen], flat.filter(pa.array(chosen))
        split = words.split(flat)
        lengths = np.diff(split.starts)
        long = lengths >= LEAST_WORDS
        self.doc, self.line = self.doc[long], self.line[long]
        self.hashes = words.hashed(split.distinct)
        codes = split.codes[np.repeat(long, lengths)]
        owner = np.repeat(np.arange(long.sum()), lengths[long])
        self.count = np.zeros(len(self.hashes), np.int64) if counts is None else counts[self.hashes % np.uint64(BUCKETS)].astype(np.int64)
        order = np.lexsort((self.hashes, self.count))
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        cells = np.sort(owner * len(order) + rank[codes]) if len(order) else np.zeros(0, np.int64)
        cells = cells[np.diff(cells, prepend=-1) > 0]
        self.owner = cells // max(1, len(order))
        self.word = order[cells % max(1, len(order))]
        self.size = np.bincount(self.owner, minlength=len(self.doc))
        self.start = np.cumsum(self.size) - self.size


def counted(docs: DataFrame) -> Counts:
    """How frequent the words of all lines are."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            split = words.split(batch.column("text"))
            at = (words.hashed(split.distinct) % np.uint64(BUCKETS)).astype(np.int64)
            bucket, inverse = np.unique(at, return_inverse=True)
            n = np.bincount(inverse, np.bincount(split.codes, minlength=len(at)), len(bucket)).astype(np.int64)
            part = np.empty(len(n), _COUNT)
            part["at"], part["n"] = bucket % BLOCK, n
            ends = np.searchsorted(bucket, np.arange(BLOCKS + 1) * BLOCK) * _COUNT.itemsize
            packed = pa.Array.from_buffers(pa.binary(), BLOCKS, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(part.tobytes())])
            yield pa.record_batch([pa.array(np.arange(BLOCKS, dtype=np.int32)), packed], names=["block", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, packed in zip(batch.column("block").to_pylist(), batch.column("counts").to_pylist()):
                part = np.frombuffer(packed, _COUNT)
                totals.setdefault(block, np.zeros(BLOCK, np.int64))[part["at"]] += part["n"]
        levels = [np.minimum(STEPS * np.log2(np.maximum(n, 1)), 255).astype(np.uint8).tobytes() for n in totals.values()]
        yield pa.record_batch([pa.array(totals.keys(), pa.int32()), pa.array(levels, pa.binary()),
                               pa.array([int(n.sum()) for n in totals.values()], pa.int64())], names=["block", "levels", "words"])

    parts = docs.select("text").mapInArrow(count, "block int, counts binary").repartition("block")
    levels, total = np.zeros((BLOCKS, BLOCK), np.uint8), 0
    for row in parts.mapInArrow(add, "block int, levels binary, words long").collect():  # BLOCKS rows of BLOCK bytes
        levels[row["block"]] = np.frombuffer(row["levels"], np.uint8)
        total += row["words"]
    return Counts(levels.ravel(), total)


def _long_keys(hashes: list[int], counts: list[float], prefix: int, first: int, total: int,
               frequent: int) -> list[tuple[int, int]]:
    """(key, most words before it that are not shared) for keys that begin with a frequent word of the prefix.

    The k-th shared word of two matching lines lies within the first
    prefix + k - 1 words of both, and whether a key is long enough depends only
    on its words, so matching lines have such a key in common.
    """
    keys, open_keys = [], [(i, 1, float(counts[i]), hashes[i]) for i in range(first, prefix)]
    while open_keys:
        last, length, expected, key = open_keys.pop()
        if length == LONGEST_KEY or expected <= frequent:
            keys.append((key, last - length + 1))
            continue
        for i in range(last + 1, min(prefix + length, len(hashes))):
            mixed = ((key ^ hashes[i]) * 0x9E3779B97F4A7C15 + length) & 0xFFFFFFFFFFFFFFFF
            open_keys.append((i, length + 1, expected * counts[i] / total, mixed))
    return keys


def _keyed(docs: DataFrame, counts: Broadcast, frequent: int) -> DataFrame:
    """Each line long enough: where it stands, a 128-bit hash of its set, size, parity map and keys.

    A key's last byte is its place in the line, and whether it is of several words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = max(1, counts.value.words // 20)
        for batch in slices(batches, "text", SLICE_BYTES):
            lines = _Lines(batch.column("text"), counts.value.levels)
            if not len(lines.doc):
                continue
            h, n = lines.hashes[lines.word], 2.0 ** (lines.count[lines.word] / STEPS)
            bit, half = np.uint64(1) << (h & np.uint64(63)), (h >> np.uint64(6)) & np.uint64(1)
            prefix = lines.size - np.ceil(SIMILARITY * lines.size - 1e-9).astype(np.int64) + 1
            place = np.arange(len(h)) - lines.start[lines.owner]
            within = (place < prefix[lines.owner]) & (lines.size[lines.owner] >= LONGEST_KEY)
            short = within & (n > 1) & (n <= frequent)  # a word that occurs once has no match
            owner, key, at = [lines.owner[short]], [h[short]], [np.minimum(place[short], FARTHEST)]
            begins = lines.start + np.bincount(lines.owner, within & (n <= frequent), len(lines.size)).astype(np.int64)
            for i in np.unique(lines.owner[within & (n > frequent)]).tolist():
                a, b = lines.start[i], lines.start[i] + min(lines.size[i], prefix[i] + LONGEST_KEY)
                found = _long_keys(h[a:b].tolist(), n[a:b].tolist(), int(prefix[i]), int(begins[i] - a), total, frequent)
                owner.append(np.full(len(found), i))
                key.append(np.array([k for k, _ in found], np.uint64))
                at.append(np.minimum(np.array([p for _, p in found], np.int64), FARTHEST) | LONG)
            owner, key, at = map(np.concatenate, (owner, key, at))
            order = np.argsort(owner, kind="stable")
            offsets = pa.array(np.searchsorted(owner[order], np.arange(len(lines.doc) + 1)), pa.int32())
            keys = words.mix(key[order]) & ~np.uint64(LONG | FARTHEST) | at[order].astype(np.uint64)
            columns = [np.add.reduceat(words.mix(h), lines.start), np.add.reduceat(words.mix(h ^ np.uint64(0x5bd1e995)), lines.start),
                       np.bitwise_xor.reduceat(np.where(half == 0, bit, np.uint64(0)), lines.start),
                       np.bitwise_xor.reduceat(np.where(half == 1, bit, np.uint64(0)), lines.start)]
            yield pa.record_batch(
                [batch.column("doc_id").take(pa.array(lines.doc)), pa.array(lines.line.astype(np.int32)),
                 *[pa.array(c.view(np.int64)) for c in columns], pa.array(lines.size.astype(np.int32)),
                 pa.ListArray.from_arrays(offsets, pa.array(keys.view(np.int64)))],
                names=["doc_id", "line", "set_a", "set_b", "map_a", "map_b", "size", "keys"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {dict(docs.dtypes)['doc_id']}, line int, set_a long, set_b long, map_a long, map_b long, size int, "
             "keys array<long>")


def _pairs(entries: DataFrame, low: int, high: int) -> DataFrame:
    """(x, y) lines that share a key and may match, y the earlier one.

    Of the lines that an `open` line x may match in a key, counted from the
    earliest one and then backwards from x, it gets number `low` up to `high`.
    """
    info = F.shiftleft(F.col("size").cast("long"), 8).bitwiseOR(F.shiftleft("place", 1)).bitwiseOR(F.col("open").cast("int"))
    grouped = entries.select("key", *_LINE, info.alias("info"), "map_a", "map_b").repartition("key").sortWithinPartitions("key")

    def joined(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(held).combine_chunks()
        rows = rows.take(pc.sort_indices(rows, [(n, "ascending") for n in ("key", *_LINE)]))
        key, info, map_a, map_b = (rows.column(n).to_numpy() for n in ("key", "info", "map_a", "map_b"))
        size = info >> 8
        # The words that two matching lines share all stand at or after the first of them, and its key is in both lines.
        # So in that key either line has as many words left as the match needs: (size + other size) * SIMILARITY / (1 + SIMILARITY).
        spare = (size - (info >> 1 & FARTHEST)) * (1 + SIMILARITY) - size * SIMILARITY + 1e-6
        asked = size * SIMILARITY
        begin = np.flatnonzero(np.diff(key, prepend=key[:1] - 1))
        first = np.repeat(begin, np.diff(np.append(begin, len(key))))
        i = np.flatnonzero((np.arange(len(first)) > first) & (info & 1 == 1))
        met, left, right, back = np.zeros(len(first), np.int64), [i[:0]], [i[:0]], 0
        while len(i):
            j = i - back if back else first[i]
            near = np.flatnonzero((spare[i] >= asked[j]) & (spare[j] >= asked[i]))
            a, b = i[near], j[near]
            unlike = sum(np.bitwise_count((m[a] ^ m[b]).view(np.uint64)).astype(np.int64) for m in (map_a, map_b))
            good = unlike <= (size[a] + size[b]) * ((1 - SIMILARITY) / (1 + SIMILARITY)) + 1e-6
            a, b = a[good], b[good]
            wanted = met[a] >= low
            left.append(a[wanted])
            right.append(b[wanted])
            met[a] += 1
            back += 1
            i = i[(met[i] < high) & (i - back > first[i])]
        sides = [pa.StructArray.from_arrays([rows.column(n).combine_chunks().take(pa.array(np.concatenate(at))) for n in _LINE], _LINE)
                 for at in (left, right)]
        return pa.record_batch(sides, names=["x", "y"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            if count >= ROWS:
                keys = batch.column("key").to_numpy()
                last = held[-1].column("key")[-1].as_py()
                cut = int(np.searchsorted(keys, last, "right"))  # the last key may go on in this batch
                if cut < len(keys):
                    yield joined([*held, batch.slice(0, cut)])
                    held, count, batch = [], 0, batch.slice(cut)
            held.append(batch)
            count += batch.num_rows
        if held:
            yield joined(held)

    kind = f"struct<doc_id: {dict(entries.dtypes)['doc_id']}, line: int>"
    return grouped.mapInArrow(run, f"x {kind}, y {kind}")


def _read(docs: DataFrame, needed: DataFrame, columns: str, made: Callable[[_Lines], list[pa.Array]]) -> DataFrame:
    """(doc_id, line, *columns) of the lines in `needed` (doc_id, line) and a few others; `made` gives the columns."""
    # a bitmap of fixed size tells most lines that are not needed, so their words are not read out
    at = needed.select(F.pmod(F.xxhash64(*_LINE), F.lit(NEEDED_BITS)).alias("at"))
    marks = at.groupBy(F.floor(F.col("at") / 64).alias("place")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(at % 64 as int))")).alias("bits")).toPandas()
    bitmap = np.zeros(NEEDED_BITS // 64, np.int64)
    bitmap[marks["place"].to_numpy(np.int64)] = marks["bits"]
    lines = docs.select("doc_id", "text", F.transform(F.sequence(F.lit(0), F.size(F.split("text", "\n")) - 1), lambda i: F.pmod(
        F.xxhash64("doc_id", i), F.lit(NEEDED_BITS)).cast("int")).alias("at"))
    holders = needed.select("doc_id").distinct()
    if is_small(holders):
        lines = lines.join(F.broadcast(holders), "doc_id", "left_semi")
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)
    names = [*_LINE, *(c.split()[0] for c in columns.split(", "))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            at = batch.column("at").flatten().to_numpy()
            wanted = (shared.value[at >> 6] >> (at & 63)) & 1 == 1
            found = _Lines(batch.column("text"), wanted=lambda doc, line: wanted)
            yield pa.record_batch([batch.column("doc_id").take(pa.array(found.doc)), pa.array(found.line.astype(np.int32)),
                                   *made(found)], names=names)

    return lines.mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, line int, {columns}")


def _verified(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """(doc_id, line) of the lines in `pairs` (x, y) whose words match those of y."""

    def made(found: _Lines) -> list[pa.Array]:
        offsets = pa.array(np.append(found.start, len(found.word)), pa.int32())
        return [pa.ListArray.from_arrays(offsets, pa.array(found.hashes[found.word].view(np.int64)))]

    sets = _read(docs, pairs.select(F.explode(F.array("x", "y")).alias("z")).select("z.*"), "words array<long>", made)
    sets = kept(sets.select(F.struct(*_LINE).alias("z"), "words"))
    both = (pairs.join(sets.withColumnsRenamed({"z": "y", "words": "others"}), "y")
            .join(sets.withColumnRenamed("z", "x"), "x"))
    shared_words = F.size(F.array_intersect("words", "others"))
    union = F.size("words") + F.size("others") - shared_words
    return both.filter(shared_words >= SIMILARITY * union - 1e-9).select("x.*").distinct()


def _boxes(size: int, other: int) -> tuple[int, int]:
    """(boxes, how many of them are equal) for matching sets of these sizes; (0, 0) if such sets cannot match."""
    overlap = math.ceil((size + other) * SIMILARITY / (1 + SIMILARITY) - 1e-9)
    if overlap > min(size, other):
        return 0, 0
    apart = size + other - 2 * overlap
    equal = 1
    while apart and equal < overlap and math.comb(apart + equal + 1, apart) <= CHOICES:
        equal += 1
    return apart + equal, equal


def _sized_keys(hashes: np.ndarray, sizes: list[int]) -> np.ndarray:
    """Keys of lines of equal size (rows of word hashes) that each shares with any match whose size is in `sizes`."""
    count, size = hashes.shape
    value, keys = words.mix(hashes), [np.zeros((count, 0), np.uint64)]
    for other in sizes:
        boxes, equal = _boxes(size, other)
        if not boxes:
            continue
        content = np.zeros((count, boxes), np.uint64)
        np.add.at(content, (np.arange(count)[:, None], (value >> np.uint64(20)) % np.uint64(boxes)), value)
        chosen = np.array(list(combinations(range(boxes), equal)))
        kind = words.mix(np.arange(len(chosen), dtype=np.uint64) + np.uint64(min(size, other) << 40 | max(size, other) << 10))
        keys.append(words.mix(content[:, chosen].sum(axis=2, dtype=np.uint64) ^ kind))
    return np.concatenate(keys, axis=1)


def _sized(docs: DataFrame, members: DataFrame) -> DataFrame:
    """The `members` (lines with size and parity map) with each `key` for the sizes of their matches."""
    sizes = sorted(r["size"] for r in members.select("size").distinct().collect())

    def made(found: _Lines) -> list[pa.Array]:
        keys: list[np.ndarray] = [np.zeros(0, np.uint64)] * len(found.size)
        for size in np.unique(found.size).tolist():
            near = [t for t in sizes if _boxes(size, t)[0]]
            at = np.flatnonzero(found.size == size)
            for part in np.array_split(at, len(at) // 1_000 + 1):
                rows = found.hashes[found.word[found.start[part][:, None] + np.arange(size)]]
                for i, row in zip(part.tolist(), _sized_keys(rows, near)):
                    keys[i] = row
        offsets = pa.array(np.cumsum([0, *map(len, keys)]), pa.int32())
        return [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([np.zeros(0, np.uint64), *keys]).view(np.int64)))]

    keyed = _read(docs, members, "keys array<long>", made).join(members, _LINE)
    return keyed.select(*members.columns, F.lit(0).alias("place"), F.explode("keys").alias("key"))


def _crowded(entries: DataFrame, crowd: int) -> DataFrame:
    """(key, parts) of the keys with more than `crowd` lines, with the parts of about that size that they make."""
    lines = entries.groupBy("key").agg(F.count("*").alias("lines")).filter(F.col("lines") > crowd)
    return kept(lines.select("key", F.ceil(F.col("lines") / crowd).alias("parts")))


def _divided(entries: DataFrame, crowded: DataFrame, paired: bool) -> DataFrame:
    """`entries` with crowded keys replaced by one for each part or, if `paired`, for each pair of parts."""
    part = F.pmod(F.xxhash64(*_LINE), "parts")
    rows = entries.join(small(crowded), "key", "left").withColumn("part", part)
    inner = F.xxhash64("key", "part")
    if paired:
        others = F.when(F.col("parts").isNull(), F.array(F.lit(0).cast("long"))).otherwise(
            F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
        rows = rows.withColumn("other", F.explode(others))
        inner = F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other"))
    return rows.withColumn("key", F.when(F.col("parts").isNull(), F.col("key")).otherwise(inner)).select(*entries.columns)


def _matched(docs: DataFrame, entries: DataFrame, unmatched: DataFrame | None = None) -> DataFrame:
    """(doc_id, line) of all lines, or of the `unmatched` ones, that match an earlier line with a common key."""
    # A line leaves with its first match.  In a group of near copies that is mostly among the first few it meets,
    # so the many pairs of such a group are never formed; lines without a match go on to all others.
    low, high, matched = 0, PARTNERS, None
    while True:
        asked = entries.withColumn("open", F.lit(True))
        if unmatched is not None:
            keys = kept(entries.join(small(unmatched), _LINE, "left_semi").select("key").distinct())
            marked = small(unmatched.withColumn("open", F.lit(True)))
            asked = entries.join(small(keys), "key", "left_semi").join(marked, _LINE, "left").fillna(False, "open")
        pairs = kept(_pairs(asked, low, high).distinct())
        found = kept(_verified(docs, pairs))
        matched = found if matched is None else matched.union(found)
        unmatched = kept(pairs.select("x.*").distinct().join(found, _LINE, "left_anti"))
        if unmatched.isEmpty():
            return matched.distinct()
        low, high = high, MORE * high


def firsts(docs: DataFrame, frequent: int = FREQUENT, crowd: int = CROWD) -> DataFrame:
    """(doc_id, line) of the lines with words that match no earlier line, lines counted from 0.

    Earlier means a smaller doc_id, or the same and a smaller line number.  Each
    row must have a doc_id of its own.
    """
    docs = docs.select("doc_id", "text").filter("text is not null")
    counts = docs.sparkSession.sparkContext.broadcast(counted(docs))
    order = F.struct(*_LINE, "size", "map_a", "map_b", "keys")
    sets = stored(_keyed(docs, counts, frequent).groupBy("set_a", "set_b").agg(F.min(order).alias("set")).select("set.*"))
    counts.unpersist()

    line = [*_LINE, "size", "map_a", "map_b"]
    key, place = F.shiftright("entry", 8), F.col("entry").bitwiseAND(FARTHEST).cast("int")
    found = sets.select(*line, F.explode("keys").alias("entry"))
    entries = found.select(*line, place.alias("place"), key.alias("key"))
    # a word of its own is a key in at most `frequent` lines, or slightly more since counts are rounded
    many = found.filter(F.col("entry").bitwiseAND(LONG) > 0) if 2 * frequent <= crowd else found
    crowded = _crowded(many.select(key.alias("key")), crowd)
    if crowded.isEmpty():
        matched = _matched(docs, entries)
    else:
        matched = kept(_matched(docs, _divided(entries, crowded, paired=False)))
        members = kept(entries.join(small(crowded), "key", "left_semi").select(*line).distinct())
        unmatched = kept(members.select(*_LINE).join(matched, _LINE, "left_anti"))
        sized = stored(_sized(docs, members))
        matched = matched.union(_matched(docs, _divided(sized, _crowded(sized, crowd), paired=True), unmatched))
    return sets.select(*_LINE).join(matched, _LINE, "left_anti")


def deduplicated(docs: DataFrame) -> DataFrame:
    """`docs` with all rows and columns, but without the lines of `text` that match an earlier line of the corpus.

    Blank lines stay.  A text may end up empty.
    Rows without text stay as they are.  Rows that share a doc_id are documents
    of their own, and those without one come last.
    """
    rows = numbered(docs)
    with tidy(docs.sparkSession), short_batches(docs.sparkSession):
        found = firsts(rows.select("doc_id", "row.text"))
    stay = found.groupBy("doc_id").agg(F.collect_set("line").alias("stay"))
    rows = rows.join(stay, "doc_id", "left").select("row", "stay")
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, ROWS_AT_ONCE) for b in batches for at in range(0, b.num_rows, ROWS_AT_ONCE)):
            texts = [text if text is None else "\n".join(
                line for i, line in enumerate(text.split("\n")) if i in lines or len(line.split()) < LEAST_WORDS)
                for text, lines in zip(batch.column("row").field("text").to_pylist(),
                                       map(frozenset, (x or () for x in batch.column("stay").to_pylist())))]
            columns = dict(zip(names, batch.column("row").flatten()))
            yield pa.record_batch(list((columns | {"text": pa.array(texts, pa.string())}).values()), names=names)

    return rows.mapInArrow(run, docs.schema)
