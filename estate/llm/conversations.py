"""Prefix trie of conversations: which ones share their first turns, and how much text that saves.

Conversations become lists of turn hashes and are sorted, by range, over the
cluster, so the members of every prefix stand side by side.  A task takes its
sorted rows in blocks.  Over the lengths of the prefixes that neighbours share
it builds a sparse table of range minima, and each candidate prefix looks up
how far its members reach to the left and to the right by binary search, on
its own.  Counts over such an interval are differences of running sums.

A prefix whose members reach beyond a block gives a piece in each of its
blocks.  Only those pieces, a few for each block, are merged afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estate.llm.common import attach, kept, ranges, stored

BLOCK_TURNS = 1 << 20  # a block holds about this many turn hashes
NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
        "ends_sha256 string")
# node and parent are hashes of prefixes that reach beyond the block; ends lists conv_ids until they can be hashed
MERGED = f"{NODE}, node binary, parent binary"
PIECE = f"{MERGED}, block long, ends string"


def paths(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """(conv_id, path, chars): the hashes and lengths of each conversation's turns in order.

    Turns are ordered by `turn`, NULL first, ties by role and then by a hash
    of the text.  A NULL role or text counts as empty.  `members` lists all
    conversations where some have no turn.  Rows without a conv_id belong to
    no conversation.
    """
    role, text = F.coalesce(turns["role"], F.lit("")), F.coalesce(turns["text"], F.lit(""))
    key = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    rows = turns.select(turns["conv_id"].cast("long").alias("conv_id"),
                        F.struct(turns["turn"], role, key.alias("key"), F.length(text).cast("long").alias("chars")).alias("turn"))
    lists = rows.filter("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    if members is not None:
        named = members.select(members["conv_id"].cast("long").alias("conv_id")).filter("conv_id is not null").distinct()
        lists = named.join(lists, "conv_id", "left")
    turns = F.coalesce("turns", F.array().cast(lists.schema["turns"].dataType))
    return lists.select("conv_id", turns["key"].alias("path"), turns["chars"].alias("chars"))


def _shared(a: Column, b: Column) -> Column:
    """Number of equal turns at the start of two paths."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), F.lit(False))
    return F.when(differs > 0, differs - 1).otherwise(F.size(a)).cast("long")


def sorted_paths(found: DataFrame) -> DataFrame:
    """`paths` in order over all partitions, each row with the prefix that its partition shares with the one before and after."""
    parts = int(found.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = kept(found.repartitionByRange(parts, "path", "conv_id").sortWithinPartitions("path", "conv_id")
                  .withColumn("part", F.spark_partition_id()))
    order = Window.orderBy("part")
    # one row per partition, so one task can take them all and a broadcast is safe
    edges = (placed.groupBy("part").agg(F.min("path").alias("first"), F.max("path").alias("last"))
             .withColumn("before", F.coalesce(_shared(F.lag("last").over(order), F.col("first")), F.lit(-1)))
             .withColumn("after", F.coalesce(F.lead("before").over(order), F.lit(-1))).select("part", "before", "after"))
    return placed.join(F.broadcast(edges), "part")


class RangeMinima:
    """Sparse table: minima of all stretches of a power of two, so that any range needs two look-ups."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 << (len(self.levels) - 1) <= len(values):
            half, last = 1 << (len(self.levels) - 1), self.levels[-1]
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def between(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Smallest value from each left to each right, both included."""
        out = np.empty(len(left), self.levels[0].dtype)
        level = np.log2(right - left + 1).astype(int)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.levels[k][left[at]], self.levels[k][right[at] - (1 << k) + 1])
        return out

    def extents(self, row: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last row that share `depth` turns with each `row`; values are what each row shares with the one before."""
        left, right = row.copy(), row.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            step, level = 1 << k, self.levels[k]
            while (go := (left >= step) & (level[np.maximum(left - step + 1, 0)] >= depth)).any():
                left[go] -= step
            while (go := (right + step < len(self.levels[0])) & (level[np.minimum(right + 1, len(level) - 1)] >= depth)).any():
                right[go] += step
        return left, right


class _Count:
    """How many rows of an interval hold a given value."""

    def __init__(self, values: np.ndarray, rows: np.ndarray, size: int):
        self.size = size + 1
        self.codes = np.sort(values * self.size + rows)

    def __call__(self, value: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.codes, value * self.size + right, "right") - np.searchsorted(self.codes, value * self.size + left)


def _prefixes(path: list[bytes]) -> list[bytes]:
    """Hashes of the first 0, 1, 2, ... turns, up to all."""
    from xxhash import xxh3_128

    digest = xxh3_128()
    out = [digest.digest()]
    for key in path:
        digest.update(key)
        out.append(digest.digest())
    return out


def block_nodes(ids: np.ndarray, path: pa.ListArray, chars: pa.ListArray, before: int, after: int, number: int) -> pa.RecordBatch:
    """Nodes, or pieces of them, of sorted conversations that share `before` and `after` turns with their neighbours outside."""
    m, length = len(ids), path.value_lengths().to_numpy().astype(np.int64)
    start = np.concatenate([[0], np.cumsum(length)])
    keys = np.frombuffer(b"".join(path.flatten().to_pylist()), "<u8").reshape(-1, 2)
    total = np.concatenate([[0], np.cumsum(chars.flatten().to_numpy())])  # characters before each turn of the block

    row = np.repeat(np.arange(m), length)
    depth = np.arange(len(row)) - start[row]
    other = np.maximum(start[np.maximum(row - 1, 0)] + depth, 0)
    same = (row > 0) & (depth < length[row - 1]) & (keys[np.minimum(other, max(len(keys) - 1, 0))] == keys).all(axis=1)
    shared = length.copy()  # turns that each row shares with the one before
    ends_at, first = np.unique(row[~same], return_index=True)
    shared[ends_at] = depth[~same][first]
    shared[0] = before
    following = np.append(shared[1:], after)

    # a node begins in the first row that has it; those of the first row may go on from the block before
    begins = np.append(-1, shared[1:])
    i = np.repeat(np.arange(m), length - begins)
    d = ranges(begins + 1, length - begins)
    minima = RangeMinima(shared)
    left, right = minima.extents(i, d)
    up_left, up_right = minima.extents(i, np.maximum(d - 1, 0))
    lowest = RangeMinima(ids)

    def open_ended(left, right, depth):
        return ((left == 0) & (before >= depth)) | ((right == m - 1) & (after >= depth))

    new = np.flatnonzero(length > shared)
    children = _Count(shared[new], new, m)
    text = total[start[1:]] - total[start[:-1]]
    fresh = total[start[1:]] - total[start[:-1] + np.maximum(shared, 0)]  # characters of the nodes that begin in a row
    leaves = following < length
    text, fresh, leaves = (np.concatenate([[0], np.cumsum(x)]) for x in (text, fresh, leaves))
    count, above = right - left + 1, np.maximum(d - 1, 0)
    own = total[start[i + 1]] - total[start[i] + np.maximum(np.maximum(shared[left], above), 0)]
    saved = (text[right + 1] - text[left]) - count * (total[start[i] + above] - total[start[i]]) - (fresh[right + 1] - fresh[left + 1]) - own
    n_children = children(d, left + 1, right) + ((shared[left] <= d) & (length[left] > d))
    ends = _Count(length, np.arange(m), m)(d, left, right)

    wide, up_wide = open_ended(left, right, d), open_ended(up_left, up_right, np.maximum(d - 1, 0)) & (d > 0)
    named = np.flatnonzero(wide | up_wide)
    rows, first = np.unique(i[named], return_index=True)
    deepest = np.maximum.reduceat(np.where(wide, d, d - 1)[named], first) if len(named) else rows
    names = {(r, x): name for r, deep in zip(rows.tolist(), deepest.tolist()) for x, name in enumerate(_prefixes(path[r].as_py()[:deep]))}
    lists = [",".join(map(str, ids[a:a + n].tolist())) if n else "" for a, n in zip(left.tolist(), ends.tolist())]
    place = list(zip(i.tolist(), d.tolist()))
    columns = [
        lowest.between(left, right), d, pa.array(lowest.between(up_left, up_right), mask=(d == 0) | up_wide), count, n_children,
        leaves[right + 1] - leaves[left], saved, pa.array([None if w else sha256(x.encode()).hexdigest() for w, x in zip(wide, lists)], pa.string()),
        pa.array([names[p] if w else None for w, p in zip(wide, place)], pa.binary()),
        pa.array([names[r, x - 1] if w else None for w, (r, x) in zip(up_wide, place)], pa.binary()),
        np.full(len(i), number), pa.array([x if w else None for w, x in zip(wide, lists)], pa.string())]
    return pa.record_batch([c if isinstance(c, pa.Array) else pa.array(c, pa.int64()) for c in columns],
                           names=[c.split()[0] for c in PIECE.split(", ")])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            group = np.cumsum(batch.column("path").value_lengths().to_numpy().astype(np.int64)) // BLOCK_TURNS
            cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
            yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]))


def _common(a: list[bytes], b: list[bytes]) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def nodes(block, before, after, number):
        return block_nodes(block.column("conv_id").to_numpy(), block.column("path"), block.column("chars"), before, after, number)

    last, before, number = None, 0, 0
    for block in _blocks(batches):
        if last is None:
            before, number = block.column("before")[0].as_py(), block.column("part")[0].as_py() << 32
        else:
            between = _common(last.column("path")[-1].as_py(), block.column("path")[0].as_py())
            yield nodes(last, before, between, number)
            before, number = between, number + 1
        last = block
    if last is not None:
        yield nodes(last, before, last.column("after")[0].as_py(), number)


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per node from its pieces, which come in the order of their blocks."""
    schema = pa.schema([(c.split()[0], {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[c.split()[1]]) for c in MERGED.split(", ")])
    node, digest, some = None, None, False
    for batch in batches:
        done = []
        for row in (r for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
            if node is not None and node["node"] == row["node"]:
                node["conv_id"] = min(node["conv_id"], row["conv_id"])
                for c in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                    node[c] += row[c]
            else:
                if node is not None:
                    done.append(node | {"ends_sha256": digest.hexdigest()})
                node, digest, some = row, sha256(), False
            if row["ends"]:
                digest.update((("," if some else "") + row["ends"]).encode())
                some = True
        yield pa.RecordBatch.from_pylist(done, schema)
    if node is not None:
        yield pa.RecordBatch.from_pylist([node | {"ends_sha256": digest.hexdigest()}], schema)


def trie(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie: every distinct sequence of first turns, from the empty one that all conversations share.

    `turns` has conv_id, turn, role and text; see `paths` for NULLs, ties and
    `members`.  Without any conversation there is no node.  Columns: conv_id,
    the smallest member, which with depth names the node; parent_conv_id
    (NULL for the root); n_convs, its members; n_children; n_leaves, nodes
    without children below it or itself; saved_tokens, the characters saved in
    its subtree if each node's text is kept once instead of once per member;
    ends_sha256, a digest of the sorted, comma-joined conv_ids that end here.
    """
    pieces = stored(sorted_paths(paths(turns, members)).mapInArrow(_pieces, PIECE))
    whole = pieces.filter("node is null").drop("block", "ends")
    wide = pieces.filter("node is not null").repartition("node").sortWithinPartitions("node", "block")
    wide = kept(wide.mapInArrow(_merged, MERGED))
    nodes = whole.unionByName(wide).drop("node")
    names = wide.select(F.col("node").alias("parent"), F.col("conv_id").alias("found"), "n_children")
    linked = attach(nodes.filter("parent is not null").drop("parent_conv_id"), names, "parent", "n_children")
    out = nodes.filter("parent is null").drop("parent").unionByName(linked.withColumnRenamed("found", "parent_conv_id").drop("parent"))
    return out.select([c.split()[0] for c in NODE.split(", ")])
