"""Exact top-k search by inner product with one KD-tree per shard of vectors.

Vectors are dealt into shards of bounded size.  A tree splits its shard at
medians and keeps the tight bounding box of each node.  The largest product a
query can have with any point of a box bounds all vectors in it, so a search
takes the most promising node first and ends when no open node can reach the
k-th best score.  Every query searches one shard first; the k-th score found
there goes with it to all other shards.
"""

from __future__ import annotations

import math
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estate.llm.common import kept

SHARD = 8_192  # vectors in a tree, on average
BLOCK = 2_048  # queries that one task takes through a tree, on average
LEAF = 256
LARGEST = float(2 ** 63 - 1024)  # scores beyond the largest double that fits a long count as this one
FOUND = "query_id long, vec_id long, score long"


class Tree(NamedTuple):
    lows: np.ndarray  # corners of each node's box
    highs: np.ndarray
    children: list[tuple[int, int] | None]
    leaves: list[np.ndarray | None]  # rows of each leaf


def build(points: np.ndarray) -> Tree:
    lows, highs, children, leaves = [], [], [], []

    def add(rows: np.ndarray) -> int:
        node, own = len(lows), points[rows]
        lows.append(own.min(0))
        highs.append(own.max(0))
        children.append(None)
        leaves.append(None)
        axis = int(np.argmax(highs[node] - lows[node])) if points.shape[1] else 0
        if len(rows) <= LEAF or highs[node][axis] == lows[node][axis]:
            leaves[node] = rows
        else:
            order = rows[np.argpartition(own[:, axis], len(rows) // 2)]
            children[node] = add(order[:len(rows) // 2]), add(order[len(rows) // 2:])
        return node

    add(np.arange(len(points)))
    return Tree(np.array(lows), np.array(highs), children, leaves)


def search(tree: Tree, points: np.ndarray, ids: np.ndarray, query: np.ndarray, own: int, bounds: np.ndarray, k: int,
           least: float) -> list[tuple[float, int]]:
    """Up to k pairs (-score, id), best first, with scores of at least `least`."""
    best: list[tuple[float, int]] = []
    open_nodes = [(-bounds[0], 0)]
    while open_nodes:
        bound, node = heappop(open_nodes)
        if -bound < least:
            break
        if tree.children[node]:
            for child in tree.children[node]:
                if bounds[child] >= least:
                    heappush(open_nodes, (-bounds[child], child))
            continue
        rows = tree.leaves[node]
        scores = points[rows] @ query
        good = np.flatnonzero((scores >= (least if least > -LARGEST else -math.inf)) & (ids[rows] != own))
        if not len(good):
            continue
        held = np.clip(scores[good], -LARGEST, LARGEST)
        best = sorted(best + list(zip((-held).tolist(), ids[rows[good]].tolist())))[:k]
        if len(best) == k:
            least = max(least, -best[-1][0])
    return best


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows padded with zeros; whole numbers up to 2 ** 53 and sums of products below that are exact."""
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors.to_pylist()):
        out[i, :len(v)] = v
    return out


def _searched(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Best k per query among the vectors of the same (shard, part)."""

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            width = max(pc.max(pc.list_value_length(t.column("vector"))).as_py() for t in (left, right))
            points, wanted = _matrix(left.column("vector"), width), _matrix(right.column("vector"), width)
            ids, tree = left.column("vec_id").to_numpy(), build(points)
            bounds = np.clip(np.maximum(wanted, 0) @ tree.highs.T + np.minimum(wanted, 0) @ tree.lows.T, -LARGEST, LARGEST)
            for q, own, b, least in zip(wanted, right.column("query_id").to_pylist(), bounds, right.column("least").to_pylist()):
                found += [(own, i, int(-s)) for s, i in search(tree, points, ids, q, own, b, k, -math.inf if least is None else least)]
        columns = list(zip(*found)) or [[], [], []]
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("query_id", "vec_id", "score"), columns)})

    return vectors.groupBy("shard", "part").cogroup(queries.groupBy("shard", "part")).applyInArrow(run, FOUND)


def top(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score) of the k vectors with the largest inner product for every query.

    `vectors` has vec_id and vector, `queries` query_id and vector, whole
    numbers both.  Ties go to the smaller vec_id, and a vector with the query's
    own id is no result.  Rows with a NULL id or vector take no part, rows that
    repeat an id count once (the smallest vector), and vectors of unequal
    length are compared as if padded with zeros.  Scores too large for a long
    are held at its limits, where they tie, and scores beyond 2 ** 53 are rounded.
    """
    def once(df: DataFrame, key: str) -> DataFrame:
        return df.filter(F.col(key).isNotNull() & F.col("vector").isNotNull()).groupBy(key).agg(F.min("vector").alias("vector"))

    vectors, queries = kept(once(vectors, "vec_id")), kept(once(queries, "query_id"))
    shards, parts = (max(1, math.ceil(df.count() / size)) for df, size in ((vectors, SHARD), (queries, BLOCK)))
    vectors = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)))
    queries = queries.withColumns({"home": F.pmod(F.xxhash64("query_id"), F.lit(shards)),
                                   "block": F.pmod(F.xxhash64("query_id", F.lit(1)), F.lit(parts))})
    first = kept(_searched(vectors.withColumn("part", F.lit(0)),
                           queries.select("query_id", "vector", F.col("home").alias("shard"), F.lit(0).alias("part"),
                                          F.lit(None).cast("double").alias("least")), k))
    reached = first.groupBy("query_id").agg(F.when(F.count("*") == k, F.min("score")).cast("double").alias("least"))
    elsewhere = (queries.join(reached, "query_id", "left")
                 .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).filter("shard != home")
                 .select("query_id", "vector", F.col("shard").cast("long").alias("shard"), F.col("block").alias("part"), "least"))
    rest = _searched(vectors.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))),
                     elsewhere, k)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (first.unionByName(rest).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
