"""Exact duplicates by recipes of content-defined chunks.

Each text is cut where its own bytes say so, so equal passages give equal
chunks wherever they stand.  A chunk's identifier is a 128-bit hash, verified
by comparing the bytes of all chunks that share it.  Each distinct chunk moves
once for that (copies collapse before the shuffle), and from then on a text is
its recipe, the ordered list of its chunks' identifiers: texts are equal when
their recipes are.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estate.llm.common import attach, kept, slices

WINDOW = 8  # bytes that decide on a cut
CUT_BITS = 12  # one place in 2 ** CUT_BITS is a cut
SHORTEST, LONGEST = 1 << 10, 1 << 16  # bytes of a chunk, the last one aside
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def chunks(data: bytes) -> list[bytes]:
    """`data` in pieces that depend only on the bytes around each cut; empty data is one empty chunk."""
    if len(data) <= SHORTEST:
        return [data]
    found = []
    for shift in range(WINDOW):
        window = np.frombuffer(data, "<u8", (len(data) - shift) // WINDOW, shift)
        found.append(np.flatnonzero((window * _FACTOR) >> np.uint64(64 - CUT_BITS) == 0) * WINDOW + shift + WINDOW)
    out, begin = [], 0
    for cut in [*np.sort(np.concatenate(found)).tolist(), len(data)]:
        while cut - begin > LONGEST:
            out.append(data[begin:begin + LONGEST])
            begin += LONGEST
        if cut - begin >= SHORTEST or cut == len(data):
            out.append(data[begin:cut])
            begin = cut
    return [c for c in out if c]


def identifier(chunk: bytes, seed: int) -> bytes:
    from xxhash import xxh3_128_digest

    return xxh3_128_digest(chunk, seed)


def recipes(docs: DataFrame, seed: int) -> DataFrame:
    """(doc_id, recipe, text_sha256) of every row; NULL texts are taken as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = pc.fill_null(batch.column("text").cast(pa.binary()), b"").to_pylist()
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array([b"".join(identifier(c, seed) for c in chunks(t)) for t in texts], pa.binary()),
                 pa.array([sha256(t).hexdigest() for t in texts], pa.string())], names=["doc_id", "recipe", "text_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {dict(docs.dtypes)['doc_id']}, recipe binary, text_sha256 string")


def distinct_chunks(docs: DataFrame, seed: int) -> DataFrame:
    """(id, chunk) of all texts, each pair once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = {(identifier(c, seed), c) for t in batch.column("text").cast(pa.binary()).drop_null().to_pylist() for c in chunks(t)}
            yield pa.record_batch([pa.array([i for i, _ in found], pa.binary()), pa.array([c for _, c in found], pa.binary())],
                                  names=["id", "chunk"])

    return docs.select("text").mapInArrow(run, "id binary, chunk binary").distinct()


def groups(docs: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) of every row.

    Rows with equal texts form a group, NULL and empty texts one together.
    keep_id is the largest doc_id of the group.  Rows that repeat it are the
    same document and all kept; a group without any doc_id keeps all its rows.
    """
    seed = 0
    # should two chunks ever share an identifier, other identifiers are drawn
    while not distinct_chunks(docs, seed).groupBy("id").count().filter("count > 1").isEmpty():
        seed += 1
    rows = kept(recipes(docs, seed))
    labels = kept(rows.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")))
    labelled = attach(rows, labels.withColumn("rows", F.col("group_size")), "recipe", "rows")
    return labelled.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                           "text_sha256")
