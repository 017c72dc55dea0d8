"""Near-duplicate documents by SimHash fingerprints and meet-in-the-middle ball hashing.

Two fingerprints that differ in at most r bits have a common value within
ceil(r/2) bits of the one and floor(r/2) bits of the other.  So every distinct
fingerprint emits all values within half the radius, equal values meet in one
group, and colliding fingerprints are verified by counting differing bits.  A
group holds at most as many fingerprints as such a ball has values, however
many documents there are, because copies were reduced to one fingerprint
before.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estate.llm.common import attach, kept, numbered, slices
from estate.operators.components import connected_components

BITS = 64
SEED = 42
_AT_ONCE = 1 << 16  # hashes whose bits are unpacked together


def fingerprint(text: bytes, shingle: int) -> int:
    """Bit b is set if over half of the text's shingle hashes have bit b; 0 without any word."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()  # of bytes: only A-Z change, only ASCII white space divides
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    size = min(shingle, len(words))
    starts = np.concatenate([[0], ends[:len(words) - size] + 1])
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends[size - 1:].tolist())),
                         np.uint64, len(starts))
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), _AT_ONCE):
        part = hashes[i:i + _AT_ONCE].view(np.uint8).reshape(-1, BITS // 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, fingerprint as a signed 64-bit number) of every row; NULL and blank texts have fingerprint 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = pc.fill_null(batch.column("text").cast(pa.binary()), b"")
            prints = np.fromiter((fingerprint(t.as_py(), shingle) for t in texts), np.uint64, len(texts))
            yield pa.record_batch([batch.column("key"), pa.array(prints.view(np.int64))], names=[key, "fingerprint"])

    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    return rows.mapInArrow(run, f"`{key}` {dict(docs.dtypes)[key]}, fingerprint long")


def _masks(flips: int) -> list[int]:
    """All signed 64-bit numbers with at most `flips` bits set."""
    masks = [sum(1 << b for b in bits) for n in range(flips + 1) for bits in combinations(range(BITS), n)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def links(distinct: DataFrame, distance: int) -> DataFrame:
    """(src, dst) pairs of fingerprints at most `distance` bits apart that join all such fingerprints.

    Of the pairs that collide in one value only those with the smallest
    fingerprint near it are kept; they connect the same fingerprints as all
    pairs would.  `distinct` has one row per `fingerprint`.
    """
    near = F.bit_count(F.col("mask")) <= distance // 2
    balls = (distinct.select("fingerprint", F.explode(F.lit(_masks((distance + 1) // 2))).alias("mask"))
             .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("value"),
                     F.when(near, F.col("fingerprint")).alias("inner")))
    met = balls.select("fingerprint", F.min("inner").over(Window.partitionBy("value")).alias("other"))
    return (met.filter((F.col("fingerprint") != F.col("other"))
                       & (F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= distance))
            .select(F.col("fingerprint").alias("src"), F.col("other").alias("dst")).distinct())


def groups(docs: DataFrame, shingle: int = 3, distance: int = 2, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, fingerprint, component_id) of every row of `docs`.

    Rows whose fingerprints differ in at most `distance` bits are linked, and
    component_id is the smallest key that can be reached over links, the row's
    own included.  Rows without words share fingerprint 0 and are linked like
    any others.  Repeated rows stay, in one component.
    """
    prints = kept(fingerprints(docs, shingle, key, text))
    heads = kept(prints.groupBy("fingerprint").agg(F.min(key).alias("head"), F.count("*").alias("rows")))
    parts = connected_components(links(heads, distance)).withColumnRenamed("node", "fingerprint")
    heads = heads.join(parts, "fingerprint", "left")
    smallest = (heads.filter("component is not null").groupBy("component").agg(F.min("head").alias("least"),
                                                                             F.count("*").alias("members")))
    labels = kept(
        attach(heads.filter("component is not null"), smallest, "component", "members")
        .select("fingerprint", F.col("least").alias("component_id"), "rows")
        .unionByName(heads.filter("component is null").select("fingerprint", F.col("head").alias("component_id"), "rows")))
    return attach(prints, labels, "fingerprint", "rows").select(key, "fingerprint", "component_id")


def representatives(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """The rows of `docs` with the smallest doc_id of their component, all columns kept.

    Each component keeps one row, also where doc_ids are repeated.  A row with
    a NULL doc_id stays only if its component has no other doc_id.
    """
    rows = numbered(docs)
    found = groups(rows.select("doc_id", "row.text"), shingle, distance)
    return rows.join(found.filter("doc_id = component_id").select("doc_id"), "doc_id", "left_semi").select("row.*")
