"""Helpers shared by the corpus operators: table scans, held-out splits, joins with hot keys, Arrow slices."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estate.operators.identity import assign_sequence
from estate.session import ensure_checkpoint_dir, work_dir

# Texts are processed in slices of about this many bytes, so memory follows the slice, not the batch.
SLICE_BYTES = 8 << 20
# A key is hot when it holds more than one in HOT_SHARE of all rows, so fewer than HOT_SHARE keys are hot.
HOT_SHARE = 500
ROWS_AT_ONCE = 1_000


def table(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet").select(*columns)


def kept(df: DataFrame) -> DataFrame:
    """`df` computed once and stored in the shared checkpoint folder, where a lost executor cannot take it away."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """Like `kept`, as a compressed table of which later steps read only the columns they need."""
    folder = work_dir(df.sparkSession, "corpus")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    usual = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, usual)


def tidy(spark: SparkSession) -> AbstractContextManager[None]:
    """Files of shuffles are removed as soon as the query that made them ends, for steps that store what they need."""
    return _setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def short_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Queries run meanwhile send `ROWS_AT_ONCE` rows at a time to Python; both sides hold a batch of texts several times."""
    return _setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_AT_ONCE))


def written(df: DataFrame) -> DataFrame:
    """Like `stored`, for a `df` that is needed only this once: the files of its shuffles are removed then."""
    with tidy(df.sparkSession):
        return stored(df)


def numbered(docs: DataFrame) -> DataFrame:
    """(doc_id, row): every row of `docs` as a struct, under a doc_id that no other row has.

    Unique doc_ids stay as they are.  If some are NULL or repeated, all rows
    are numbered in order of doc_id, NULL last, and stored with their numbers,
    so every reader sees the same ones.
    """
    # in a struct no name of ours can clash with a column's
    rows = docs.select(docs["doc_id"].alias("doc_id"), F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    if rows.groupBy("doc_id").agg(F.count("*").alias("rows")).filter("doc_id is null or rows > 1").isEmpty():
        return rows
    placed = rows.select("row", F.col("doc_id").isNull().alias("missing"), "doc_id", F.xxhash64("row.text").alias("turn"),
                         F.monotonically_increasing_id().alias("place"))
    return assign_sequence(placed, ["missing", "doc_id", "turn", "place"], "number").select(F.col("number").alias("doc_id"), "row")


def fold(doc_id: str, folds: int) -> Column:
    """Fold of a document: crc32 of its id as text, modulo `folds` (NULL for a NULL id)."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def attach(rows: DataFrame, labels: DataFrame, key: str, weight: str) -> DataFrame:
    """Inner join of `rows` with `labels`, which has one row per non-null `key`; `weight` is the rows that hold the key.

    The rows of hot keys never meet in one task: the labels of keys holding
    more than one in `HOT_SHARE` of all rows are broadcast (there are fewer
    than `HOT_SHARE` of them by counting), and only the remaining keys are
    shuffled.  Both inputs are read twice and should be stored or cheap.
    """
    total = labels.agg(F.sum(weight)).first()[0] or 0
    hot = F.col(weight) > total / HOT_SHARE
    often = F.broadcast(labels.filter(hot).drop(weight))
    seldom = labels.filter(~hot).drop(weight)
    cold_rows = rows.join(often.select(key), key, "left_anti")
    return rows.join(often, key).unionByName(cold_rows.join(seldom, key))


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that `column` holds about `size` bytes in each; a longer single value stands alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(lengths, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of `values` from each start up to the next; zero where a stretch is empty. `starts` ends with len(values)."""
    total = np.concatenate([np.zeros(1, values.dtype if values.dtype.kind == "f" else np.int64), np.cumsum(values)])
    return total[starts[1:]] - total[starts[:-1]]


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenation of arange(start, start + count) for each pair."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - counts), counts)
