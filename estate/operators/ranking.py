"""Ranks with ties, computed without funnelling a group into one task.

`rank_desc` gives every row 1 + the number of rows of its group with a
strictly greater value (SQL RANK over a descending order: ties share a rank and
leave a gap).  NULL values rank after all others, tied among themselves.

A plain `rank().over(Window.partitionBy(g).orderBy(v))` sorts each group in a
single task, and a global rank sorts everything in one task.  Here instead:

1. rows are counted per distinct (group, value), a partial aggregate that
   collapses hot values before any shuffle;
2. those counts are range-partitioned by (group, value), so one large group is
   spread over many partitions, and checkpointed so partition numbers are fixed;
3. each partition sums the counts that precede each value locally, and a
   small table of per-partition block totals (at most one row per partition
   and group) supplies the offset of everything in earlier partitions;
4. the number of greater rows is joined back to the rows on (group, value).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estate.session import ensure_checkpoint_dir


def _partitions(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def greater_counts(df: DataFrame, value: str, by: Sequence[str] = (), weight: str | None = None) -> DataFrame:
    """Per distinct (by..., value): `_greater`, the number (or weight) of rows of the group with a greater value."""
    by = list(by)
    w = F.col(weight) if weight else F.lit(1)
    counts = df.groupBy(*by, value).agg(F.sum(w).cast("long").alias("_n"))
    order = F.col(value).desc_nulls_last()
    ensure_checkpoint_dir(df.sparkSession)
    ranged = (counts.repartitionByRange(_partitions(df), *[F.col(b).asc_nulls_first() for b in by], order)
              .withColumn("_pid", F.spark_partition_id())
              .checkpoint())
    local = ranged.withColumn(
        "_loc",
        F.coalesce(F.sum("_n").over(Window.partitionBy("_pid", *by).orderBy(order)
                                    .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    blocks = ranged.groupBy("_pid", *by).agg(F.sum("_n").alias("_blk"))
    blocks = blocks.withColumn(
        "_off",
        F.coalesce(F.sum("_blk").over(Window.partitionBy(*by).orderBy("_pid")
                                      .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    joined = local.join(blocks.select("_pid", *by, "_off"), on=_null_safe(local, blocks, ["_pid", *by]))
    return joined.select(*[local[c] for c in by], local[value], (F.col("_off") + F.col("_loc")).alias("_greater"))


def _null_safe(left: DataFrame, right: DataFrame, cols: Sequence[str]):
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond


def rank_desc(df: DataFrame, value: str, by: Sequence[str] = (), name: str = "rank",
              bounded: bool = False) -> DataFrame:
    """`df` with column `name` (int): 1 + rows of the same `by` group with a strictly greater `value`.

    `bounded=True` states that `df` has a proven small size (for example one
    row per entry of a size-checked reference table); the rank is then a plain
    window function, sorted in one task.
    """
    by = list(by)
    if bounded:
        w = Window.partitionBy(*by).orderBy(F.col(value).desc_nulls_last())
        return df.withColumn(name, F.rank().over(w).cast("int"))
    g = greater_counts(df, value, by)
    g = g.select(*[F.col(c).alias(f"_k_{c}") for c in [*by, value]], "_greater")
    cond = None
    for c in [*by, value]:
        e = df[c].eqNullSafe(g[f"_k_{c}"])
        cond = e if cond is None else cond & e
    out = df.join(g, on=cond, how="left")
    return out.select(*[df[c] for c in df.columns], (F.col("_greater") + 1).cast("int").alias(name))
