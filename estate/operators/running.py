"""Running sums and maxima per group, computed without funnelling a group into one task.

A plain `sum().over(Window.partitionBy(g).orderBy(o))` sorts each group in a
single task, so one busy group (a building manager's apartment billed for
every shared service, say) becomes one oversized sort.  Here instead:

1. rows are range-partitioned by (group, order), so a large group is spread
   over many partitions of similar size, and checkpointed so partition
   numbers stay fixed if a task is retried;
2. each (partition, group) slice takes its running sum locally;
3. a small table of per-partition block totals (at most one row per partition
   and group) gives each slice the sum of the same group in earlier
   partitions, which is added to the local running sum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estate.operators.ranking import _null_safe, _partitions
from estate.session import ensure_checkpoint_dir


def running_sum(df: DataFrame, value: str, by: Sequence[str], order: Sequence[str], name: str) -> DataFrame:
    """`df` with column `name`: the sum of `value` over rows of the same `by` group up to and including this row.

    Rows are taken in ascending `order` (NULLs first), which should be unique
    within a group.  NULL values are skipped; the sum is NULL while every
    value so far is NULL, as in SQL's `SUM(...) OVER (... ROWS BETWEEN
    UNBOUNDED PRECEDING AND CURRENT ROW)`.
    """
    by, order = list(by), list(order)
    ensure_checkpoint_dir(df.sparkSession)
    ranged = (df.repartitionByRange(_partitions(df), *[F.col(c).asc_nulls_first() for c in [*by, *order]])
              .withColumn("_pid", F.spark_partition_id())
              .checkpoint())
    local = ranged.withColumn(
        "_loc",
        F.sum(value).over(Window.partitionBy("_pid", *by).orderBy(*[F.col(c).asc_nulls_first() for c in order])
                          .rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    blocks = ranged.groupBy("_pid", *by).agg(F.sum(value).alias("_blk"))
    blocks = blocks.withColumn(
        "_off",
        F.sum("_blk").over(Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
    joined = local.join(blocks.select("_pid", *by, "_off"), on=_null_safe(local, blocks, ["_pid", *by]))
    total = F.when(F.col("_loc").isNull() & F.col("_off").isNull(), F.lit(None)).otherwise(
        F.coalesce(F.col("_loc"), F.lit(0)) + F.coalesce(F.col("_off"), F.lit(0)))
    return joined.select(*[local[c] for c in df.columns], total.alias(name))


def running_max(df: DataFrame, value: str, by: Sequence[str], order: Sequence[str], name: str, current: bool = True) -> DataFrame:
    """`df` with column `name`: the largest `value` of the same `by` group up to this row, itself included only if `current`.

    Rows are taken in ascending `order`, as in `running_sum`; NULL where there is no value yet.
    """
    by, order = list(by), list(order)
    ensure_checkpoint_dir(df.sparkSession)
    ranged = (df.repartitionByRange(_partitions(df), *[F.col(c).asc_nulls_first() for c in [*by, *order]])
              .withColumn("_pid", F.spark_partition_id())
              .checkpoint())
    rows = Window.partitionBy("_pid", *by).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    local = ranged.withColumn("_loc", F.max(value).over(rows.rowsBetween(Window.unboundedPreceding, 0 if current else -1)))
    blocks = ranged.groupBy("_pid", *by).agg(F.max(value).alias("_blk"))
    earlier = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_off", F.max("_blk").over(earlier))
    joined = local.join(blocks.select("_pid", *by, "_off"), on=_null_safe(local, blocks, ["_pid", *by]))
    return joined.select(*[local[c] for c in df.columns], F.greatest("_loc", "_off").alias(name))
