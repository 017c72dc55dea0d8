"""Dense sequence numbers in a global order, as an identity column assigns them.

`row_number()` over an unpartitioned window would sort every row in one task,
and `monotonically_increasing_id()` alone leaves gaps between partitions.
Instead rows are range-partitioned and sorted by the ordering columns, each
row takes its position inside its partition (the low 33 bits of
`monotonically_increasing_id`, documented as the record number within the
partition), and a table with one row per partition supplies the count of rows
in all earlier partitions.  The result is 1, 2, 3, ... with no gap or repeat,
whatever the input partitioning.  The ordering columns must identify a row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estate.session import ensure_checkpoint_dir

_LOW_BITS = (1 << 33) - 1


def assign_sequence(df: DataFrame, order_by: Sequence[str], name: str = "seq", start: int = 0,
                    distinct: bool = False) -> DataFrame:
    """`df` with `name` = start + 1-based position in `order_by` order.

    The `order_by` columns must identify a row; with `distinct=True` rows
    repeating them are first reduced to one, inside the same range shuffle.
    """
    order_by = list(order_by)
    parts = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ensure_checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(parts, *order_by)
    if distinct:
        ranged = ranged.dropDuplicates(order_by)
    placed = (ranged.sortWithinPartitions(*order_by)
              .withColumn("_mid", F.monotonically_increasing_id())
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_idx", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)))
              .drop("_mid")
              .checkpoint())
    # one row per partition: bounded by the partition count, so broadcasting it is safe
    offsets = (placed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
               .withColumn("_off", F.coalesce(F.sum("_cnt").over(
                   Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .select("_pid", "_off"))
    out = placed.join(F.broadcast(offsets), "_pid")
    return out.select(*df.columns, (F.lit(start) + F.col("_off") + F.col("_idx") + 1).cast("long").alias(name))


def assign_after(df: DataFrame, existing: DataFrame | None, id_col: str, order_by: Sequence[str]) -> DataFrame:
    """Dense ids continuing after the largest id already stored in `existing`."""
    start = 0
    if existing is not None:
        top = existing.agg(F.max(id_col)).first()[0]
        start = int(top or 0)
    return assign_sequence(df, order_by, id_col, start)
