"""Joins against small lookup tables and orphan sets, broadcast or inlined only behind a size check.

Reference tables such as `service`, `contractor` and `activity` are usually
tiny, and broadcasting them removes a shuffle of the large side.  Their size is
still checked: a side with more than `max_rows` rows is joined with an
ordinary shuffle join, which adaptive execution may still turn into a
broadcast at runtime from measured sizes.

Reference checks look for the few child values that match no parent key.
When at most `INLINE_MAX` such values exist they become an `IN` filter
evaluated in the scan's own stage, so the large child table is never shuffled
by a possibly skewed key; a larger orphan set is checkpointed and joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estate.session import ensure_checkpoint_dir

DEFAULT_MAX_ROWS = 200_000
INLINE_MAX = 2_000


def is_small(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> bool:
    return df.count() <= max_rows  # partial counts; a limit would send its rows through one task


def small(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """`df` marked for broadcast when it holds at most `max_rows` rows, else unchanged."""
    return F.broadcast(df) if is_small(df, max_rows) else df


def missing_values(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Distinct non-null values of `child.column` matching no `parent.parent_column` exactly.

    Both sides are reduced to distinct values first (partial aggregates), so a
    hot value costs nothing extra.
    """
    values = child.select(column).filter(F.col(column).isNotNull()).distinct()
    keys = parent.select(F.col(parent_column).alias(column)).filter(F.col(column).isNotNull()).distinct()
    return values.join(keys, column, "left_anti")


def in_values(df: DataFrame, column: str, values: DataFrame, flag: str) -> DataFrame:
    """`df` with boolean `flag`: True when `column` is one of `values` (a one-column DataFrame), never NULL."""
    rows = values.limit(INLINE_MAX + 1).collect()
    if len(rows) <= INLINE_MAX:
        member = F.col(column).isin([r[0] for r in rows]) if rows else F.lit(False)
        return df.withColumn(flag, F.coalesce(member, F.lit(False)))
    ensure_checkpoint_dir(df.sparkSession)
    marked = values.toDF(column).distinct().withColumn(flag, F.lit(True)).checkpoint()
    out = df.join(small(marked), column, "left")
    return out.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def only_values(df: DataFrame, column: str, values: DataFrame) -> DataFrame:
    """Rows of `df` whose `column` is one of `values`."""
    return in_values(df, column, values, "_member").filter("_member").drop("_member")


def member(c, values: list) -> Column:
    return F.coalesce(F.col(c).isin(values), F.lit(False)) if values else F.lit(False)
