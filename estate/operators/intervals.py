"""Joins and groups of intervals, such as bookings of a room, for any mix of short and long ones.

Rows carry `begin` and `end`, whole numbers with begin < end; an interval
holds its begin but not its end.

An interval lies on a grid whose cells are about a quarter of its length, so
it touches at most nine cells, whether it lasts a minute or a year.  Others
find it there: they enter each grid in use (at most 61, one per length class)
with the cells that they touch.  A busy room is thus spread over as many keys
as it has stretches of time, and rows meet only if they are close.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estate.operators.running import running_max


def _level() -> Column:
    """Grid of a row: cells of its size are 2 ** level wide."""
    return F.greatest(F.floor(F.log2((F.col("end") - F.col("begin")).cast("double"))) - 2, F.lit(0)).cast("int")


def _levels(df: DataFrame) -> list[int]:
    """Grids in use: at most one for each power of two."""
    return sorted(r[0] for r in df.select(_level()).distinct().collect())


def _cells(level: int, first: Column, last: Column) -> Column:
    return F.transform(F.sequence(F.shiftright(first, level), F.shiftright(last, level)),
                       lambda c: F.struct(F.lit(level).alias("level"), c.alias("cell")))


def starts_within(df: DataFrame, other: DataFrame, by: Sequence[str]) -> DataFrame:
    """(x, y): each row x of `df` with each row y of `other` that begins within it and has the same non-null `by` columns."""
    levels, keys = _levels(df), [*by, "level", "cell"]
    begin, last = F.col("begin"), F.col("end") - 1
    own = F.coalesce(*[F.when(_level() == n, _cells(n, begin, last)) for n in levels], _cells(0, begin, begin))
    points = F.flatten(F.array(*[_cells(n, begin, begin) for n in levels or [0]]))
    x = df.select(*by, F.struct("*").alias("x"), F.inline(own))
    y = other.select(*by, F.struct("*").alias("y"), F.inline(points))
    return x.join(y, keys).filter("x.begin <= y.begin and y.begin < x.end").select("x", "y")


def overlapping(df: DataFrame, other: DataFrame, by: Sequence[str]) -> DataFrame:
    """(x, y): each row x of `df` with each row y of `other` that it overlaps, once."""
    later = starts_within(df, other, by)
    earlier = starts_within(other, df, by).select(F.col("y").alias("x"), F.col("x").alias("y"))
    return later.unionByName(earlier.filter("y.begin < x.begin"))


def least_everywhere(df: DataFrame, by: Sequence[str], turn: Sequence[str]) -> DataFrame:
    """Rows that come before all they overlap in order of `turn`, which identifies a row.

    Some of them may be left out, but never the first of all: a row counts
    only if it is the first in each cell that it touches, on its own grid and
    on all coarser ones.  Two overlapping rows share a cell on the coarser grid of both.
    """
    levels = _levels(df)
    cells = F.flatten(F.array(*[F.when(_level() <= n, _cells(n, F.col("begin"), F.col("end") - 1)).otherwise(F.filter(
        _cells(n, F.col("begin"), F.col("begin")), lambda c: F.lit(False))) for n in levels or [0]]))
    row = F.struct(F.struct(*turn).alias("turn"), F.size(cells).alias("touched"), F.struct(*df.columns).alias("row"))
    entered = df.select(*by, row.alias("row"), F.inline(cells))
    firsts = entered.groupBy(*by, "level", "cell").agg(F.min("row").alias("row"))
    return firsts.groupBy("row").agg(F.count("*").alias("won")).filter("won = row.touched").select("row.row.*")


def islands(df: DataFrame, by: Sequence[str], name: str) -> DataFrame:
    """`df` with column `name`: where the stretch begins that the row's interval shares with all it touches, directly or through others.

    Intervals of different stretches never overlap.
    """
    order = ["begin", "end"]
    reached = running_max(df, "end", by, order, "_reached", current=False)
    opens = F.when(F.col("_reached").isNull() | (F.col("_reached") <= F.col("begin")), F.col("begin"))
    return running_max(reached.withColumn("_opens", opens), "_opens", by, order, name).drop("_reached", "_opens")
