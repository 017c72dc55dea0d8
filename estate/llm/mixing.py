"""Mixing document sources to target weights by entropy balancing.

Every document gets a rate: how often, on average, the mix takes it, from 0 to
`most` times.  Of all rates that give each source its target number of words,
entropy balancing takes those closest to the prior rates in relative entropy
(weighted by size, so that long and short documents of a source keep their
proportions).  These are the prior odds of each copy tilted by a common factor
exp(v) per source.  The factors solve a convex dual problem, one variable per
source, by Newton steps.  All documents have the same prior rate, which reduces
the dual to one row per source, its size: every document of a source gets the
rate target / source size.  Rates are then rounded to whole copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estate.llm.common import attach, kept, numbered
from estate.operators.identity import assign_sequence
from estate.operators.running import running_sum

WORD = r"[^\x20\x09-\x0D]+"
PHASES = 32
_UNIT = 1 << 20  # rates are summed as whole numbers of this fraction, so that reruns agree exactly
_STEPS = 60


def sizes(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """(key, source, size) with the number of words of each text, 0 for NULL."""
    count = F.coalesce(F.regexp_count(docs[text], F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select(docs[key].alias(key), docs[source].alias("source"), count.alias("size"))


def targets(totals: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """`totals` (one row per source: bucket, source, source_size) with each source's target.

    Sources in code-point order, NULL last, take `weights` in turn and divide
    `share` times all words accordingly.  A source that would need more than
    `most` times its size gets just that, and the others divide the rest.
    """
    ordered = assign_sequence(totals.withColumn("missing", F.col("source").isNull()), ["missing", "bucket"], "place")
    turn = F.array(*map(F.lit, weights))[((F.col("place") - 1) % len(weights)).cast("int")].cast("double")
    ordered = kept(ordered.withColumn("weight", turn).drop("missing", "place"))
    full, level = most * F.col("source_size"), 0.0
    goal = share * (ordered.agg(F.sum("source_size")).first()[0] or 0)
    while True:  # each pass fills up more sources, usually two or three passes are needed
        over = F.col("weight") * level >= full
        taken, open_weight = ordered.agg(F.coalesce(F.sum(F.when(over, full)), F.lit(0.0)),
                                         F.coalesce(F.sum(F.when(~over, F.col("weight"))), F.lit(0.0))).first()
        new = (goal - taken) / open_weight if open_weight else level
        if new <= level * (1 + 1e-12):
            break
        level = new
    return ordered.withColumn("target", F.least(F.col("weight") * level, full)).drop("weight")


def tilts(cells: DataFrame, most: float) -> DataFrame:
    """(bucket, tilt): the factor's logarithm v for which sum(size * rate) meets the source's target.

    `cells` has the columns bucket, target, prior and size, documents of equal
    prior taken together.  The tilt is NULL where every document is taken in
    full or not at all.
    """
    state = cells.withColumn("tilt", F.lit(0.0))
    rate = most * _tilted(F.col("prior") / most, F.col("tilt"))
    for _ in range(_STEPS):
        slope = F.sum(F.col("size") * rate * (1 - rate / most))
        gap = F.first("target") - F.sum(F.col("size") * rate)
        # a step of at most 2 keeps Newton's method from leaping over a flat stretch
        step = F.greatest(F.lit(-2.0), F.least(F.lit(2.0), gap / slope))
        moved = (state.groupBy("bucket").agg(step.alias("step"), F.first("tilt").alias("tilt"),
                                             (F.abs(gap) > 1e-9 * F.first("target") + 1e-6).alias("open")))
        moved = kept(moved.select("bucket", (F.col("tilt") + F.col("step")).alias("tilt"), "open"))
        if not moved.filter("open").limit(1).count():
            break
        state = cells.join(moved.drop("open"), "bucket")
    return moved.drop("open")


def _tilted(share, tilt):
    return share * F.exp(tilt) / (1 - share + share * F.exp(tilt))


def mix(docs: DataFrame, weights: list[float], share: float = 1.5, most: int = 2, key: str = "doc_id",
        text: str = "text", source: str = "source") -> DataFrame:
    """(key, source, size, source_size, target, rate, copies, taken) of every row of `docs`.

    `copies` is a whole number up to `most`, and `taken` the words in them.
    Copies are spread evenly over a source's documents in order of size, so
    its sum differs from the target by less than its longest document, mostly
    by far less.  Rows without words are taken at the source's rate and add
    nothing.  Repeated rows count each for itself.  The result depends only on
    the rows, not on their order.
    """
    bucket = F.when(F.col("source").isNull(), F.lit("")).otherwise(F.concat(F.lit("="), F.col("source")))
    rows = kept(sizes(docs, key, text, source).withColumn("bucket", bucket))
    totals = rows.groupBy("bucket").agg(F.first("source").alias("source"), F.sum("size").alias("source_size"),
                                        F.count("*").alias("rows"))
    goals = kept(targets(totals, weights, share, most))
    partly = (F.col("target") > 0) & (F.col("target") < most * F.col("source_size"))
    cells = kept(goals.filter(partly).select("bucket", "target", F.lit(float(share)).alias("prior"),
                                             F.col("source_size").alias("size")))
    rate = (F.when(F.col("tilt").isNotNull(), most * _tilted(F.lit(share / most), F.col("tilt")))
            .when(F.col("target") > 0, F.lit(float(most))).otherwise(F.lit(0.0)))
    goals = kept(goals.join(tilts(cells, most), "bucket", "left").withColumn("rate", rate).drop("source", "tilt"))

    units = F.round(F.col("rate") * _UNIT).cast("long")
    rated = attach(rows, goals, "bucket", "rows").withColumn("units", units)
    rated = rated.withColumn("turn", F.xxhash64(F.col(key)))
    summed = kept(running_sum(rated, "units", ["bucket"], ["size", "turn", key], "upto"))

    def copies(phase):
        """Whole copies between the running sums before and after a row, both moved by the source's phase."""
        before = F.col("upto") - F.col("units") + phase
        return F.floor((F.col("upto") + phase) / _UNIT) - F.floor(before / _UNIT)

    # the phase only decides which documents are rounded up: take the one that meets the target best
    tried = [F.abs(F.sum(copies(F.lit(p * _UNIT // PHASES)) * F.col("size")) - F.first("target")) for p in range(PHASES)]
    phases = summed.groupBy("bucket").agg(F.array(*tried).alias("off"), F.count("*").alias("rows"))
    best = (F.array_position("off", F.array_min("off")) - 1) * (_UNIT // PHASES)
    phases = kept(phases.select("bucket", best.alias("phase"), "rows"))
    taken = attach(summed, phases, "bucket", "rows").withColumn("copies", copies(F.col("phase")))
    return taken.select(key, "source", "size", "source_size", "target", "rate", F.col("copies").cast("int").alias("copies"),
                        (F.col("copies") * F.col("size")).cast("long").alias("taken"))


def mixed(docs: DataFrame, weights: list[float], share: float = 1.5, most: int = 2) -> DataFrame:
    """`docs` with every row repeated as often as the mix takes it, all columns kept; see `mix`."""
    rows = numbered(docs)
    taken = mix(rows.select("doc_id", "row.text", "row.source"), weights, share, most).select("doc_id", "copies")
    repeated = rows.join(taken.filter("copies > 0"), "doc_id")
    return repeated.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")
