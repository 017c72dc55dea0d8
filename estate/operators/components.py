"""Connected components of an undirected graph given as an edge list.

Implements the alternating Large-Star / Small-Star algorithm (Kiveris et al.,
"Connected Components in MapReduce and Beyond", SoCC 2014) with DataFrame
aggregates and joins.  Edges are kept oriented as (hi, lo) with hi > lo.

* Large-Star links every node to the smallest node of its neighbourhood,
  through each of its larger neighbours.
* Small-Star links each node and its smaller neighbours to the smallest of
  them.

Both steps are a `groupBy().min()` (partial aggregation, so a hub node does
not overload a task) and an equi-join.  The loop ends when the edges form
stars: every node has one edge, to a node that has none below it, which is then
the smallest id of its component.  Rounds are O(log^2 n); each round's edges are
checkpointed to the shared checkpoint folder so lineage stays short and a lost
executor only recomputes one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estate.session import ensure_checkpoint_dir


def _orient(edges: DataFrame, src: str, dst: str) -> DataFrame:
    return (edges.select(F.greatest(src, dst).alias("hi"), F.least(src, dst).alias("lo"))
            .filter(F.col("hi") != F.col("lo")).distinct())


def _large_star(e: DataFrame) -> DataFrame:
    # neighbourhood minimum of each node that has smaller neighbours
    m = e.groupBy("hi").agg(F.min("lo").alias("m")).withColumnRenamed("hi", "node")
    out = e.join(m, e["lo"] == m["node"], "left").select(e["hi"], F.coalesce(m["m"], e["lo"]).alias("lo"))
    return out.distinct()


def _small_star(e: DataFrame) -> DataFrame:
    m = e.groupBy("hi").agg(F.min("lo").alias("m"))
    moved = e.join(m, "hi").select(F.col("lo").alias("hi"), F.col("m").alias("lo")).filter(F.col("hi") != F.col("lo"))
    own = m.select("hi", F.col("m").alias("lo"))
    return moved.unionByName(own).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    multi = e.groupBy("hi").count().filter(F.col("count") > 1).limit(1).count()
    if multi:
        return False
    centers = e.select(F.col("lo").alias("node")).distinct()
    chained = centers.join(e.select(F.col("hi").alias("node")), "node", "left_semi").limit(1).count()
    return chained == 0


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst", max_rounds: int = 200) -> DataFrame:
    """(node, component) for every node of a non-loop edge; component = smallest node id of its component."""
    ensure_checkpoint_dir(edges.sparkSession)
    e = _orient(edges, src, dst).checkpoint()
    for _ in range(max_rounds):
        e = _small_star(_large_star(e)).checkpoint()
        if _is_star_forest(e):
            break
    else:
        raise RuntimeError("connected components did not converge")
    leaves = e.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    roots = e.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return leaves.unionByName(roots)


def star_edges(df: DataFrame, member: str, group: str) -> DataFrame:
    """Edges linking every member of a group to the group's smallest member, never all pairs.

    Rows with a NULL group are ignored; groups with one member give no edge.
    """
    keyed = df.filter(F.col(group).isNotNull()).select(member, group).distinct()
    centers = keyed.groupBy(group).agg(F.min(member).alias("_center"))
    return (keyed.join(centers, group)
            .filter(F.col(member) != F.col("_center"))
            .select(F.col(member).alias("src"), F.col("_center").alias("dst")))
