"""Connected components of an edge table, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.store import stored


def _point_to_smallest(edges: DataFrame, nearest: DataFrame) -> DataFrame:
    """Replace each (node, other) by (other, smallest neighbour of node)."""
    return edges.join(nearest, "node").select(
        F.greatest("other", "least").alias("node"), F.least("other", "least").alias("other")
    )


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node points to one other, which points nowhere itself."""
    ends = edges.select(F.col("node").alias("id"), F.lit(1).alias("out"), F.lit(0).alias("reached")).unionByName(
        edges.select(F.col("other").alias("id"), F.lit(0).alias("out"), F.lit(1).alias("reached"))
    )
    uses = ends.groupBy("id").agg((F.sum("out") + F.max("reached")).alias("uses"))
    return uses.where("uses > 1").count() == 0


def connected_components(edges: DataFrame, max_rounds: int = 50) -> DataFrame:
    """(node, component) for every node of ``edges`` (node, other), NULLs left out.

    ``component`` is the smallest node reachable.  Each round links the larger
    neighbours of every node, then the smaller ones, to its smallest neighbour;
    the graph becomes a set of stars after a number of rounds that grows with
    the logarithm of its longest path.  Smallest neighbours are aggregates with
    map-side combining, and both sides of each join are stored tables, so a
    node with very many neighbours is split over tasks.  An edge between a
    node and itself gives that node a component of its own.
    """
    edges = edges.toDF("node", "other").where("node IS NOT NULL AND other IS NOT NULL")
    nodes = edges.where("node = other").select("node")
    current = stored(
        edges.where("node <> other")
        .select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
        .distinct(),
        "components",
    )
    rounds = 0
    while not _are_stars(current):
        if rounds == max_rounds:
            raise RuntimeError(f"components did not settle in {max_rounds} rounds")
        rounds += 1
        both = current.unionByName(current.select(F.col("other").alias("node"), F.col("node").alias("other")))
        nearest = stored(both.groupBy("node").agg(F.least("node", F.min("other")).alias("least")), "components")
        larger = stored(_point_to_smallest(both.where("other > node"), nearest).distinct(), "components")
        nearest = stored(larger.groupBy("node").agg(F.min("other").alias("least")), "components")
        current = stored(
            _point_to_smallest(larger, nearest)
            .where("node <> other")
            .unionByName(nearest.select("node", F.col("least").alias("other")))
            .distinct(),
            "components",
        )
    linked = current.select("node", F.col("other").alias("component"))
    roots = current.select(F.col("other").alias("node"), F.col("other").alias("component"))
    alone = nodes.select("node", F.col("node").alias("component"))
    return linked.unionByName(roots).unionByName(alone).groupBy("node").agg(F.min("component").alias("component"))
