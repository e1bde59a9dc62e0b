"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import written


def _attach_to_smallest(edges: DataFrame, keep_own: bool) -> DataFrame:
    """Replace each edge (node, other) by one from ``other`` to the smallest neighbour of ``node``."""
    smallest = edges.groupBy("node").agg(F.min("other").alias("smallest")).withColumn(
        "smallest", F.least("node", "smallest"))
    if keep_own:
        moved = (edges.join(smallest, "node").select(F.col("other").alias("node"), F.col("smallest").alias("other"))
                 .union(smallest.select("node", F.col("smallest").alias("other"))))
    else:
        moved = (edges.filter("other > node").join(smallest, "node")
                 .select(F.col("other").alias("node"), F.col("smallest").alias("other")))
    return moved.filter("node != other")


def _step(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    large = _attach_to_smallest(both, keep_own=False)
    return written(_attach_to_smallest(large, keep_own=True).distinct(), "edges")


def _edges(links: DataFrame) -> DataFrame:
    a, b = links.columns
    return written(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
                   .filter("node != other").distinct(), "edges")


def _unsettled(edges: DataFrame) -> int:
    """How many nodes have two smaller neighbours, or both a smaller and a larger one."""
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("node").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")),
        F.struct(F.col("other").alias("id"), F.lit(0).alias("up"), F.lit(1).alias("down")))).alias("end")).select("end.*")
    return (ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
            .filter("up > 1 or (up = 1 and down = 1)").count())


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component``: the smallest node that each linked node reaches.

    ``links`` has two columns of node numbers, in any direction and with repeats.
    Alternating large-star and small-star steps halve long chains, so the number of
    steps grows with the logarithm of a component's size. Each step is a join and an
    aggregation, written to the shared folder; no component is gathered in one place.
    The steps end when every component is a star around its smallest node.
    """
    edges = _edges(links)
    while _unsettled(edges):
        edges = _step(edges)
    return edges.select("node", F.col("other").alias("component"))
