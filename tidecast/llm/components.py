"""Connected components of a graph given as links between numbered nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Give each linked node the smallest node that it can reach.

    ``links`` has long columns ``a`` and ``b`` in any order, repeats allowed; rows with a null or with
    equal ends are ignored. Returns one row per linked node: ``node``, ``component``. An empty table
    gives an empty one.

    Alternates two star steps until nothing changes: every node first hangs its larger neighbours on
    its smallest neighbour, then hangs all its smaller neighbours on the smallest of them. The number
    of steps grows with the logarithm of the component size. Each step is written to the checkpoint
    folder, so a lost executor costs no more than the running step.
    """
    edges = cut_lineage(
        links.filter("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct()
    )
    seen = None
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.hash("node", "to").cast("long"))).head()
        if mark == seen:
            return edges.select("node", F.col("to").alias("component")).union(edges.select("to", "to")).distinct()
        seen = mark
        edges = cut_lineage(_small_star(_large_star(edges)))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("to", "node"))
    least = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("least"))
    return both.filter("to > node").join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("node").agg(F.min("to").alias("least"))
    moved = edges.join(least, "node").filter("to != least").select(F.col("to").alias("node"), F.col("least").alias("to"))
    return least.withColumnRenamed("least", "to").union(moved).distinct()
