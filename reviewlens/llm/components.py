"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.common import stored


def components(edges: DataFrame) -> DataFrame:
    """For every node of ``edges`` (a, b: longs) but the smallest of its component: node, root (that smallest one).

    Each round hangs a node's larger neighbours on its smallest one, then its smaller ones; the
    edges that are left when nothing changes are stars.  Rounds grow with the logarithm of the
    component size.  Neighbours are never gathered: a minimum is joined back to the edges.  The minima are
    stored first: both sides of a join are then plain shuffles, and Spark can split a node with many neighbours.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "edges")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("root")), "least-neighbours")
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        # Every node now points at smaller ones only; its neighbours there move to the smallest.
        large = stored(large, "larger-neighbours")
        least = stored(large.groupBy("a").agg(F.min("b").alias("root")), "least-neighbours")
        moved = large.join(least, "a").where("b != root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        edges = stored(moved.unionByName(least.select("a", F.col("root").alias("b"))).distinct(), "edges")
        found = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = found
