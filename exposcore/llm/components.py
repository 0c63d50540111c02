"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposcore.sources.tables import materialize


def _star(links: DataFrame, large: bool) -> DataFrame:
    """One contraction: the neighbours of every node move to its smallest neighbour.

    The large star moves neighbours above the node, the small star those
    below and the node itself. Only minima are aggregated, so a node may have
    any number of neighbours."""
    both = links.union(links.select("b", "a")) if large else links
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    moved = both.join(least, "a").filter("b > a" if large else "b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    own = least.select("a", F.col("least").alias("b"))
    return (moved if large else moved.union(own)).filter("a != b").distinct()


def _settled(links: DataFrame) -> bool:
    """Whether every node has one smaller neighbour at most, and that one has none."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("below"), F.lit(0).alias("above")).union(links.select("b", F.lit(0), F.lit(1)))
    nodes = ends.groupBy("node").agg(F.sum("below").alias("below"), F.max("above").alias("above"))
    return nodes.filter("below > 1 or below = 1 and above = 1").count() == 0


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable from it, for every node with a link.

    ``links`` has columns ``a`` and ``b``; direction, repeats, loops and rows
    with a null do not matter. Alternates large and small stars until every
    node points at its component, which takes about log n steps; links that
    do so from the start take none."""
    now = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct())
    while not _settled(now):
        now = materialize(_star(_star(now, True), False))
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(now.select("b", "b").distinct())
