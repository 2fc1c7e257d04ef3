"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslake.session import ensure_checkpoint_dir


def _nearest(edges: DataFrame) -> DataFrame:
    """(a, least): the smallest neighbour of each node, or itself. Checkpointed, so
    that joins on a node with very many neighbours can be split at run time."""
    return edges.groupBy("a").agg(F.least("a", F.min("b")).alias("least")).checkpoint()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest one."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return both.join(_nearest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest one."""
    nearest = _nearest(edges)
    others = edges.join(nearest, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return others.union(nearest.select("a", F.col("least").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b) between different
    longs; a component is named by its smallest node.

    Alternates the two star steps until nothing changes, which takes about
    log(n) rounds even for long chains. Every round ends in a reliable checkpoint;
    only a count and a checksum reach the driver.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or now[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        before = now
        edges = _small_star(_large_star(edges).distinct()).distinct().checkpoint()
