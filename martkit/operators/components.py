"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.sources.storage import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """``node long, component long`` for each node of ``edges`` (``a long, b long``).

    The component is the smallest node that can be reached.  Each round links the
    larger neighbours of every node to its smallest neighbour, then the smaller
    ones, until every node hangs directly on its component; the number of rounds
    grows with the logarithm of the longest chain.  Rounds are saved, and only
    counts reach the driver.
    """
    links = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                               F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        before = state
        both = links.union(links.select("b", "a"))
        larger = _hang_on_smallest(both).where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
        smaller = _hang_on_smallest(larger.distinct())
        links = saved(smaller.select(F.col("v").alias("a"), F.col("m").alias("b"))
                      .union(smaller.select("u", "m")).where("a <> b").distinct(), "links")


def _hang_on_smallest(links: DataFrame) -> DataFrame:
    """Each link (u, v) with m, the smallest of u and all its neighbours."""
    links = links.toDF("u", "v")
    smallest = links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return links.join(smallest, "u")
