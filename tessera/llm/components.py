"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.frames import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``root`` (the smallest id of its component) for every id in ``edges`` (``a, b``).

    Alternates two steps until nothing changes: each node links its larger
    neighbours to its smallest one, then its smaller ones.  Paths at least
    halve each time, so a chain of n nodes takes about log n rounds.  Each
    round is written to shared storage; only a row count and a checksum reach
    the driver.
    """
    def both(e: DataFrame) -> DataFrame:
        return e.select("a", "b").union(e.select(F.col("b").alias("a"), F.col("a").alias("b")))

    def link(e: DataFrame, larger: bool) -> DataFrame:
        # The smallest id around each node comes from an aggregate, so a hub's links are summed before they move.
        low = e.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        side = F.col("b") > F.col("a") if larger else F.col("b") <= F.col("a")
        moved = e.where(side).join(low, "a").select(F.col("b").alias("x"), F.col("low").alias("y"))
        if not larger:
            moved = moved.union(low.select(F.col("a").alias("x"), F.col("low").alias("y")))
        return moved.where("x <> y").select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct()

    now = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        sums = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if sums == before:
            break
        before = sums
        now = stored(link(link(both(now), True), False), "links")
    roots = now.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("root"))
    return roots.union(roots.select(F.col("root").alias("id"), "root")).distinct()
