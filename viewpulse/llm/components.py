"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """The smallest node reachable from each node of ``edges`` (columns a, b), as (node, component).

    Alternates two steps until nothing changes: every node links its larger neighbours to its
    smallest neighbour, then its smaller neighbours to the smallest of them. Components shrink to
    stars in a number of rounds that grows with the logarithm of their size. Only minima of groups
    are formed, which combine before the shuffle; each round is checkpointed, so that a lost
    executor repeats one round at most. Null nodes are ignored.
    """
    stars = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    for _ in range(max_rounds):
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a")
        stars = (smaller.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .unionByName(least.select("a", F.col("least").alias("b"))).distinct().checkpoint())
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(stars.select("b", "b").distinct().toDF("node", "component"))
        before = state
    raise RuntimeError(f"no fixed point after {max_rounds} rounds")
