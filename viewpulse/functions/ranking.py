"""Distributed 1-based row numbering, the ranking primitive of every leaderboard.

A plain ``row_number()`` window sends each group (or, without groups, the whole input) to one
task. A crawl, or a crawl delivered many times over, can be a large share of the data, so
rankings here are numbered the way ``zipWithIndex`` numbers an RDD:

1. range-partition the rows on (group keys, order keys) and
   sort each partition, so a large group is spread over several consecutive partitions;
2. number rows inside each partition (``monotonically_increasing_id`` is consecutive within a
   partition, in sorted order);
3. count rows per (partition, group), a table of at most groups + partitions rows, and turn the
   counts into the offset of each partition's slice within its group;
4. join the offsets back and add them.

No task ever holds more than one range partition, whatever the skew.

Spark seeds the sampling of range bounds with the RDD id, so two exchanges over the same rows
can draw different bounds. The numbered rows are therefore checkpointed right after the single
range shuffle, to the folder that all executors share, and both branches read those files. Lost
executors and dropped caches change nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.functions.broadcast import broadcast_if_small
from viewpulse.session import shared_dir


def rank_rows(df: DataFrame, order: Sequence[Column], by: Sequence[str] = (), name: str = "rank",
              partitions: int | None = None, cache_input: bool = False) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its ``by`` group in ``order``.

    ``order`` should be a total order on the output columns; rows that tie on every key get
    adjacent positions in either order. ``partitions`` fixes the number of range partitions
    (by default adaptive execution chooses it).

    Range partitioning reads its input twice, once to sample bounds and once to shuffle. When
    the input is expensive to recompute after its last shuffle (a window pipeline, say), pass
    ``cache_input=True``: the input is cached until the numbered rows are stored. A plain scan is cheaper to read twice than to cache.
    """
    by = list(by)
    shared_dir(df.sparkSession)
    if cache_input:
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
    keys = [F.col(c).asc_nulls_last() for c in by] + list(order)
    # Without an explicit count, adaptive execution sizes the range partitions to the data; the
    # partition ids are taken inside the stored plan, so both branches see the same ones.
    ranged = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    tagged = (ranged
              .sortWithinPartitions(*keys)
              .withColumn("_rk_part", F.spark_partition_id())
              .withColumn("_rk_pos", F.monotonically_increasing_id())
              .checkpoint())
    if cache_input:
        df.unpersist()

    slices = tagged.groupBy("_rk_part", *by).agg(
        F.count(F.lit(1)).alias("_rk_n"), F.min("_rk_pos").alias("_rk_first"))
    earlier = Window.partitionBy(*by).orderBy("_rk_part").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(
        F.col("_rk_part").alias("_rk_spart"),
        *[F.col(c).alias(f"_rk_k{i}") for i, c in enumerate(by)],
        "_rk_first",
        F.coalesce(F.sum("_rk_n").over(earlier), F.lit(0)).alias("_rk_before"))
    # One row per partition and group in it: broadcast where that is few, so that the ranked rows
    # are not shuffled again.
    slices = broadcast_if_small(slices)

    cond = reduce(lambda a, b: a & b,
                  [F.col("_rk_part") == F.col("_rk_spart")]
                  + [F.col(c).eqNullSafe(F.col(f"_rk_k{i}")) for i, c in enumerate(by)])
    out = tagged.join(slices, cond, "inner")
    out = out.withColumn(name, F.col("_rk_pos") - F.col("_rk_first") + F.col("_rk_before") + F.lit(1))
    return out.drop("_rk_part", "_rk_pos", "_rk_spart", "_rk_first", "_rk_before",
                    *[f"_rk_k{i}" for i in range(len(by))])
