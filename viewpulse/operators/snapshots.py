"""Filters and projections of snapshot rows: the newest crawl, the trailing day, a replay
sample, and the three narrow feeds the live rankings read.

The newest crawl is found with an uncorrelated scalar subquery, so Spark evaluates it once and
pushes ``crawl_time = <newest>`` into the Parquet scan (row groups of other crawls are skipped).
On an archive partitioned by ``crawl_date`` (the UTC day of crawl_time, as the archive stream
writes it), the newest day is taken from the partition column first and only that day is read
to find the newest crawl; the filters then also name ``crawl_date``, so other days' folders are
pruned.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewpulse.functions.columns import ratio
from viewpulse.schemas import GAME_FEED_COLUMNS, RATIO_FEED_COLUMNS, VIEW_FEED_COLUMNS


def _up_to(df: DataFrame, as_of: datetime | None) -> DataFrame:
    return df if as_of is None else df.where(F.col("crawl_time") <= F.lit(as_of))


def _by_day(df: DataFrame) -> bool:
    return "crawl_date" in df.columns


def latest_crawl(df: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """One row: the greatest crawl_time (null for empty input). ``as_of`` ignores later crawls."""
    src = _up_to(df, as_of)
    if _by_day(src):
        src = src.where(F.col("crawl_date") == src.agg(F.max("crawl_date")).scalar())
    return src.agg(F.max("crawl_time").alias("crawl_time"))


def newest_crawl_time(df: DataFrame, as_of: datetime | None = None) -> Column:
    """The newest crawl time as a scalar-subquery column, evaluated once per query."""
    return latest_crawl(df, as_of).scalar()


def latest_snapshot(df: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Rows of the newest crawl overall. Streams missing from that crawl have no row: this is
    the newest crawl, not the newest row per stream."""
    src = _up_to(df, as_of)
    newest = newest_crawl_time(src)
    if _by_day(src):
        src = src.where(F.col("crawl_date") == F.to_date(newest))
    return src.where(F.col("crawl_time") == newest)


def trailing(df: DataFrame, hours: int = 24, as_of: datetime | None = None) -> DataFrame:
    """Rows with crawl_time in [newest - hours, newest], both ends included, anchored on the
    newest crawl in the data rather than the wall clock."""
    src = _up_to(df, as_of)
    newest = newest_crawl_time(src)
    start = newest - F.expr(f"INTERVAL {int(hours)} HOURS")
    if _by_day(src):
        src = src.where(F.col("crawl_date").between(F.to_date(start), F.to_date(newest)))
    return src.where(F.col("crawl_time").between(start, newest))


def first_crawls(df: DataFrame, n: int | None = 7) -> DataFrame:
    """Rows of the n earliest distinct crawls (all crawls when n is None), copies included.

    The kept crawl times are at most n rows, so they are broadcast to a semi join.
    """
    if n is None:
        return df
    kept = (df.select("crawl_time").where(F.col("crawl_time").isNotNull()).distinct()
            .orderBy("crawl_time").limit(int(n)))
    return df.join(F.broadcast(kept), "crawl_time", "left_semi").select(*df.columns)


def view_feed(df: DataFrame) -> DataFrame:
    """Stream, game, viewers, start time and crawl time of every snapshot row."""
    return df.select(*VIEW_FEED_COLUMNS, "crawl_time")


def game_feed(df: DataFrame) -> DataFrame:
    """The game of every live stream with its crawl time (games repeat, nulls kept)."""
    return df.select(*GAME_FEED_COLUMNS, "crawl_time")


def with_view_percentage(df: DataFrame) -> DataFrame:
    """Adds viewers per follower as a plain ratio (may exceed 1; null for zero followers)."""
    return df.withColumn("view_percentage", ratio("current_view", "follower_number"))


def ratio_feed(df: DataFrame) -> DataFrame:
    """Stream, game, viewers and channel columns with viewers per follower, per snapshot row."""
    cols = [c for c in RATIO_FEED_COLUMNS if c != "view_percentage"]
    return with_view_percentage(df.select(*cols, "crawl_time")).select(*RATIO_FEED_COLUMNS, "crawl_time")
