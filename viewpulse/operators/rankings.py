"""The four live rankings at the newest crawl.

Each ranking orders by its measure (highest first, NULLs last) and then by the ranked item's
keys ascending, so ties resolve the same way on every run; ``rank`` is the 1-based position.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewpulse.functions.columns import ratio
from viewpulse.functions.ranking import rank_rows
from viewpulse.operators.snapshots import latest_snapshot, ratio_feed, trailing

# Sort keys of each ranking, shared by the newest-crawl rankings and their histories.
def current_view_order() -> list[Column]:
    return [F.col("current_view").desc_nulls_last(), F.col("stream_id").asc_nulls_last(),
            F.col("game_name").asc_nulls_last()]


def mean_view_order() -> list[Column]:
    return [F.col("average").desc_nulls_last(), F.col("stream_id").asc_nulls_last(),
            F.col("game_name").asc_nulls_last()]


def trending_order() -> list[Column]:
    return [F.col("n_streams").desc_nulls_last(), F.col("game_name").asc_nulls_last()]


def view_percentage_order() -> list[Column]:
    """Highest ratio first, then the remaining columns ascending in output order."""
    return [F.col("view_percentage").desc_nulls_last(), F.col("stream_id").asc_nulls_last(),
            F.col("game_name").asc_nulls_last(), F.col("current_view").asc_nulls_last(),
            F.col("broadcaster_id").asc_nulls_last(), F.col("broadcaster_name").asc_nulls_last(),
            F.col("follower_number").asc_nulls_last()]


def current_view_ranking(df: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Streams of the newest crawl, most concurrent viewers first."""
    rows = latest_snapshot(df, as_of).select("stream_id", "game_name", "current_view", "crawl_time")
    return rank_rows(rows, current_view_order()).select(
        "stream_id", "game_name", "current_view", "crawl_time", "rank")


def stream_game_means(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Viewer sum, snapshot count and mean per (stream, game) and any extra keys.

    The mean divides by the row count, so a snapshot with unknown viewers lowers it.
    """
    keys = keys or []
    return (df.groupBy(*keys, "stream_id", "game_name")
            .agg(F.sum("current_view").alias("sum_view"), F.count(F.lit(1)).alias("n_snapshots"))
            .withColumn("average", ratio("sum_view", "n_snapshots")))


def mean_view_ranking(df: DataFrame, hours: int = 24, as_of: datetime | None = None) -> DataFrame:
    """(stream, game) pairs by mean viewers over the trailing ``hours`` ending at the newest
    crawl; a stream that switched game has one row per game."""
    means = stream_game_means(trailing(df, hours, as_of))
    return rank_rows(means, mean_view_order()).select(
        "stream_id", "game_name", "sum_view", "n_snapshots", "average", "rank")


def trending_games(df: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Games by the number of live streams (rows) in the newest crawl; a null game is a group."""
    counts = latest_snapshot(df, as_of).groupBy("game_name").agg(F.count(F.lit(1)).alias("n_streams"))
    return rank_rows(counts, trending_order()).select("game_name", "n_streams", "rank")


def view_percentage_ranking(df: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Streams of the newest crawl by viewers per follower, highest first."""
    rows = ratio_feed(latest_snapshot(df, as_of))
    return rank_rows(rows, view_percentage_order()).select(
        "stream_id", "game_name", "current_view", "broadcaster_id", "broadcaster_name",
        "follower_number", "view_percentage", "crawl_time", "rank")
