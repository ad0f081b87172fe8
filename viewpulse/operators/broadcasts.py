"""Reports that follow a stream or a broadcaster through time.

Copies of a row never change them: rows of one stream at one crawl are first reduced to a single
observation, on the map side, so what windows and joins see is bounded by the crawls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.functions.columns import crawl_month, ratio
from viewpulse.functions.ranking import rank_rows


def broadcast_report(df: DataFrame) -> DataFrame:
    """One row per broadcast (stream and broadcaster): when it ran, its audience and its games.

    ``mean_view`` divides by all crawls that saw the broadcast, with or without viewers. ``games``
    are in the order of their first appearance, then by name.
    """
    broadcast = ["stream_id", "broadcaster_id"]
    seen = df.groupBy(*broadcast, "crawl_time").agg(
        F.max("current_view").alias("viewers"), F.min("stream_created_time").alias("started"))
    # The earliest of the crawls with most viewers has the greatest negated time.
    peak = F.max(F.when(F.col("viewers").isNotNull(), F.struct("viewers", (-F.unix_micros("crawl_time")).alias("before"))))
    lives = seen.groupBy(*broadcast).agg(
        F.min("started").alias("started"), F.min("crawl_time").alias("first_crawl"),
        F.max("crawl_time").alias("last_crawl"), F.count("crawl_time").alias("n_crawls"),
        peak.alias("peak"), F.sum("viewers").alias("total"))
    games = (df.where(F.col("game_name").isNotNull())
             .groupBy(*broadcast, "game_name").agg(F.min("crawl_time").alias("since"))
             .groupBy(*broadcast).agg(F.sort_array(F.collect_list(F.struct("since", "game_name"))).alias("played")))
    return lives.join(games, broadcast, "left").select(
        *broadcast, "started", "first_crawl", "last_crawl", "n_crawls",
        F.col("peak.viewers").alias("peak_view"), F.timestamp_micros(-F.col("peak.before")).alias("peak_time"),
        ratio("total", "n_crawls").alias("mean_view"),
        F.coalesce(F.col("played.game_name"), F.array().cast("array<string>")).alias("games"))


def game_switches(df: DataFrame) -> DataFrame:
    """How often streams switch from one game to another, and their viewers before and after.

    Crawls without a game are passed over. Viewers are summed over the switches that have them on
    both sides.
    """
    seen = (df.groupBy("stream_id", "crawl_time")
            .agg(F.min("game_name").alias("to_game"), F.max("current_view").alias("after"))
            .where(F.col("to_game").isNotNull()))
    in_time = Window.partitionBy("stream_id").orderBy("crawl_time")
    steps = seen.select(F.lag("to_game").over(in_time).alias("from_game"), "to_game",
                        F.lag("after").over(in_time).alias("before"), "after")
    both = F.col("before").isNotNull() & F.col("after").isNotNull()
    return (steps.where(F.col("from_game") != F.col("to_game"))
            .groupBy("from_game", "to_game")
            .agg(F.count(F.lit(1)).alias("n_switches"),
                 F.sum(F.when(both, F.col("before"))).alias("view_before"),
                 F.sum(F.when(both, F.col("after"))).alias("view_after")))


def follower_growth(df: DataFrame) -> DataFrame:
    """Broadcasters of each month by the followers they gained since their last count before it.

    In a broadcaster's first month, growth counts from the first reading. Where one crawl gives
    several counts, the greatest holds.
    """
    counted = df.where(F.col("follower_number").isNotNull())
    months = counted.groupBy(crawl_month("crawl_time").alias("crawl_month"), "broadcaster_id").agg(
        F.min(F.struct("crawl_time", (-F.col("follower_number")).alias("negated"))).alias("first"),
        F.max(F.struct("crawl_time", "follower_number")).alias("last"))
    ends = F.col("last.follower_number")
    before = F.lag(ends).over(Window.partitionBy("broadcaster_id").orderBy("crawl_month"))
    growth = months.select("crawl_month", "broadcaster_id",
                           F.coalesce(before, -F.col("first.negated")).alias("followers_start"),
                           ends.alias("followers_end"))
    growth = growth.withColumn("gained", F.col("followers_end") - F.col("followers_start"))
    return rank_rows(growth, [F.col("gained").desc(), F.col("broadcaster_id").asc()], by=["crawl_month"]).select(
        "crawl_month", "broadcaster_id", "followers_start", "followers_end", "gained", "rank")
