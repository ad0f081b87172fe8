"""Channels through time: the names they held, and the games that share them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.session import shared_dir


def join_runs(df: DataFrame, *group: str) -> DataFrame:
    """Rows of ``group`` that follow each other under one name made one row, from the first of their times and with
    all their viewers. A row without a name keeps the one before."""
    in_time = Window.partitionBy(*group).orderBy("held_from")
    named = df.withColumn("name", F.last("name", ignorenulls=True).over(in_time))
    # The first row has none before it, whatever its name.
    goes_on = F.lag(F.struct("name")).over(in_time).eqNullSafe(F.struct("name"))
    numbered = named.withColumn("starts", (~goes_on).cast("int")).withColumn("run", F.sum("starts").over(in_time))
    return numbered.groupBy(*group, "run", "name").agg(F.min("held_from").alias("held_from"), F.sum("viewers").alias("viewers"))


def name_runs(df: DataFrame) -> DataFrame:
    """Each channel's unbroken runs of crawls under one name, with the viewers of the run.

    Snapshots are dealt out once, by channel and day. Only the runs of each day are brought together by channel.
    """
    day = ["broadcaster_id", "day"]
    snapshots = df.withColumn("day", F.to_date("crawl_time")).repartition(*day)
    streams = snapshots.groupBy(*day, "crawl_time", "stream_id").agg(F.min("broadcaster_name").alias("name"), F.max("current_view").alias("viewers"))
    crawls = streams.groupBy(*day, F.col("crawl_time").alias("held_from")).agg(F.min("name").alias("name"), F.sum("viewers").alias("viewers"))
    runs = join_runs(join_runs(crawls, *day).drop("run"), "broadcaster_id")
    channel = Window.partitionBy("broadcaster_id")
    return runs.select("broadcaster_id", F.col("name").alias("broadcaster_name"), "held_from", F.lead("held_from").over(channel.orderBy("run")).alias("held_to"),
                       F.col("viewers").alias("sum_view"), F.sum("viewers").over(channel).alias("channel_view"))


def channel_names(df: DataFrame) -> DataFrame:
    """The names of each channel, when it held them, and how many others held them meanwhile.

    A crawl without a name keeps the one before. Runs of one name that overlap are counted, not paired:
    those that began before a run ended, less those that had ended when it began. A channel that took
    a name up again within that time is counted once.
    """
    shared_dir(df.sparkSession)
    # Read three times below. They are few beside the snapshots that they are made from, so they are stored.
    runs = name_runs(df).checkpoint()
    turn = lambda at, begins: F.struct(F.unix_micros(at).alias("at"), F.lit(begins).alias("begins"), F.lit(1 - begins).alias("ends"))
    turns = runs.select("*", F.explode(F.array(turn("held_from", 1), turn("held_to", 0))).alias("turn")).select("*", "turn.*").drop("turn")
    # Channels without a name have none in common.
    name = Window.partitionBy("broadcaster_name", F.when(F.col("broadcaster_name").isNull(), F.col("broadcaster_id")))
    in_time = name.orderBy("at")
    counted = turns.select("*", F.sum("begins").over(in_time.rangeBetween(Window.unboundedPreceding, -1)).alias("begun_before"),
                           F.sum(F.when(F.col("at").isNotNull(), F.col("ends"))).over(in_time.rangeBetween(Window.unboundedPreceding, 0)).alias("ended"),
                           F.sum("begins").over(name).alias("begun"))
    together = counted.groupBy(*runs.columns).agg(
        (F.coalesce(F.max(F.when((F.col("ends") == 1) & F.col("at").isNotNull(), F.col("begun_before"))), F.max("begun"))
         - F.coalesce(F.max(F.when(F.col("begins") == 1, F.col("ended"))), F.lit(0))).alias("n_runs"))
    again = Window.partitionBy("broadcaster_id", "broadcaster_name").orderBy("held_from")
    pauses = (runs.select("broadcaster_name", F.lag("held_to").over(again).alias("paused"), F.col("held_from").alias("resumed"))
              .where("paused IS NOT NULL AND broadcaster_name IS NOT NULL"))
    within = (runs.join(pauses, "broadcaster_name").where("held_from < paused AND (held_to IS NULL OR resumed < held_to)")
              .groupBy("broadcaster_id", "held_from").agg(F.count(F.lit(1)).alias("n_pauses")))
    others = F.when(F.col("broadcaster_name").isNull(), F.lit(0)).otherwise(F.col("n_runs") - 1 - F.coalesce("n_pauses", F.lit(0)))
    return together.join(within, ["broadcaster_id", "held_from"], "left").select(*runs.columns, others.cast("bigint").alias("n_others"))


def shared_broadcasters(df: DataFrame) -> DataFrame:
    """Pairs of games that a broadcaster plays both of: how many do, also as a share of all who play either.

    A broadcaster's games form pairs among themselves only, and there are never more of them than games.
    """
    plays = df.where("game_name IS NOT NULL").select("broadcaster_id", "game_name").distinct()
    games = plays.groupBy("broadcaster_id").agg(F.sort_array(F.collect_list("game_name")).alias("games"))
    rest = F.transform("games", lambda game, i: F.struct(game.alias("game_a"), F.slice("games", i + 2, F.size("games")).alias("later")))
    pairs = games.select(F.inline(rest)).select("game_a", F.explode("later").alias("game_b"))
    shared = pairs.groupBy("game_a", "game_b").agg(F.count(F.lit(1)).alias("n_shared"))
    players = plays.groupBy("game_name").agg(F.count(F.lit(1)).alias("n"))
    both = (shared.join(players.select(F.col("game_name").alias("game_a"), F.col("n").alias("n_a")), "game_a")
            .join(players.select(F.col("game_name").alias("game_b"), F.col("n").alias("n_b")), "game_b"))
    either = F.col("n_a") + F.col("n_b") - F.col("n_shared")
    return both.select("game_a", "game_b", "n_shared", either.alias("n_either"), (F.col("n_shared") / either).alias("share"))
