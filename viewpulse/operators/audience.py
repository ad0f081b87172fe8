"""How audiences change: games against their usual level, broadcasters against the day before, sums
with all subtotals, and how complete the crawls behind them are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.functions.broadcast import broadcast_if_small
from viewpulse.functions.columns import crawl_month

HOUR = 3_600_000_000  # microseconds
WEEK = 168 * HOUR


def median(values: Column) -> Column:
    """Median of an array without nulls; of an even number the mean of the middle two."""
    ordered, n = F.sort_array(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def rising_games(df: DataFrame) -> DataFrame:
    """Games of each hour by how far their audience exceeds what is usual at that hour of the week.

    A game's audience in an hour is its greatest in any crawl of the hour, 0 when it was not played.
    ``usual`` is the median over the same hour of all earlier weeks with a crawl, and ``spread`` the
    median distance from it, so that neither a single event nor a steadily large game ranks high.
    Hours without such a week are left out.
    """
    streams = df.groupBy("stream_id", "crawl_time", "game_name").agg(F.coalesce(F.max("current_view"), F.lit(0)).alias("viewers"))
    crawls = streams.groupBy("game_name", "crawl_time").agg(F.sum("viewers").alias("viewers"))
    hourly = crawls.groupBy("game_name", F.date_trunc("hour", "crawl_time").alias("hour")).agg(F.max("viewers").alias("audience"))
    slot = F.pmod(F.unix_micros("hour"), F.lit(WEEK))
    # One row per hour that any crawl saw, with the number of such hours whole weeks before it.
    hours = df.select(F.date_trunc("hour", "crawl_time").alias("hour")).distinct()
    hours = hours.select("hour", (F.row_number().over(Window.partitionBy(slot).orderBy("hour")) - 1).alias("n_past"))
    before = Window.partitionBy("game_name", slot).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    played = hourly.withColumn("played", F.collect_list("audience").over(before))
    past = played.join(broadcast_if_small(hours), "hour").where("n_past > 0")
    past = past.withColumn("past", F.concat("played", F.array_repeat(F.lit(0).cast("bigint"), F.col("n_past") - F.size("played"))))
    level = past.withColumn("usual", median(F.col("past")))
    level = level.withColumn("spread", median(F.transform("past", lambda a: F.abs(a - F.col("usual")))))
    rise = level.withColumn("rise", (F.col("audience") - F.col("usual")) / (F.col("usual") + F.col("spread") + 1))
    # An hour has one row for each game.
    rank = F.row_number().over(Window.partitionBy("hour").orderBy(F.desc("rise"), F.asc_nulls_last("game_name")))
    return rise.select("hour", "game_name", "audience", "usual", "spread", "rise", rank.cast("bigint").alias("rank"))


def audience_day_before(df: DataFrame, hours: int = 24, tolerance: int = 2) -> DataFrame:
    """Each broadcaster's viewers at every crawl, and at their crawl nearest to ``hours`` earlier.

    That crawl is at most ``tolerance`` hours away from the instant; of two equally near it is the
    earlier. Both are looked up among the broadcaster's own crawls in order of time, so each row meets
    only the few crawls of that span.
    """
    readings = df.groupBy("broadcaster_id", "crawl_time").agg(F.max("current_view").alias("viewers")).where("viewers IS NOT NULL")
    in_time = Window.partitionBy("broadcaster_id").orderBy("at")
    reading, past = F.struct("at", "crawl_time", "viewers"), hours * HOUR
    near = readings.withColumn("at", F.unix_micros("crawl_time")).select(
        "*", F.last(reading).over(in_time.rangeBetween(-past - tolerance * HOUR, -past)).alias("earlier"),
        F.first(reading).over(in_time.rangeBetween(-past + 1, -past + tolerance * HOUR)).alias("later"))
    instant = F.col("at") - past
    take_earlier = F.col("later").isNull() | (instant - F.col("earlier.at") <= F.col("later.at") - instant)
    found = F.when(F.col("earlier").isNotNull() & take_earlier, F.col("earlier")).otherwise(F.col("later"))
    return near.withColumn("before", found).select("broadcaster_id", "crawl_time", "viewers", F.col("before.crawl_time").alias("time_before"), F.col("before.viewers").alias("viewers_before"))


def audience_cube(df: DataFrame) -> DataFrame:
    """Snapshots and viewers by month, game, language and partner status, with all subtotals.

    ``level`` names the columns that a row is split by, so a missing value is told from a total. Rows are
    added up once at the finest level, and all others are made from those sums.
    """
    split = ["crawl_month", "game_name", "language", "partner_status"]
    finest = df.groupBy(crawl_month("crawl_time").alias("crawl_month"), *split[1:]).agg(F.count(F.lit(1)).alias("n"), F.sum("current_view").alias("viewers"))
    sums = finest.cube(*split).agg(F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in split]).alias("level"), F.sum("n").alias("n_snapshots"), F.sum("viewers").alias("sum_view"))
    # An empty table still has its grand total in a cube, but no level of this report.
    return sums.where("n_snapshots > 0").select("level", *split, "n_snapshots", "sum_view")


def crawl_completeness(df: DataFrame) -> DataFrame:
    """For each crawl the streams it saw, and those it missed: live before and after, but not in it.

    Streams on air are counted by running totals of first and last crawls, so no stream meets every
    crawl of its life.
    """
    lives = df.groupBy("stream_id").agg(F.min("crawl_time").alias("first"), F.max("crawl_time").alias("last"))
    turns = lives.select(F.inline(F.array(F.struct(F.col("first").alias("crawl_time"), F.lit(1).alias("begun"), F.lit(0).alias("over")),
                                          F.struct(F.col("last").alias("crawl_time"), F.lit(0).alias("begun"), F.lit(1).alias("over")))))
    turns = turns.groupBy("crawl_time").agg(F.sum("begun").alias("begun"), F.sum("over").alias("over"))
    seen = df.groupBy("crawl_time").agg(F.count_distinct("stream_id").alias("n_seen"))
    # One row per crawl from here on.
    so_far = Window.orderBy("crawl_time")
    begun = F.sum(F.coalesce("begun", F.lit(0))).over(so_far)
    over = F.coalesce(F.sum(F.coalesce("over", F.lit(0))).over(so_far.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counted = seen.join(turns, "crawl_time", "left").select("crawl_time", "n_seen", (begun - over - F.col("n_seen")).alias("n_missed"))
    return counted.withColumn("completeness", F.col("n_seen") / (F.col("n_seen") + F.col("n_missed")))
