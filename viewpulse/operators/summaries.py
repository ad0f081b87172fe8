"""Stored summaries of each day and game, from which longer periods are answered without the archive.

A day is summed up once, when it is complete; its distinct counts and viewer distribution are kept as
sketches, which can be merged over any set of days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.functions.columns import crawl_month

DISTINCT_PRECISION = 14  # log2 of a sketch's buckets: a relative standard error below 1%
QUANTILE_SIZE = 2000  # values kept on each level of a sketch: a rank error below 0.2%


def day_summaries(df: DataFrame) -> DataFrame:
    """One row per UTC day and game: sketches of its streams, broadcasters and viewer numbers."""
    return df.groupBy(F.to_date("crawl_time").alias("day"), "game_name").agg(
        F.hll_sketch_agg("stream_id", DISTINCT_PRECISION).alias("streams"), F.hll_sketch_agg("broadcaster_id", DISTINCT_PRECISION).alias("broadcasters"),
        F.count("current_view").alias("n_values"), F.kll_sketch_agg_bigint("current_view", F.lit(QUANTILE_SIZE)).alias("viewers"))


def distinct_by_period(summaries: DataFrame, periods: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Estimated distinct streams and broadcasters of each game in the days up to and with each day."""
    daily = summaries.select("day", "game_name", "streams", "broadcasters")
    # A game also has a row on days without it, as long as a period reaches back to one with it.
    reached = F.explode(F.sequence("day", F.date_add("day", max(periods) - 1)))
    grid = daily.select("game_name", reached.alias("day")).distinct().join(daily.select("day").distinct(), "day", "left_semi")
    same = (F.col("g.day") == F.col("d.day")) & F.col("g.game_name").eqNullSafe(F.col("d.game_name"))
    filled = grid.alias("g").join(daily.alias("d"), same, "left").select("g.day", "g.game_name", "streams", "broadcasters")
    in_time = Window.partitionBy("game_name").orderBy(F.unix_date("day"))
    merged = {f"{c}_{n}": F.hll_union_agg(c).over(in_time.rangeBetween(1 - n, 0)) for n in periods for c in ("streams", "broadcasters")}
    played = {f"played_{n}": F.count("streams").over(in_time.rangeBetween(1 - n, 0)) for n in periods}
    each = [F.struct(F.lit(n).alias("days"), *[F.col(f"{c}_{n}").alias(c) for c in ("streams", "broadcasters", "played")]) for n in periods]
    rows = filled.select("*", *[c.alias(name) for name, c in (merged | played).items()]).select("day", "game_name", F.explode(F.array(*each)).alias("p")).where("p.played > 0")
    estimate = lambda c: F.hll_sketch_estimate(f"p.{c}").cast("double").alias(f"n_{c}")
    return rows.select("day", "p.days", "game_name", estimate("streams"), estimate("broadcasters"))


def quantiles_by_month(summaries: DataFrame) -> DataFrame:
    """Estimated median and 99th percentile of each game's viewers in each month."""
    months = summaries.groupBy(crawl_month("day").alias("crawl_month"), "game_name").agg(
        F.sum("n_values").alias("n_values"), F.kll_merge_agg_bigint(F.when(F.col("n_values") > 0, F.col("viewers"))).alias("viewers"))
    quantile = lambda q: F.when(F.col("n_values") > 0, F.kll_sketch_get_quantile_bigint("viewers", F.lit(q)))
    return months.select("crawl_month", "game_name", "n_values", quantile(0.5).alias("p50"), quantile(0.99).alias("p99"))
