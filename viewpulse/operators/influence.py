"""Which games broadcasts end up at when they switch games again and again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.functions.ranking import rank_rows
from viewpulse.session import work_dir

STEPS = 10  # taken between two stored rounds


def one_step(games: DataFrame, damping: float) -> DataFrame:
    """Every game sends on what arrived at it last, and adds up what has ever arrived."""
    none = F.lit(None).cast(games.schema["links"].dataType)
    kept = F.struct("game_name", F.lit(0.0).alias("arrived"), "total", "links")
    sent = F.transform("links", lambda to: F.struct(to.game.alias("game_name"), (damping * to.share * F.col("arrived")).alias("arrived"), F.lit(0.0).alias("total"), none.alias("links")))
    moved = games.select(F.inline(F.concat(F.array(kept), sent)))
    return moved.groupBy("game_name").agg(F.sum("arrived").alias("arrived"), F.sum(F.col("total") + F.col("arrived")).alias("total"), F.first("links", ignorenulls=True).alias("links"))


def game_influence(switches: DataFrame, damping: float = 0.85, tolerance: float = 1e-5) -> DataFrame:
    """Games by their share of broadcasts in the long run, as far as switches go on as they did.

    In each step a game passes ``damping`` of its influence on along its switches, in proportion to their
    number, and the rest to all games alike; a game without switches to others passes all of it to all
    alike. What goes to all is the same for every game, so each starts with 1, only the switches are
    followed, and the totals are scaled to add up to 1. Rounds are stored, and end when all that can still
    arrive is below ``tolerance`` of the least total. A game's links are at most as many as there are games.
    """
    out = F.sum("n_switches")
    senders = switches.groupBy(F.col("from_game").alias("game_name")).agg(out.alias("n"), F.collect_list(F.struct(F.col("to_game").alias("game"), "n_switches")).alias("to"))
    links = senders.select("game_name", F.transform("to", lambda t: F.struct(t.game.alias("game"), (t.n_switches / F.col("n")).alias("share"))).alias("links"))
    names = switches.select(F.explode(F.array("from_game", "to_game")).alias("game_name")).distinct()
    games = names.join(links, "game_name", "left").select("game_name", F.lit(1.0).alias("arrived"), F.lit(1.0).alias("total"), F.coalesce("links", F.array().cast(links.schema["links"].dataType)).alias("links"))
    spark, root, number = switches.sparkSession, work_dir(switches.sparkSession, "game_influence"), 0
    while True:
        path = f"{root}/round={number}"
        games.write.parquet(path)
        games = spark.read.schema(games.schema).parquet(path)
        left = games.agg(F.sum("arrived") * damping / (1 - damping), F.min("total"), F.sum("total")).first()
        if left[0] is None or left[0] <= tolerance * left[1]:
            break
        number += 1
        for _ in range(STEPS):
            games = one_step(games, damping)
    shares = games.select("game_name", (F.col("total") / F.lit(left[2])).alias("influence"))
    return rank_rows(shares, [F.desc("influence"), F.asc("game_name")]).select("game_name", "influence", "rank")
