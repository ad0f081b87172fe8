"""Channels with a similar mix of games.

A channel's mix is how many crawls saw it in each game; two mixes are as similar as the cosine of the
angle between them. Channels with equal proportions are compared as one. Each mix first gets a lower bound
for its tenth-best similarity from a few likely neighbours. Blocks of mixes are then compared with each
other: a short outline of two mixes shows how similar they can be at most, and only pairs that may reach
the bound are compared game by game.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.functions.broadcast import broadcast_if_small
from viewpulse.session import work_dir

SPLIT = 30_000  # mixes that one task compares with as many others
OUTLINE = 64  # numbers in the outline of a mix
AT_ONCE = 256  # mixes whose outlines are compared with a block in one step
ENTRIES = 2_000_000  # games of mixes that are compared in one step
ROUNDING = 2e-9  # similarities this close may be equal once rounded


def games_played(df: DataFrame) -> DataFrame:
    """In how many crawls each channel was seen in each game."""
    seen = df.where("broadcaster_id IS NOT NULL AND game_name IS NOT NULL").select("broadcaster_id", "game_name", "crawl_time").distinct()
    return seen.groupBy("broadcaster_id", "game_name").agg(F.count(F.lit(1)).alias("n"))


def channel_mixes(played: DataFrame) -> DataFrame:
    """Each channel's games, the most popular first, as (game number, crawls), and a key that channels with
    equal proportions share."""
    channels = played.groupBy("game_name").agg(F.count(F.lit(1)).alias("channels"))
    # One row for each game, so one task can number them.
    games = channels.select("game_name", F.row_number().over(Window.orderBy(F.desc("channels"), "game_name")).alias("game"))
    mixes = (played.join(broadcast_if_small(games, 100_000), "game_name").groupBy("broadcaster_id")
             .agg(F.sort_array(F.collect_list(F.struct("game", "n"))).alias("games"), F.sum("n").alias("total")))
    # Equal fractions give equal quotients.
    shares = F.transform("games", lambda g: F.concat_ws(":", g["game"], g["n"] / F.col("total")))
    return mixes.select("broadcaster_id", F.md5(F.array_join(shares, ",")).alias("mix"), "games")


def cosine(games: Column, squares: Column, other_crawls: Column, other_squares: Column) -> Column:
    dot = F.aggregate(games, F.lit(0).cast("bigint"), lambda total, g: total + g["n"] * F.coalesce(other_crawls[g["game"]], F.lit(0)))
    return dot / F.sqrt(squares * other_squares)


def distinct_mixes(channels: DataFrame, members: int) -> DataFrame:
    """One row for each mix, with the smallest ids of its channels, and its crawls by game as a map."""
    first = channels.withColumn("n", F.row_number().over(Window.partitionBy("mix").orderBy("broadcaster_id"))).where(F.col("n") <= members)
    one = first.groupBy("mix").agg(F.min("games").alias("games"), F.sort_array(F.collect_list("broadcaster_id")).alias("members"))
    squares = F.aggregate("games", F.lit(0.0), lambda total, g: total + g["n"] * g["n"])
    return one.withColumn("squares", squares).withColumn("crawls", F.map_from_arrays(F.col("games")["game"], F.col("games")["n"]))


def with_bounds(mixes: DataFrame, nearest: int) -> DataFrame:
    """Add ``bound``: at least ``nearest`` other channels are as similar as this, or more so.

    Likely neighbours are those with the same two main games in similar proportions, and those that play
    little besides the same main game; a few of each are compared.
    """
    by_crawls = F.reverse(F.array_sort(F.transform("games", lambda g: F.struct(g["n"].alias("n"), g["game"].alias("game")))))
    main = mixes.withColumn("main", by_crawls).withColumn("share", F.col("main")[0]["n"] / F.sqrt("squares"))
    cell = lambda second, step: F.struct(F.col("main")[0]["game"].alias("game"), second.cast("int").alias("second"), step.cast("int").alias("step"))
    second = F.coalesce(F.get("main", F.lit(1))["game"], F.lit(0))
    placed = main.select("mix", "games", "crawls", "squares", "share", F.explode(F.array(cell(second, F.floor(F.col("share") * 20)), cell(F.lit(-1), F.lit(-1)))).alias("cell"))
    best = Window.partitionBy("cell").orderBy(F.desc("share"), "mix")
    samples = (placed.withColumn("n", F.row_number().over(best)).where(F.col("n") <= nearest + 1)
               .groupBy("cell").agg(F.collect_list(F.struct("mix", "crawls", "squares")).alias("samples")))
    alike = F.transform("samples", lambda s: F.struct(cosine(F.col("games"), F.col("squares"), s["crawls"], s["squares"]).alias("similarity"), s["mix"].alias("other")))
    compared = placed.join(broadcast_if_small(samples, 20_000), "cell").select("mix", F.filter(alike, lambda s: s["other"] != F.col("mix")).alias("alike"))
    found = compared.groupBy("mix").agg(F.reverse(F.array_sort(F.array_distinct(F.flatten(F.collect_list("alike"))))).alias("alike"))
    bound = F.when(F.size("members") > nearest, F.lit(1.0)).otherwise(F.coalesce(F.get("alike", F.lit(nearest - 1))["similarity"], F.lit(0.0)))
    return mixes.join(found, "mix").select(*mixes.columns, (bound - ROUNDING).alias("bound"))


def unpacked(mixes: pa.Table) -> tuple[np.ndarray, ...]:
    """Ids, squares, where the games of each mix start and how many it has, and all games and crawls."""
    games, n = (mixes[c].combine_chunks() for c in ("games", "n"))
    sizes = pc.list_value_length(games).to_numpy().astype(np.int64)
    return (mixes["first"].to_numpy(), mixes["squares"].to_numpy(), np.cumsum(sizes) - sizes, sizes, games.flatten().to_numpy(), n.flatten().to_numpy())


def outlines(sizes: np.ndarray, games: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Mixes of length 1 with every OUTLINE-th game taken together, as the length of that part. The product of
    two outlines is never below the cosine of the mixes."""
    at = np.repeat(np.arange(len(sizes)), sizes) * OUTLINE + games % OUTLINE
    parts = np.bincount(at, weights=n.astype(float) ** 2, minlength=len(sizes) * OUTLINE).reshape(-1, OUTLINE)
    return np.sqrt(parts / parts.sum(axis=1, keepdims=True)).astype(np.float32)


def rounded(similarity: np.ndarray) -> np.ndarray:
    """Nine decimals, half up."""
    whole = np.floor(similarity * 1e9)
    return (whole + (similarity >= (whole + 0.5) / 1e9)) / 1e9


def most_similar(mixes: pa.Table, others: pa.Table, count: int) -> pa.Table:
    """For each mix the ``count`` most similar ones of ``others`` that reach its bound, as pairs of ids."""
    first, squares, starts, sizes, games, n = unpacked(mixes)
    other_first, other_squares, other_starts, other_sizes, other_games, other_n = unpacked(others)
    bounds, outline, other_outline = mixes["bound"].to_numpy(), outlines(sizes, games, n), outlines(other_sizes, other_games, other_n)
    column = np.zeros(max(games.max(), other_games.max()) + 1, dtype=np.int64)
    reach = np.empty((min(AT_ONCE, len(first)), len(other_first)), dtype=np.float32)
    found = []
    for low in range(0, len(first), AT_ONCE):
        rows = slice(low, low + AT_ONCE)
        at_most = np.matmul(outline[rows], other_outline.T, out=reach[:len(first[rows])])
        # Outlines have fewer digits than bounds.
        near = np.flatnonzero(at_most >= (bounds[rows, None] - 1e-5).astype(np.float32))
        at, other = np.divmod(near, len(other_first))
        # Crawls of these mixes by game; column 0 stands for all games that none of them has.
        own = slice(starts[low], starts[rows][-1] + sizes[rows][-1])
        played = np.unique(games[own])
        column[played] = np.arange(1, len(played) + 1)
        crawls = np.zeros((len(first[rows]), len(played) + 1))
        crawls[np.repeat(np.arange(len(crawls)), sizes[rows]), column[games[own]]] = n[own]
        dots = [np.zeros(0)]
        for pairs in np.array_split(np.arange(len(near)), 1 + other_sizes[other].sum() // ENTRIES):
            if len(pairs):
                many = other_sizes[other[pairs]]
                begin = np.cumsum(many) - many
                entry = np.arange(many.sum()) + np.repeat(other_starts[other[pairs]] - begin, many)
                dots.append(np.add.reduceat(crawls[np.repeat(at[pairs], many), column[other_games[entry]]] * other_n[entry], begin))
        column[played] = 0
        dot = np.concatenate(dots)
        similarity = dot / np.sqrt(squares[rows][at] * other_squares[other])
        kept = np.flatnonzero((dot > 0) & (similarity >= bounds[rows][at]))
        at, other, similarity = at[kept], other_first[other[kept]], rounded(similarity[kept])
        order = np.lexsort((other, -similarity, at))
        place = np.arange(len(order)) - np.searchsorted(at[order], at[order])
        best = order[place < count]
        found.append((first[rows][at[best]], other[best], similarity[best]))
    return pa.table([np.concatenate(c) for c in zip(*found)], names=["first", "other", "similarity"])


def similar_channels(df: DataFrame, nearest: int = 10) -> DataFrame:
    """For each channel the ``nearest`` others with the most similar mix of games, ranked from 1.

    Equal similarities, to nine decimals, rank by id. Channels without a common game are never listed, so
    there may be fewer. Rows without a game do not count, and copies of a row count once.
    """
    folder = work_dir(df.sparkSession, "mixes")

    def kept(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return df.sparkSession.read.schema(rows.schema).parquet(f"{folder}/{name}")

    channels = kept(channel_mixes(kept(games_played(df), "played")), "channels")
    mixes = kept(distinct_mixes(channels, nearest + 1), "distinct")
    # A mix is known by the smallest id of its channels, which also decides between equal similarities.
    bounded = kept(with_bounds(mixes, nearest).select("mix", F.col("members")[0].alias("first"), "members", "squares", "bound",
                                                      F.col("games")["game"].alias("games"), F.col("games")["n"].alias("n")), "bounded")
    blocks = -(-bounded.count() // SPLIT) or 1
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    block = F.pmod(F.xxhash64("mix"), F.lit(blocks)).cast("int")
    # Rows are few and comparing them is the work, so tasks are not to be merged for their small size.
    spread = lambda rows: rows.repartition(4 * blocks * blocks, "block", "with").groupBy("block", "with")
    looking = bounded.select("first", "squares", "bound", "games", "n", block.alias("block"), every.alias("with"))
    listed = bounded.select("first", "squares", "games", "n", every.alias("block"), block.alias("with"))
    compare = lambda these, others: most_similar(these, others, nearest + 1)
    met = spread(looking).cogroup(spread(listed)).applyInArrow(compare, "first bigint, other bigint, similarity double")
    found = (met.join(bounded.select(F.col("first").alias("other"), "members"), "other")
             .select("first", "similarity", F.explode("members").alias("similar_id")))
    best = Window.partitionBy("first").orderBy(F.desc("similarity"), "similar_id")
    # One more than asked for, since a channel finds itself too.
    lists = (found.withColumn("n", F.row_number().over(best)).where(F.col("n") <= nearest + 1)
             .groupBy("first").agg(F.array_sort(F.collect_list(F.struct("n", "similar_id", "similarity"))).alias("found")))
    others = F.slice(F.filter("found", lambda s: s["similar_id"] != F.col("broadcaster_id")), 1, nearest)
    ranked = (channels.select("broadcaster_id", "mix").join(bounded.select("mix", "first"), "mix").join(lists, "first")
              .select("broadcaster_id", F.posexplode(others).alias("at", "other")))
    return ranked.select("broadcaster_id", (F.col("at") + 1).cast("bigint").alias("rank"), "other.similar_id", "other.similarity")
