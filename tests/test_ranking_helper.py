"""rank_rows numbers rows like row_number(), also when one group holds most rows."""

from pyspark.sql import functions as F

from viewpulse.functions.ranking import rank_rows


def test_hot_group_and_ties(spark):
    # Group 'hot' holds 90% of the rows; values repeat so ties are common; NULLs included.
    rows = [("hot" if i % 10 else f"g{i % 7}", None if i % 13 == 0 else i % 17, f"k{i % 5}") for i in range(3000)]
    df = spark.createDataFrame(rows, "grp string, v bigint, k string")
    ranked = rank_rows(df, [F.col("v").desc_nulls_last(), F.col("k").asc_nulls_last()], by=["grp"],
                       partitions=6).toPandas()
    assert len(ranked) == len(rows)
    for grp, part in ranked.groupby("grp"):
        assert sorted(part["rank"]) == list(range(1, len(part) + 1))
        ordered = part.sort_values("rank")
        key = list(zip(ordered["v"].isna(), -ordered["v"].fillna(0), ordered["k"]))
        assert key == sorted(key)


def test_global_rank(spark):
    df = spark.range(1000).select(((F.col("id") * 7919) % 1000).alias("v"))
    ranked = rank_rows(df, [F.col("v").desc()], partitions=5).toPandas()
    assert (ranked.sort_values("rank")["v"].tolist() == list(range(999, -1, -1)))


def test_empty_input(spark):
    df = spark.createDataFrame([], "v bigint")
    assert rank_rows(df, [F.col("v")]).count() == 0


def test_ranks_survive_a_dropped_cache(spark):
    n = 1_000_000
    df = spark.range(n).select((F.col("id") % 3).alias("grp"), F.xxhash64("id").alias("v"), F.concat(F.lit("row "), "id").alias("text"))
    for by in ([], ["grp"]):
        ranked = rank_rows(df, [F.col("v").desc()], by=by)
        spark.catalog.clearCache()
        groups = ranked.groupBy(*by).agg(F.count("*").alias("n"), F.max("rank").alias("last"), F.count_distinct("rank").alias("ranks"), F.max("text")).collect()
        assert sum(r.n for r in groups) == n
        assert all(r.n == r.last == r.ranks for r in groups)
