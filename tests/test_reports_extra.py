"""Approximate distinct counts stay within 5%; the hourly re-publish plan equals a brute-force
version; query plans prune, push filters, cut top-k early and run no Python."""

import datetime as dt

import pytest
from tests.support import duck, tables_dir
from viewpulse.plans import archive_reports
from viewpulse.sources.tables import read_table


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_approx_distinct_within_five_percent(spark, folder):
    got = archive_reports.approx_distinct_streams_per_game(spark, tables_dir(folder)).toPandas()
    want = duck(tables_dir(folder), "SELECT game_name, count(DISTINCT stream_id) AS n FROM archive GROUP BY 1")
    merged = got.merge(want, on="game_name", how="outer")
    assert len(merged) == len(want) == len(got)
    assert merged["n_streams"].notna().all()
    assert ((merged["n_streams"] - merged["n"]).abs() <= 0.05 * merged["n"]).all()


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans(spark):
    where = tables_dir("sf0.001")
    latest = archive_reports.latest_snapshot(spark, where)
    plan = _plan(latest)
    assert "PushedFilters: [IsNotNull(crawl_time), EqualTo(crawl_time,ScalarSubquery" in plan
    top = archive_reports.top_games_by_views(spark, where)
    assert "TakeOrderedAndProject" in _plan(top)
    monthly = archive_reports.monthly_top_games_by_views(spark, where)
    assert "WindowGroupLimit" in _plan(monthly)
    peak = archive_reports.broadcaster_game_peak(spark, where)
    assert "ReadSchema: struct<current_view:bigint,game_name:string,broadcaster_id:bigint,broadcaster_name:string>" \
        in _plan(peak)
    boards = archive_reports.archive_leaderboards(spark, where)
    assert "WindowGroupLimit" in _plan(boards)
    ranked = archive_reports.current_view_ranking(spark, where)
    assert "BroadcastHashJoin" in _plan(ranked)
    for df in (latest, top, monthly, peak, boards, ranked, archive_reports.mean_view_history(spark, where)):
        assert "Python" not in _plan(df)


def test_day_partitioned_archive_prunes_and_agrees(spark, scratch):
    from pyspark.sql import functions as F
    from viewpulse.operators import rankings, snapshots
    where = tables_dir("odd")
    flat = read_table(spark, where, "archive")
    flat.withColumn("crawl_date", F.to_date("crawl_time")).write.partitionBy("crawl_date").parquet(f"{scratch}/a")
    by_day = spark.read.parquet(f"{scratch}/a")
    plan = _plan(snapshots.latest_snapshot(by_day))
    pruned = [part for part in plan.split("PartitionFilters: ")[1:] if part.startswith("[isnotnull(crawl_date")]
    assert pruned and "= Subquery" in pruned[0].split("]")[0]
    for op in (snapshots.latest_crawl, snapshots.latest_snapshot, snapshots.trailing):
        a = sorted(map(tuple, op(flat).select(*op(flat).columns).collect()), key=str)
        b = sorted(map(tuple, op(by_day).select(*op(flat).columns).collect()), key=str)
        assert a == b
    assert sorted(map(tuple, rankings.mean_view_ranking(by_day).collect()), key=str) == \
        sorted(map(tuple, rankings.mean_view_ranking(flat).collect()), key=str)


def test_table_counts_of_empty_input(spark):
    from viewpulse.operators import members as M
    snaps = archive_reports.archive(spark, tables_dir("odd")).limit(0)
    lines = spark.createDataFrame([], "file_name string, line string")
    got = {r.table_name: r.n_rows for r in M.table_counts(snaps, M.members(lines)).collect()}
    assert got == {"archive": 0, "all": 0, "ps4": 0, "xbox": 0}
