"""A hand-written nine-row archive pinning ties, NULLs, the 24-hour bound, a game switch,
a shared name and a month boundary. The rows are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from viewpulse.operators import members as M
from viewpulse.operators import rankings as R
from viewpulse.operators.snapshots import trailing
from viewpulse.schemas import SNAPSHOT_SCHEMA

T0 = dt.datetime(2024, 1, 31, 12, 0, 0)
T1 = dt.datetime(2024, 2, 1, 12, 0, 0)
ROWS = [  # stream_id, current_view, game_name, broadcaster_id, broadcaster_name, follower_number, crawl_time
    ("s1", 1000, "Chess", 1, "ana", 100, dt.datetime(2024, 1, 31, 11, 59, 59)),
    ("s1", 10, "Chess", 1, "ana", 100, T0),
    ("s1", 30, "Chess", 1, "ana", 100, T1),
    ("s2", 8, "Chess", 2, "bo", 20, T0),
    ("s2", 30, "Go", 2, "bo", 20, T1),
    ("s3", 12, "Go", 3, "cy", 50, T0),
    ("s3", None, "Go", 3, "cy", 50, T1),
    ("s4", 5, None, 4, "di", 0, T1),
    ("s5", 0, "Chess", 5, "di", None, T1),
]


@pytest.fixture(scope="module")
def snaps(spark):
    rows = [{"stream_id": s, "current_view": v, "game_name": g, "broadcaster_id": b, "broadcaster_name": n,
             "follower_number": f, "crawl_time": t} for s, v, g, b, n, f, t in ROWS]
    base = spark.createDataFrame(rows, "stream_id string, current_view bigint, game_name string, "
                                 "broadcaster_id bigint, broadcaster_name string, follower_number bigint, "
                                 "crawl_time timestamp")
    return base.select(*[F.col(f.name) if f.name in base.columns else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in SNAPSHOT_SCHEMA.fields])


def test_current_view_ranking(snaps):
    got = [(r.stream_id, r.current_view, r.rank) for r in R.current_view_ranking(snaps).orderBy("rank").collect()]
    assert got == [("s1", 30, 1), ("s2", 30, 2), ("s4", 5, 3), ("s5", 0, 4), ("s3", None, 5)]


def test_mean_view_ranking(snaps):
    got = [(r.stream_id, r.game_name, r.average) for r in R.mean_view_ranking(snaps).orderBy("rank").collect()]
    assert got == [("s2", "Go", 30.0), ("s1", "Chess", 20.0), ("s2", "Chess", 8.0), ("s3", "Go", 6.0),
                   ("s4", None, 5.0), ("s5", "Chess", 0.0)]


def test_trailing_day_bounds(snaps):
    times = sorted({r.crawl_time for r in trailing(snaps, 24).collect()})
    assert times == [T0, T1]


def test_trending_games(snaps):
    got = [(r.game_name, r.n_streams, r.rank) for r in R.trending_games(snaps).orderBy("rank").collect()]
    assert got == [("Chess", 2, 1), ("Go", 2, 2), (None, 1, 3)]


def test_view_percentage_ranking(snaps):
    got = [(r.stream_id, r.view_percentage) for r in R.view_percentage_ranking(snaps).orderBy("rank").collect()]
    assert got == [("s2", 1.5), ("s1", 0.3), ("s3", None), ("s4", None), ("s5", None)]


def test_platforms(spark):
    lines = spark.createDataFrame(
        [("all_broadcaster_dict.txt", x) for x in ["1", "2", "3", "4", "5", " 5\r", "", "id?"]]
        + [("ps4_broadcaster_dict.txt", x) for x in ["1", "2"]]
        + [("xbox_broadcaster_dict.txt", x) for x in ["2", "9", "null"]], "file_name string, line string")
    members = M.members(lines)
    counts = M.platform_counts(members).first()
    assert tuple(counts) == (6, 2, 2, 2)
    prefs = [(r.platform, r.n_broadcasters, r.rank) for r in M.platform_preference(members).orderBy("rank").collect()]
    assert prefs == [("pc", 2, 1), ("ps4", 2, 2), ("xbox", 2, 3)]
    assert sorted(tuple(r) for r in M.junk_lines(lines).collect()) == [
        ("all_broadcaster_dict.txt", "id?"), ("xbox_broadcaster_dict.txt", "null")]


def test_empty_inputs(spark, snaps):
    empty = snaps.limit(0)
    assert R.current_view_ranking(empty).count() == 0
    assert R.mean_view_ranking(empty).count() == 0
    no_lines = spark.createDataFrame([], "file_name string, line string")
    assert tuple(M.platform_counts(M.members(no_lines)).first()) == (0, 0, 0, 0)


def test_read_members_from_files(spark, scratch):
    # Made-up id-list files for the test.
    import os
    from viewpulse.sources.id_lists import read_members
    folder = scratch.removeprefix("file:") + "/lists"
    os.makedirs(folder)
    with open(f"{folder}/all_broadcaster_dict.txt", "w", newline="") as f:
        f.write("1\r\n 2 \n\n2\nid?\n3")
    with open(f"{folder}/ps4_broadcaster_dict.txt", "w") as f:
        f.write("2\n")
    got = sorted(tuple(r) for r in read_members(spark, folder).collect())
    assert got == [("all", 1), ("all", 2), ("all", 2), ("all", 3), ("ps4", 2)]
