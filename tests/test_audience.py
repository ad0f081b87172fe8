"""Reports on audiences and channels over small made-up archives, against their reference SQL and
against brute force."""

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.brute import decode_value, parse_line
from tests.support import assert_same_rows, duck, tables_dir
from viewpulse.operators import reference_sql, similarity
from viewpulse.operators.audience import rising_games
from viewpulse.operators.channels import name_runs
from viewpulse.operators.influence import game_influence
from viewpulse.operators.summaries import day_summaries, distinct_by_period, quantiles_by_month
from viewpulse.plans import archive_reports, upkeep
from viewpulse.schemas import ARCHIVE_COLUMNS, SNAPSHOT_SCHEMA
from viewpulse.sources.messages import read_messages
from viewpulse.sources.tables import read_table
from viewpulse.streaming.ends import ended_broadcasts, live_broadcasts

START = dt.datetime(2025, 1, 30)
DRAIN = {"availableNow": True}


def write_archive(spark, folder, rows):
    """``rows``: (stream_id, broadcaster_id, name, game, viewers, hours after START)."""
    made = [(str(i), s, b, n, g, v, START + dt.timedelta(hours=h)) for i, (s, b, n, g, v, h) in enumerate(rows)]
    table = spark.createDataFrame(made, "doc_id string, stream_id string, broadcaster_id bigint, broadcaster_name string, game_name string, current_view bigint, crawl_time timestamp")
    rest = {f.name: F.lit(None).cast(f.dataType) for f in SNAPSHOT_SCHEMA if f.name not in table.columns}
    table.withColumns(rest).select(*ARCHIVE_COLUMNS).write.parquet(f"{folder}/archive.parquet")


@pytest.mark.parametrize("seed", range(3))
def test_random_archives_equal_reference_sql(spark, scratch, seed):
    """Few channels that often change among few names, games and streams, with missed and odd crawls."""
    chance = random.Random(seed)
    rows = []
    for _ in range(600):
        channel = chance.randrange(6)
        rows.append((f"s{channel}{chance.randrange(3)}", channel, chance.choice(["a", "A", "b", None]), chance.choice(["x", "X", "y", "", None]),
                     chance.choice([None, 0, 5, chance.randrange(100)]), chance.choice([0, 0, 0.25, 1 / 3600]) + chance.randrange(24 * 23)))
    write_archive(spark, scratch, rows + rows[:50])
    for name in ("rising_games", "audience_day_before", "audience_cube", "crawl_completeness", "channel_names", "shared_broadcasters", "similar_channels"):
        assert_same_rows(getattr(archive_reports, name)(spark, scratch), duck(scratch, reference_sql(name)))


def test_channel_names_read_the_archive_once(spark, capsys):
    archive_reports.channel_names(spark, tables_dir("sf0.001")).explain()
    assert capsys.readouterr().out.count("FileScan") <= 1


def test_names_are_kept_over_midnight(spark, scratch):
    """Days that begin without a name, or have none at all; repeated snapshots, missing viewers, and a name taken up again."""
    hours = {1: [(1, None), (2, "a"), (23, "a"), (24, None), (25, "a"), (49, None), (73, "b"), (74, None), (97, "a")], 2: [(3, None), (30, None)], 3: [(23, "a"), (24, "b")]}
    rows = [(f"s{c}", c, name, "g", None if c == 2 else h, h) for c, named in hours.items() for h, name in named]
    write_archive(spark, scratch, rows + rows[:4])
    found = archive_reports.channel_names(spark, scratch)
    assert_same_rows(found, duck(scratch, reference_sql("channel_names")))
    assert [(r.broadcaster_name, (r.held_from - START).total_seconds() / 3600, r.sum_view) for r in found.where("broadcaster_id = 1").orderBy("held_from").collect()] == [
        (None, 1, 1), ("a", 2, 123), ("b", 73, 147), ("a", 97, 97)]


def test_snapshots_are_dealt_out_once_for_channel_names(spark, capsys):
    name_runs(archive_reports.archive(spark, tables_dir("sf0.001"))).explain()
    # The other exchange brings together the runs of each day.
    assert capsys.readouterr().out.count("Exchange") == 2


def test_similar_channels_with_a_hot_game_equal_reference_sql(spark, scratch, monkeypatch):
    """Most channels play one game only, many others play it besides; its channels are split into parts."""
    monkeypatch.setattr(similarity, "SPLIT", 20)
    chance = random.Random(5)
    rows = []
    for channel in range(250):
        games = ["hot"] if channel % 3 else ["hot", *chance.sample("abcdefgh", chance.randrange(4))][channel % 2:] or ["alone"]
        rows += [("s", channel, "n", game, 1, hour) for game in games for hour in range(chance.randrange(1, 9))]
    write_archive(spark, scratch, rows)
    assert_same_rows(archive_reports.similar_channels(spark, scratch), duck(scratch, reference_sql("similar_channels")))


def test_most_similar_mixes_equal_brute_force(monkeypatch):
    """Blocks of mixes with more games than an outline has numbers, many equal similarities, and bounds of any height."""
    monkeypatch.setattr(similarity, "AT_ONCE", 7)
    monkeypatch.setattr(similarity, "ENTRIES", 50)
    chance = np.random.default_rng(3)
    crawls = np.where(chance.random((90, 200)) < 0.03, chance.integers(1, 4, (90, 200)), 0)
    crawls[:, 0] = chance.integers(1, 9, 90)
    squares = (crawls.astype(float) ** 2).sum(axis=1)
    table = pa.table({"first": np.arange(90) * 3, "squares": squares, "bound": chance.choice([-2e-9, 0.5, 0.9], 90),
                      "games": [np.flatnonzero(c).astype(np.int32) for c in crawls], "n": [c[c > 0] for c in crawls]})
    found = similarity.most_similar(table.slice(0, 40), table.slice(30), 5).to_pylist()
    expected = []
    for i in range(40):
        alike = [(-(crawls[i] @ crawls[j]) / np.sqrt(squares[i] * squares[j]), j * 3) for j in range(30, 90)]
        reached = sorted((round(s, 9), j) for s, j in alike if -s >= table["bound"][i].as_py())
        expected += [{"first": i * 3, "other": j, "similarity": -s} for s, j in reached[:5]]
    assert found == expected


def test_a_game_that_doubles_ranks_above_a_steady_large_one(spark, scratch):
    rows = [(f"{g}{w}", 1, "n", g, v * (2 if g == "small" and w == 3 else 1) + w, 168 * w) for w in range(4) for g, v in (("large", 50_000), ("small", 100))]
    write_archive(spark, scratch, rows)
    last = rising_games(archive_reports.archive(spark, scratch)).where(F.col("hour") == START + dt.timedelta(hours=504))
    assert [(r.game_name, r.audience, r.usual, r.spread) for r in last.orderBy("rank").collect()] == [("small", 203, 101, 1), ("large", 50_003, 50_001, 1)]


def test_day_summaries_merge_into_periods(spark):
    archive = archive_reports.archive(spark, tables_dir("sf0.01"))
    seen = archive.select(F.to_date("crawl_time").alias("day"), "game_name", "stream_id", "broadcaster_id", "current_view").collect()
    streams, channels, days = defaultdict(set), defaultdict(set), sorted({r.day for r in seen})
    for r in seen:
        for end in days:
            for n in (1, 7, 30):
                if 0 <= (end - r.day).days < n:
                    streams[end, n, r.game_name].add(r.stream_id)
                    channels[end, n, r.game_name].add(r.broadcaster_id)
    found = {(r.day, r.days, r.game_name): r for r in distinct_by_period(day_summaries(archive)).collect()}
    assert found.keys() == streams.keys()
    for key, r in found.items():
        assert r.n_streams == pytest.approx(len(streams[key]), rel=0.05)
        assert r.n_broadcasters == pytest.approx(len(channels[key]), rel=0.05)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_viewer_quantiles_are_close_in_rank(spark, folder):
    archive = archive_reports.archive(spark, tables_dir(folder))
    values = defaultdict(list)
    for r in archive.select(F.date_format("crawl_time", "yyyy-MM").alias("month"), "game_name", "current_view").collect():
        values[r.month, r.game_name] += [r.current_view] * (r.current_view is not None)
    found = {(r.crawl_month, r.game_name): r for r in quantiles_by_month(day_summaries(archive)).collect()}
    assert found.keys() == values.keys()
    for key, r in found.items():
        n = len(values[key])
        assert r.n_values == n
        for value, q in ((r.p50, 0.5), (r.p99, 0.99)):
            assert (value is None) == (n == 0)
            if n:
                assert value in values[key]
                assert sum(v < value for v in values[key]) <= (q + 0.005) * n and sum(v <= value for v in values[key]) >= (q - 0.005) * n


def decoded(messages):
    return [row for r in messages.select("value").collect() for reason, row in [decode_value(r.value)] if reason is None]


def brute_ends(rows):
    """(stream, broadcaster, first, last, crawls, peak, game) of the broadcasts unseen for an hour."""
    lives = defaultdict(list)
    for row in rows:
        lives[row[0]].append(dict(zip(SNAPSHOT_SCHEMA.names, row)))
    newest = max(row[-1] for row in rows)
    result = set()
    for stream, seen in lives.items():
        crawls = {r["crawl_time"] for r in seen}
        least = lambda c: min((r[c] for r in seen if r["crawl_time"] == max(crawls) and r[c] is not None), default=None)
        if max(crawls) <= newest - dt.timedelta(hours=1):
            peak = max((r["current_view"] for r in seen if r["current_view"] is not None), default=None)
            result.add((stream, least("broadcaster_id"), min(crawls), max(crawls), len(crawls), peak, least("game_name")))
    return result


def test_broadcast_ends_do_not_depend_on_batches(spark, scratch):
    messages = read_table(spark, tables_dir("odd"), "messages")
    read = lambda: read_messages(spark, f"{scratch}/topic", format="parquet", maxFilesPerTrigger=2)
    # The newest messages come first, so that most broadcasts are corrected later, and the job restarts twice.
    parts = [messages.where(F.crc32(F.col("offset").cast("string")) % 3 == k) for k in range(3)]
    for k, part in enumerate(parts):
        part.orderBy(F.desc("timestamp")).repartition(3).write.mode("append").parquet(f"{scratch}/topic")
        live_broadcasts(read(), f"{scratch}/ends", f"{scratch}/checkpoint", DRAIN).awaitTermination()
        rows = [row for p in parts[: k + 1] for row in decoded(p)]
        assert set(map(tuple, ended_broadcasts(spark, f"{scratch}/ends").collect())) == brute_ends(rows)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_lost_snapshots_are_published_again(spark, folder):
    where = tables_dir(folder)
    messages = read_table(spark, where, "messages")
    known = {(row[0], row[-1]) for row in decoded(messages)}
    oldest = messages.agg(F.min("timestamp")).first()[0]
    good = [row for r in read_table(spark, where, "crawl_lines").collect() for status, row, *_ in [parse_line(r.file_name, r.line)] if status == "good"]
    expected = {row for row in good if (row[0], row[-1]) not in known and row[-1] >= oldest}
    found = upkeep.lost_snapshot_replay(spark, where).collect()
    assert set(map(tuple, found)) == expected and len(found) == len(expected)


def solved_influence(switches):
    """The influence of every game, by solving the equations of one unchanged step."""
    names = sorted({g for s in switches for g in s[:2]})
    at, n = {g: i for i, g in enumerate(names)}, len(names)
    passed = np.zeros((n, n))
    for a, b, times in switches:
        passed[at[b], at[a]] += times
    sent = passed.sum(0)
    passed = np.where(sent > 0, passed / np.where(sent > 0, sent, 1), 1 / n)
    return dict(zip(names, np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n))))


@pytest.mark.parametrize("switches", [
    [("a", "b", 3), ("b", "a", 1), ("b", "c", 2)],  # c has no links to others
    [("a", "b", 1)],
    [("a", "b", 1), ("b", "a", 1), ("c", "d", 9), ("d", "c", 1)],
])
def test_influence_solves_the_equations(spark, switches):
    found = game_influence(spark.createDataFrame(switches, "from_game string, to_game string, n_switches bigint")).orderBy("rank").collect()
    assert {r.game_name: r.influence for r in found} == pytest.approx(solved_influence(switches), rel=1e-4)
    assert [r.influence for r in found] == sorted((r.influence for r in found), reverse=True)


def test_influence_of_the_archive(spark):
    where = tables_dir("sf0.01")
    switches = [tuple(r)[:3] for r in archive_reports.game_switches(spark, where).collect()]
    found = {r.game_name: r.influence for r in archive_reports.game_influence(spark, where).collect()}
    assert found == pytest.approx(solved_influence(switches), rel=1e-4) and sum(found.values()) == pytest.approx(1)
    nothing = spark.createDataFrame([], "from_game string, to_game string, n_switches bigint")
    assert game_influence(nothing).count() == 0
