"""Crawl-file parsing equals a brute-force Python parser of the same rules."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.brute import ALL_FIELDS, crawl_time, parse_line
from tests.support import assert_same_rows, tables_dir
from viewpulse.plans import ingest
from viewpulse.sources.crawl_files import good_snapshots, materialized_parse, rejected_lines

COLUMNS = [n for n, _ in ALL_FIELDS]


def expected(lines):
    good, bad = [], []
    for file_name, line in lines:
        status, row, text = parse_line(file_name, line)
        if status == "good":
            good.append(row)
        elif status != "blank":
            bad.append((file_name, text, status))
    return (pd.DataFrame(good, columns=COLUMNS),
            pd.DataFrame(bad, columns=["file_name", "line", "reason"]))


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_ingest_and_rejects_match_brute_force(spark, folder):
    where = tables_dir(folder)
    lines = [(r.file_name, r.line) for r in ingest.crawl_lines(spark, where).collect()]
    want_good, want_bad = expected(lines)
    assert_same_rows(ingest.crawl_file_ingest(spark, where), want_good)
    assert_same_rows(ingest.crawl_line_rejects(spark, where), want_bad)


def test_crawl_time_from_file_name(spark):
    where = tables_dir("odd")
    got = ingest.crawl_time_from_file_name(spark, where)
    names = sorted({r.file_name for r in ingest.crawl_lines(spark, where).collect()})
    assert_same_rows(got, pd.DataFrame([(n, crawl_time(n)) for n in names], columns=["file_name", "crawl_time"]))


def test_edge_lines(spark):
    # Made-up crawl lines for the test: odd names, sentinels, bad numbers and quoting.
    ok = ["1001", "5", "2025-01-01T10:00:00Z", '"Open quote', "7", "ana, the \\ one", "-1", "0",
          "True", "en", "12", "", "2020-01-01T00:00:00Z", "2500000.5", "1920x1080"]
    rows = [
        ("all-2025-01-01-10-00-00.txt", "\t".join(ok)),
        ("all-2025-01-01-10-00-00.txt", "\t".join(ok) + "\r"),
        ("all-2025-01-01-10-00-00 (1).txt", "\t".join(ok)),
        ("all-2025-02-30-10-00-00.txt", "\t".join(ok)),
        ("all-latest.txt", "\t".join(ok)),
        ("all-2025-01-01-10-00-00.txt", "\t".join(ok[:14])),
        ("all-2025-01-01-10-00-00.txt", "\t".join(["1002", "1.2k"] + ok[2:])),
        ("all-2025-01-01-10-00-00.txt", "\t".join(["1003", "12 000"] + ok[2:])),
        ("all-2025-01-01-10-00-00.txt", "\t".join(ok[:2] + ["2025-01-01 10:00:00"] + ok[3:])),
        ("all-2025-01-01-10-00-00.txt", "\t".join(["-1"] + ok[1:])),
        ("all-2025-01-01-10-00-00.txt", "\t".join(["1004", "99999999999999999999"] + ok[2:])),
        ("all-2025-01-01-10-00-00.txt", "\t".join(ok[:13] + ["NaN"] + ok[14:])),
        ("all-2025-01-01-10-00-00.txt", ""),
        ("all-2025-01-01-10-00-00.txt", "\r"),
    ]
    df = spark.createDataFrame(rows, "file_name string, line string")
    parsed = materialized_parse(df)
    want_good, want_bad = expected(rows)
    assert_same_rows(good_snapshots(parsed), want_good)
    assert_same_rows(rejected_lines(parsed), want_bad)
    first = good_snapshots(parsed).where(F.col("stream_id") == "1001").first()
    assert first.game_name == '"Open quote' and first.broadcaster_name == "ana, the \\ one"
    assert first.delay_settings is None and first.language is None
    assert first.crawl_time == dt.datetime(2025, 1, 1, 10, 0)
    reasons = {r.reason for r in rejected_lines(parsed).collect()}
    assert reasons == {"no_time", "field_count", "bad_value", "missing_key"}


def test_read_snapshots_from_files_batch_and_stream(spark, scratch):
    # Made-up crawl files for the test: one Windows-style file, one bad line.
    from viewpulse.sources.crawl_files import read_snapshots
    import os
    folder = scratch.removeprefix("file:") + "/crawl"
    os.makedirs(folder)
    good = "1001\t5\t2025-01-01T10:00:00Z\tChess\t7\tana\t-1\t3\tTrue\ten\t12\ten\t2020-01-01T00:00:00Z\t2500000\t1920x1080"
    with open(f"{folder}/all-2025-01-01-10-00-00.txt", "w", newline="") as f:
        f.write(good + "\r\nbad line\r\n")
    batch = read_snapshots(spark, folder).collect()
    assert [(r.stream_id, r.current_view, r.delay_settings, r.source_resolution) for r in batch] == [
        ("1001", 5, None, "1920x1080")]
    q = (read_snapshots(spark, folder, streaming=True).writeStream.format("memory").queryName("crawl_stream")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    assert [tuple(r) for r in spark.sql("SELECT * FROM crawl_stream").collect()] == [tuple(r) for r in batch]
