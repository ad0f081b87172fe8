"""Feeds, ranking documents and JSON-lines logs keep every value through a write and read."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from viewpulse.plans.archive_reports import archive
from viewpulse.plans.platforms import load_platform_lists
from viewpulse.sinks.members import load_members, stored_members
from viewpulse.sinks.messages import publish_messages


def test_failed_load_leaves_the_members(spark, scratch):
    lines = spark.createDataFrame([("ps4_ids.txt", " 7 "), ("all_ids.txt", "8"), ("all_ids.txt", "x8"), ("all_ids.txt", "")], "file_name string, line string")
    junk = load_platform_lists(lines, f"{scratch}/members", f"{scratch}/report")
    assert [tuple(r) for r in junk.collect()] == [("all_ids.txt", "x8")]
    broken = spark.range(100).select(F.lit("all").alias("platform"), F.when(F.col("id") < 99, F.col("id")).otherwise(F.raise_error(F.lit("made-up fault")).cast("long")).alias("broadcaster_id"))
    with pytest.raises(Exception, match="made-up fault"):
        load_members(broken, f"{scratch}/members")
    assert sorted(tuple(r) for r in stored_members(spark, f"{scratch}/members").collect()) == [("all", 8), ("ps4", 7)]


def test_offsets_stay_unique_over_publishes(spark, scratch):
    rows = spark.range(0, 50, numPartitions=4).select(F.col("id").cast("string").alias("value"))
    for _ in range(3):
        publish_messages(rows, f"{scratch}/topic", format="parquet")
    topic = spark.read.parquet(f"{scratch}/topic")
    assert topic.count() == 150 and topic.select("partition", "offset").distinct().count() == 150


def plan_lines(df, capsys) -> list[str]:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out.splitlines()
