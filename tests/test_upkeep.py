"""The delivery audit on made-up rows, and monthly totals against one batch computation."""

import datetime as dt

from pyspark.sql import functions as F

from tests.support import assert_same_rows, tables_dir
from viewpulse.operators.upkeep import delivery_audit, newest_deliveries
from viewpulse.plans import upkeep
from viewpulse.plans.archive_reports import archive
from viewpulse.sources.messages import decode_messages, read_messages, snapshot_rows
from viewpulse.streaming.totals import live_month_totals, month_totals, read_month_totals


def test_delivery_audit(spark):
    one, two = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    rows = lambda *r: spark.createDataFrame(list(r), "stream_id string, crawl_time timestamp")
    files = rows(("a", one), ("a", one), ("b", one), ("A", one))
    topic = rows(("a", one), ("b", one), ("b", one), ("x", one), ("a", two))
    stored = rows(("a", one), ("a", one), ("a", one), ("y", one))
    got = [tuple(r) for r in delivery_audit(files, topic, stored).collect()]
    assert got == [(one, 3, 3, 2, 1, 2, 2)]


def test_live_totals_over_batches_and_restarts(spark, scratch):
    messages = upkeep.topic_messages(spark, tables_dir("sf0.001"))
    since = F.lit("2000-01-01").cast("timestamp")
    parts = messages.randomSplit([1.0] * 4, seed=1)
    for part in parts:  # each run takes up the checkpoint of the one before
        part.write.mode("append").parquet(f"{scratch}/topic")
        stream = read_messages(spark, f"{scratch}/topic", format="parquet", maxFilesPerTrigger=1)
        live_month_totals(stream, f"{scratch}/totals", f"{scratch}/checkpoint", since, {"availableNow": True}).awaitTermination()
    want = month_totals(snapshot_rows(decode_messages(messages, keep=())))
    assert_same_rows(read_month_totals(spark, f"{scratch}/totals"), want.toPandas())


def test_merged_totals_count_no_snapshot_twice(spark):
    where = tables_dir("sf0.001")
    messages = upkeep.topic_messages(spark, where)
    first = messages.agg(F.min("timestamp")).first()[0]
    cut = F.lit(dt.datetime(first.year, first.month, first.day) + dt.timedelta(days=1))
    live = snapshot_rows(decode_messages(messages, keep=())).where(F.col("crawl_time") >= cut)
    both = archive(spark, where).drop("doc_id").where(F.col("crawl_time") < cut).unionByName(live)
    assert live.count() and both.count() > live.count()
    assert_same_rows(upkeep.merged_month_totals(spark, where), month_totals(both).toPandas())


def test_compaction_deals_snapshots_out_before_sorting(spark, capsys):
    newest_deliveries(archive(spark, tables_dir("odd"))).explain()
    plan = capsys.readouterr().out
    # Plans are printed from the last step to the first.
    assert "Sort [" in plan and "Sort [" not in plan[plan.rindex("Exchange"):]
