"""Jobs that keep the stores in order: compact the archive, audit deliveries, and serve monthly
totals of archive and topic together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.operators import upkeep
from viewpulse.plans.archive_reports import archive
from viewpulse.plans.ingest import crawl_lines
from viewpulse.plans.topic import DRAIN, topic_stream
from viewpulse.schemas import ARCHIVE_COLUMNS, SNAPSHOT_SCHEMA
from viewpulse.session import work_dir
from viewpulse.sinks.messages import encode_messages, publish_messages
from viewpulse.sources.crawl_files import good_snapshots, parse_crawl_lines
from viewpulse.sources.messages import decode_messages, read_messages
from viewpulse.sources.tables import table_path
from viewpulse.streaming.totals import live_month_totals, merge_month_totals, month_totals, read_month_totals


def compact_archive(snapshots: DataFrame, new_path: str) -> None:
    """Write the archive anew to ``new_path``, each snapshot once, one folder per crawl day.

    The old archive is only read, so it stays whole if the job fails; readers move to the new one
    when the job has ended. Small days become one file, and large days several.
    """
    (upkeep.newest_deliveries(snapshots).hint("rebalance", F.col("crawl_date"))
     .write.partitionBy("crawl_date").parquet(new_path))


def archive_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The content of the compacted archive."""
    snapshots, path = archive(spark, tables_dir), f"{work_dir(spark, 'archive_compaction')}/archive"
    compact_archive(snapshots, path)
    schema = upkeep.newest_deliveries(snapshots).schema
    return spark.read.schema(schema).parquet(path).select(*ARCHIVE_COLUMNS, "crawl_date")


def topic_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_messages(spark, table_path(tables_dir, "messages"), format="parquet", streaming=False)


def delivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshots of each crawl on disk in the crawl files, the topic and the archive."""
    decoded = decode_messages(topic_messages(spark, tables_dir), keep=(), keys_only=True)
    topic = decoded.where(F.col("reason").isNull()).select("snapshot.stream_id", "snapshot.crawl_time")
    return upkeep.delivery_audit(good_snapshots(parse_crawl_lines(crawl_lines(spark, tables_dir))), topic, archive(spark, tables_dir))


def merged_month_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly totals of games and broadcasters: the archive up to the end of the topic's first day
    of arrivals, and the topic, read as a stream, from then on."""
    snapshots, root = archive(spark, tables_dir), work_dir(spark, "merged_month_totals")
    day_after = F.date_trunc("day", F.min("timestamp")) + F.expr("INTERVAL 1 DAY")
    cut = topic_messages(spark, tables_dir).agg(F.unix_micros(day_after)).first()[0]
    if cut is None:
        return month_totals(snapshots)
    since = F.timestamp_micros(F.lit(cut))
    live_month_totals(topic_stream(spark, tables_dir), f"{root}/totals", f"{root}/checkpoint", since, DRAIN).awaitTermination()
    return merge_month_totals(month_totals(snapshots.where(F.col("crawl_time") < since)), read_month_totals(spark, f"{root}/totals"))


def lost_snapshot_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the snapshots again that the crawl files hold but no readable message does.

    Crawls from before the oldest message are left out: the topic may have dropped them by age.
    Returns the published rows.
    """
    messages, root = topic_messages(spark, tables_dir), work_dir(spark, "lost_snapshot_replay")
    decoded = decode_messages(messages, keep=(), keys_only=True)
    topic = decoded.where(F.col("reason").isNull()).select("snapshot.stream_id", "snapshot.crawl_time")
    oldest = F.timestamp_micros(F.lit(messages.agg(F.coalesce(F.unix_micros(F.min("timestamp")), F.lit(0))).first()[0]))
    lines = good_snapshots(parse_crawl_lines(crawl_lines(spark, tables_dir)))
    # Stored first, so that what is published and what is returned are the same rows.
    upkeep.lost_snapshots(lines, topic, oldest).write.parquet(f"{root}/lost")
    lost = spark.read.schema(SNAPSHOT_SCHEMA).parquet(f"{root}/lost")
    publish_messages(encode_messages(lost), f"{root}/topic", format="parquet")
    return lost
