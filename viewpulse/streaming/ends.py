"""Broadcasts that have ended, kept up to date from the snapshot topic.

A broadcast has ended once no crawl of the last hour saw it, by the newest crawl in the topic rather than
the clock. Late messages count in full: they may lengthen a broadcast that was reported as ended, or show
that it still runs. No watermark drops them, so the state keeps one small row per broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewpulse.sources.messages import decode_messages, snapshot_rows
from viewpulse.streaming import with_trigger

LIFE_COLUMNS = ["broadcaster_id", "first_crawl", "last_crawl", "n_crawls", "peak_view", "last_game"]
LIFE_SCHEMA = "stream_id string, broadcaster_id bigint, first_crawl timestamp, last_crawl timestamp, n_crawls bigint, peak_view bigint, last_game string"


def broadcast_lives(snapshots: DataFrame) -> DataFrame:
    """Each broadcast so far. The broadcaster and game are the least ones named in its last crawl."""

    def in_last_crawl(column: str) -> Column:
        newest_first = -F.unix_micros("crawl_time")
        return F.min(F.struct(newest_first.alias("order"), F.col(column).isNull().alias("missing"), F.col(column).alias("value")))["value"]

    return snapshots.groupBy("stream_id").agg(
        in_last_crawl("broadcaster_id").alias("broadcaster_id"), F.min("crawl_time").alias("first_crawl"), F.max("crawl_time").alias("last_crawl"),
        F.size(F.collect_set("crawl_time")).cast("bigint").alias("n_crawls"), F.max("current_view").alias("peak_view"), in_last_crawl("game_name").alias("last_game"))


def live_broadcasts(messages: DataFrame, store_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Follow every broadcast of the topic. After each micro-batch the broadcasts that it changed are
    written to a folder named by the batch, which a replayed batch overwrites."""
    messages.sparkSession.createDataFrame([], LIFE_SCHEMA).write.mode("overwrite").parquet(f"{store_path}/batch=-1")

    def publish(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{store_path}/batch={batch_id}")

    lives = broadcast_lives(snapshot_rows(decode_messages(messages, keep=())))
    writer = lives.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def ended_broadcasts(spark: SparkSession, store_path: str, unseen: str = "1 hour") -> DataFrame:
    """The broadcasts that have ended by the messages read so far; may be asked while the stream runs."""
    stored = spark.read.schema(f"{LIFE_SCHEMA}, batch bigint").parquet(store_path)
    newest = stored.groupBy("stream_id").agg(F.max_by(F.struct(*LIFE_COLUMNS), "batch").alias("life")).select("stream_id", "life.*")
    last_chance = stored.agg(F.max("last_crawl") - F.expr(f"INTERVAL {unseen}")).scalar()
    return newest.where(F.col("last_crawl") <= last_chance)
