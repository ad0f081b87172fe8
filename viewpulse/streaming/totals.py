"""Monthly totals kept up to date from the snapshot topic, to be merged with totals of the archive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewpulse.functions.columns import crawl_month
from viewpulse.sources.messages import decode_messages, snapshot_rows
from viewpulse.streaming import with_trigger

TOTAL_KEY = ["crawl_month", "kind", "name"]
TOTALS_SCHEMA = "crawl_month string, kind string, name string, n_snapshots bigint, sum_view bigint"


def month_totals(snapshots: DataFrame) -> DataFrame:
    """Snapshots and viewer sum of each game and each broadcaster name in each month."""
    names = F.inline(F.array(F.struct(F.lit("game").alias("kind"), F.col("game_name").alias("name")),
                             F.struct(F.lit("broadcaster").alias("kind"), F.col("broadcaster_name").alias("name"))))
    return (snapshots.select(crawl_month("crawl_time").alias("crawl_month"), "current_view", names)
            .groupBy(*TOTAL_KEY).agg(F.count(F.lit(1)).alias("n_snapshots"), F.sum("current_view").alias("sum_view")))


def live_month_totals(messages: DataFrame, store_path: str, checkpoint: str, since: Column,
                      trigger: dict | None = None) -> StreamingQuery:
    """Keep the totals of decodable messages with crawl_time at or after ``since``.

    Sums live in the checkpointed state. After each micro-batch the totals that it changed are
    written to a folder named by the batch, which a replayed batch overwrites.
    """
    messages.sparkSession.createDataFrame([], TOTALS_SCHEMA).write.mode("overwrite").parquet(f"{store_path}/batch=-1")

    def publish(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{store_path}/batch={batch_id}")

    rows = snapshot_rows(decode_messages(messages, keep=())).where(F.col("crawl_time") >= since)
    writer = (month_totals(rows).writeStream.outputMode("update").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    return with_trigger(writer, trigger).start()


def read_month_totals(spark: SparkSession, store_path: str) -> DataFrame:
    """The newest totals of each month and name."""
    stored = spark.read.schema(f"{TOTALS_SCHEMA}, batch bigint").parquet(store_path)
    newest = stored.groupBy(*TOTAL_KEY).agg(F.max(F.struct("batch", "n_snapshots", "sum_view")).alias("newest"))
    return newest.select(*TOTAL_KEY, "newest.n_snapshots", "newest.sum_view")


def merge_month_totals(*parts: DataFrame) -> DataFrame:
    """Add up totals of separate sets of snapshots; a sum is null where all of its parts are."""
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows.groupBy(*TOTAL_KEY).agg(F.sum("n_snapshots").alias("n_snapshots"), F.sum("sum_view").alias("sum_view"))
