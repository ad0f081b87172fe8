"""Publish snapshot rows to the snapshot topic, one JSON message per row."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.functions.messages import encode_snapshot

TOPIC = "live_snapshots"


def encode_messages(df: DataFrame) -> DataFrame:
    """Adds ``value``: the row's non-null snapshot fields as one JSON object."""
    return df.withColumn("value", encode_snapshot())


def next_offset(spark: SparkSession, path: str, format: str) -> int:
    """The first offset after those stored in a topic folder; 0 if there is none yet."""
    try:
        last = spark.read.schema("offset bigint").format(format).load(path).agg(F.max("offset")).first()[0]
    except AnalysisException as fault:
        if fault.getCondition() != "PATH_NOT_FOUND":
            raise
        last = None
    return 0 if last is None else last + 1


def publish_messages(df: DataFrame, path: str | None = None, format: str = "kafka",
                     topic: str = TOPIC, **options) -> None:
    """Send every row of ``df`` (which must have a ``value`` column) as one message.

    With ``format='kafka'`` the rows go to the broker named in the options. Any other format
    appends topic-shaped files to ``path`` (partition, offset, timestamp, timestampType,
    topic, key, value), which the topic reader can consume as a stream: partition is the
    writing task and offset a position unique within the topic, after those of earlier publishes.
    """
    if format == "kafka":
        options.setdefault("topic", topic)
        df.select(F.col("value").cast("binary").alias("value")).write.format("kafka").options(**options).save()
        return
    (df.select(F.spark_partition_id().alias("partition"),
               (F.monotonically_increasing_id() + next_offset(df.sparkSession, path, format)).alias("offset"),
               F.current_timestamp().alias("timestamp"),
               F.lit(0).alias("timestampType"),
               F.lit(topic).alias("topic"),
               F.lit(None).cast("binary").alias("key"),
               F.col("value").cast("binary").alias("value"))
     .write.mode("append").format(format).options(**options).save(path))
