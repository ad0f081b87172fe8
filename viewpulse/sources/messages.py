"""The snapshot topic.

In production the topic is read with Spark's Kafka source (``format='kafka'`` plus
``kafka.bootstrap.servers`` and ``subscribe`` options; the connector package must be on the
classpath). Any file format holding the same columns (partition, offset, timestamp,
timestampType, topic, key, value) can stand in for it, which is how the jobs run without a
broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.functions.messages import KEY_SCHEMA, decode_snapshot, message_status
from viewpulse.schemas import ARCHIVE_STREAM_COLUMNS, MESSAGE_SCHEMA, SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA


def as_glob(path: str) -> str:
    """The same path written as a glob that matches only itself.

    Spark's file stream source requires a folder unless the path is a glob; a one-character
    class on the last letter lets a stream read a table stored as a single file, too.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_messages(spark: SparkSession, path: str | None = None, format: str = "kafka",
                  streaming: bool = True, **options) -> DataFrame:
    """Subscribe to (or, with ``streaming=False``, scan) the snapshot topic.

    For Kafka, reading starts at the earliest retained offset unless ``startingOffsets`` says
    otherwise, so consumers need not be started before the producer.
    """
    reader = spark.readStream if streaming else spark.read
    if format == "kafka":
        options.setdefault("startingOffsets", "earliest")
        return reader.format("kafka").options(**options).load()
    return reader.schema(MESSAGE_SCHEMA).format(format).options(**options).load(path)


def decode_messages(raw: DataFrame, keep: tuple[str, ...] = ("partition", "offset", "timestamp"),
                    keys_only: bool = False) -> DataFrame:
    """``keep`` columns of the topic plus ``text`` (value as UTF-8), ``snapshot`` (the decoded
    struct) and ``reason`` (null when the message can be archived).

    The decoded row passes through a one-row ``inline`` so that filters on ``reason`` read the
    decoded columns; pushed below the decoding, each filter would parse the JSON again. Only
    ``keep`` and ``value`` are read from the source. ``keys_only`` decodes just stream_id and
    crawl_time, which is all that deciding rejects needs.
    """
    text = raw.select(*keep, F.col("value").cast("string").alias("text"))
    schema = KEY_SCHEMA if keys_only else SNAPSHOT_SCHEMA
    parsed = text.withColumn("snapshot", decode_snapshot(F.col("text"), schema))
    parsed = parsed.select(F.inline(F.array(F.struct(*parsed.columns))))
    decoded = (parsed.withColumn("reason", message_status(F.col("snapshot"))))
    return decoded.select(F.inline(F.array(F.struct(*decoded.columns))))


def archive_rows(decoded: DataFrame) -> DataFrame:
    """Decodable messages as archive rows: the 16 fields, the UTC crawl day and the source
    position. Nothing is filtered or de-duplicated."""
    return (decoded.where(F.col("reason").isNull())
            .select(*[F.col("snapshot")[c].alias(c) for c in SNAPSHOT_COLUMNS],
                    "partition", "offset")
            .withColumn("crawl_date", F.to_date("crawl_time"))
            .select(*ARCHIVE_STREAM_COLUMNS))


def snapshot_rows(decoded: DataFrame) -> DataFrame:
    """Decodable messages as plain snapshot rows."""
    return (decoded.where(F.col("reason").isNull())
            .select(*[F.col("snapshot")[c].alias(c) for c in SNAPSHOT_COLUMNS]))


def rejected_messages(decoded: DataFrame) -> DataFrame:
    """Messages that cannot be archived, with position, arrival time, text and reason."""
    return (decoded.where(F.col("reason").isNotNull())
            .select("partition", "offset", "timestamp", "text", "reason"))
