"""Upkeep of the archive: one row per snapshot, and an audit of what was lost on the way to it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.schemas import ARCHIVE_COLUMNS, SNAPSHOT_COLUMNS

SNAPSHOT_KEY = ["stream_id", "crawl_time"]


def newest_deliveries(archive: DataFrame) -> DataFrame:
    """Each snapshot once, with its UTC crawl_date. Of several deliveries the one with the greatest
    doc_id, which begins with the arrival time, stays whole."""
    newest_first = Window.partitionBy(*SNAPSHOT_KEY).orderBy(F.col("doc_id").desc())
    # Dealt out first, or each task would sort all that it reads of a file, which is far larger than its part.
    return (archive.repartition(*SNAPSHOT_KEY).withColumn("delivery", F.row_number().over(newest_first)).where("delivery = 1")
            .select(*ARCHIVE_COLUMNS, F.to_date("crawl_time").alias("crawl_date")))


def delivery_audit(files: DataFrame, topic: DataFrame, archive: DataFrame) -> DataFrame:
    """For each crawl in the crawl files: its snapshots in each store, those lost between stores, and
    rows that the archive holds beyond one per snapshot.

    The three inputs are snapshot rows. They are counted per snapshot in one pass, without joins.
    """
    stores = {"file": files, "topic": topic, "archive": archive}
    rows = reduce(DataFrame.unionByName, [
        df.select(*SNAPSHOT_KEY, *[F.lit(int(name == store)).alias(name) for name in stores])
        for store, df in stores.items()])
    snapshots = rows.groupBy(*SNAPSHOT_KEY).agg(*[F.sum(name).alias(name) for name in stores])
    held = {name: F.col(name) > 0 for name in stores}
    return (snapshots.groupBy("crawl_time")
            .agg(*[F.count_if(held[name]).alias(f"n_{name}") for name in stores],
                 F.count_if(held["file"] & ~held["topic"]).alias("lost_before_topic"),
                 F.count_if(held["topic"] & ~held["archive"]).alias("lost_before_archive"),
                 (F.sum("archive") - F.count_if(held["archive"])).alias("n_repeated"))
            .where("n_file > 0"))


def lost_snapshots(lines: DataFrame, topic: DataFrame, since: Column) -> DataFrame:
    """Rows of ``lines`` from ``since`` on whose stream and crawl no row of ``topic`` has, each once."""
    return lines.where(F.col("crawl_time") >= since).join(topic, ["stream_id", "crawl_time"], "left_anti").select(*SNAPSHOT_COLUMNS).distinct()
