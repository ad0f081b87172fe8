"""Crawl-file ingest: raw lines -> typed snapshot rows, a quarantine of bad lines, and one
JSON message per good row on the snapshot topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewpulse.session import use_utc, work_dir
from viewpulse.sinks.messages import encode_messages, publish_messages
from viewpulse.sources.crawl_files import (
    crawl_times_of_files,
    good_snapshots,
    materialized_parse,
    parse_crawl_lines,
    rejected_lines,
)
from viewpulse.sources.tables import read_table


def crawl_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "crawl_lines").select("file_name", "line")


def ingest_crawl_lines(lines: DataFrame, topic_path: str, quarantine_path: str,
                       topic_format: str = "parquet", **topic_options) -> DataFrame:
    """Quarantine bad lines (file, line, reason), then publish every good row once.

    Bad lines and bad file names never stop the job; they are written to the quarantine.
    Returns the parsed lines, stored once, for further use.
    """
    parsed = materialized_parse(lines)
    rejected_lines(parsed).write.mode("append").parquet(quarantine_path)
    publish_messages(encode_messages(good_snapshots(parsed)), topic_path, format=topic_format, **topic_options)
    return parsed


def crawl_file_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed snapshot rows of the good crawl lines, after quarantining and publishing."""
    root = work_dir(spark, "crawl_file_ingest")
    parsed = ingest_crawl_lines(crawl_lines(spark, tables_dir), f"{root}/topic", f"{root}/quarantine")
    return good_snapshots(parsed)


def crawl_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-blank crawl line that cannot become a snapshot row, with its reason."""
    return rejected_lines(parse_crawl_lines(crawl_lines(spark, tables_dir)))


def crawl_time_from_file_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The crawl time each crawl file's name encodes."""
    return crawl_times_of_files(crawl_lines(spark, tables_dir))
