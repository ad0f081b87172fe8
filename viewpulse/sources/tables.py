"""Stored tables laid out as one Parquet dataset per table: ``<tables_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewpulse.schemas import ARCHIVE_COLUMNS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_archive(spark: SparkSession, path: str | None = None, format: str = "parquet", **options) -> DataFrame:
    """The snapshot archive: the store's doc_id and the 16 snapshot fields, plus crawl_date
    when the archive is partitioned by it (the newest-crawl filters then prune by day). Only
    the columns a query uses are read from a columnar format. An archive in a document store or
    database is read by naming its connector in ``format`` and the connector's ``options``."""
    df = spark.read.format(format).options(**options).load(path)
    return df.select(*ARCHIVE_COLUMNS, *(["crawl_date"] if "crawl_date" in df.columns else []))
