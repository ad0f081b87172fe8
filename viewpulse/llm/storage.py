"""Intermediate tables of corpus jobs, and filters by lists of keys."""

from __future__ import annotations

from pyspark.sql import DataFrame

from viewpulse.functions.broadcast import broadcast_if_small
from viewpulse.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written to a new table in the cluster's shared folder, which ends their lineage."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def drop_keys(documents: DataFrame, rejected: DataFrame, key: str = "doc_id") -> DataFrame:
    """Documents whose key is not among ``rejected``; null keys stay. The list is stored first, so
    that it is made once, and broadcast if it is small: texts then stay where they are."""
    keys = stored(rejected.select(key).distinct(), "rejected")
    return documents.join(broadcast_if_small(keys), key, "left_anti").select(documents.columns)
