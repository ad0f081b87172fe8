"""Platform id lists: text files with one broadcaster id per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.operators.members import members


def read_id_lists(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of the id-list files under ``path`` as (file_name, line)."""
    return spark.read.text(path).select(F.col("_metadata.file_name").alias("file_name"),
                                        F.col("value").alias("line"))


def read_members(spark: SparkSession, path: str) -> DataFrame:
    """The members table (platform, broadcaster_id) straight from the id-list files under
    ``path``: one row per line that is an id, repeats kept, blank and junk lines left out."""
    return members(read_id_lists(spark, path))
