"""The members table: (platform, broadcaster_id), one folder per load.

A load writes all of its rows to a folder of its own and is listed in ``loads`` only when that is
done. Readers take the newest listed load, so a load that fails at any point changes nothing.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.schemas import MEMBER_SCHEMA


def load_members(members_df: DataFrame, path: str) -> None:
    """Replace the members table with ``members_df``; a second load leaves the same content,
    never a copy appended to the first."""
    load, spark = time.time_ns(), members_df.sparkSession
    # Range partitioning spreads the large 'all' list over several writers, each writing to
    # one or two platform folders.
    (members_df.select(*MEMBER_SCHEMA.names).repartitionByRange("platform", "broadcaster_id")
     .write.partitionBy("platform").parquet(f"{path}/rows/{load}"))
    spark.range(1).select(F.lit(load).alias("load")).write.mode("append").parquet(f"{path}/loads")


def stored_members(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the newest complete load."""
    load = spark.read.schema("load bigint").parquet(f"{path}/loads").agg(F.max("load")).first()[0]
    return spark.read.schema(MEMBER_SCHEMA).parquet(f"{path}/rows/{load}").select(*MEMBER_SCHEMA.names)
