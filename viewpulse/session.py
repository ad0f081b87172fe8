"""Session settings the jobs rely on, and where jobs keep the files they write."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Every time in the data is UTC: pin the session zone so parsing, folder names and
    month keys do not depend on the machine's zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (spark.checkpoint.dir).

    In local mode an unset setting is filled with a fresh temporary folder, since the only
    machine is the one running the driver. On a cluster an unset setting is an error: work
    folders must live on storage that every executor sees.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        base = tempfile.mkdtemp(prefix="viewpulse-")
        spark.conf.set("spark.checkpoint.dir", base)
    if not sc.getCheckpointDir():
        # DataFrame.checkpoint() writes under the context's folder; name it when only the
        # session setting was given.
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run of a job."""
    return f"{shared_dir(spark)}/viewpulse/{name}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
