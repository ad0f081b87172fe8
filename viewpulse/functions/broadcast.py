"""Broadcast only what is measured to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count we ship to every executor for a join (crawl-time sets: one row per crawl).
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast join when ``df`` has at most ``max_rows`` rows; otherwise leave the
    join to the planner (a shuffle join, re-planned at run time by adaptive execution).

    Counting runs a job, so use this on narrow, already-reduced frames such as sets of crawl times.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df
