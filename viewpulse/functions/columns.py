"""Scalar column expressions. All are native Spark expressions, so they stay inside
whole-stage code generation and need no Python at run time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Crawl files are named like 'all-2025-03-01-23-45-00.txt': the crawl time sits at fixed positions.
CRAWL_FILE_NAME_PATTERN = r"^.{4}(\d{4}-\d\d-\d\d).(\d\d).(\d\d).(\d\d).*$"
CRAWL_FILE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ssXXX"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def crawl_time_from_name(name: str | Column) -> Column:
    """UTC crawl time encoded at fixed positions of a crawl file name.

    Null when the name does not match the pattern or the digits name no real instant
    (for example a 30th of February or hour 24). Anything after the seconds is ignored.
    """
    name = _col(name)
    stamp = F.regexp_replace(name, CRAWL_FILE_NAME_PATTERN, "$1T$2:$3:$4Z")
    return F.when(name.rlike(CRAWL_FILE_NAME_PATTERN),
                  F.try_to_timestamp(stamp, F.lit(CRAWL_FILE_TIME_FORMAT)))


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """Floating-point numerator / denominator; null when either side is null or the
    denominator is zero (viewers per follower, viewer sum per snapshot)."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def null_if_sentinel(value: str | Column) -> Column:
    """Crawl files write nothing or -1 for a missing value, in text fields too."""
    value = _col(value)
    return F.when((value != F.lit("")) & (value != F.lit("-1")), value)


def crawl_month(ts: str | Column) -> Column:
    """Calendar month of a UTC time as 'yyyy-MM'."""
    return F.date_format(_col(ts), "yyyy-MM")
