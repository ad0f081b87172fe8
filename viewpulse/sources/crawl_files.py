"""Crawl files: headerless, tab-separated lines of 15 snapshot fields, named by crawl time.

Lines are split and typed with native expressions instead of a CSV reader: tabs alone separate
fields (quotes, commas and backslashes are ordinary text), every line is checked, and a line
that fails is kept with the first reason it fails rather than silently nulled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewpulse.functions.columns import crawl_time_from_name, null_if_sentinel
from viewpulse.schemas import LINE_FIELDS, SNAPSHOT_COLUMNS
from viewpulse.session import shared_dir

INTEGER_PATTERN = r"^-?[0-9]+\z"
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
LINE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ssXXX"

# Reasons a line is quarantined, in the order they are checked.
REJECT_REASONS = ["no_time", "field_count", "bad_value", "missing_key"]


def read_crawl_lines(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Raw lines of the crawl files under ``path`` as (file_name, line); with ``streaming``,
    files are picked up as they land in the folder."""
    reader = spark.readStream if streaming else spark.read
    return reader.text(path).select(F.col("_metadata.file_name").alias("file_name"),
                                    F.col("value").alias("line"))


def read_snapshots(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Typed snapshot rows of the crawl files under ``path`` (bad lines left out; see
    ``rejected_lines`` for them)."""
    return good_snapshots(parse_crawl_lines(read_crawl_lines(spark, path, streaming)))


def _typed(value: Column, dtype: T.DataType) -> Column:
    """The field converted to its type; null when it is null or does not parse."""
    if isinstance(dtype, T.LongType):
        return F.when(value.rlike(INTEGER_PATTERN), value.try_cast("bigint"))
    if isinstance(dtype, T.DoubleType):
        return F.when(value.rlike(DECIMAL_PATTERN), value.try_cast("double"))
    if isinstance(dtype, T.TimestampType):
        return F.when(value.rlike(TIME_PATTERN), F.try_to_timestamp(value, F.lit(LINE_TIME_FORMAT)))
    return value


def parse_crawl_lines(lines: DataFrame) -> DataFrame:
    """Parse (file_name, line) rows.

    Output: file_name, line (without a trailing carriage return), blank, reason, then the 16
    snapshot columns. ``reason`` is null for a good line, else the first failing check:
    'no_time' (the file name carries no real crawl time), 'field_count' (not exactly 15
    fields), 'bad_value' (a typed field does not parse) or 'missing_key' (no stream_id).
    An empty field or exactly '-1' is null, in text fields too.

    The line is split once into an array of values; typed columns and checks then read that
    array, so no expression repeats the split. The parsed row then passes through a one-row
    ``inline``: a filter on the result (good rows, rejects) is evaluated on the parsed columns
    instead of being pushed below the parse, where the optimizer would inline the whole parse
    into the filter expression.
    """
    text = lines.select("file_name", F.regexp_replace(F.col("line"), r"\r\z", "").alias("line"))
    split = text.select(
        "file_name", "line",
        crawl_time_from_name(F.col("file_name")).alias("crawl_time"),
        F.transform(F.split(F.col("line"), "\t", -1), null_if_sentinel).alias("_values"))
    typed = split.select(
        "file_name", "line", "crawl_time", "_values",
        *[_typed(F.get(F.col("_values"), i), dt).alias(name) for i, (name, dt) in enumerate(LINE_FIELDS)])
    parses = reduce(lambda a, b: a & b, [
        F.get(F.col("_values"), i).isNull() | F.col(name).isNotNull()
        for i, (name, dt) in enumerate(LINE_FIELDS) if not isinstance(dt, T.StringType)])
    reason = (F.when(F.col("crawl_time").isNull(), F.lit("no_time"))
              .when(F.size(F.col("_values")) != len(LINE_FIELDS), F.lit("field_count"))
              .when(~parses, F.lit("bad_value"))
              .when(F.col("stream_id").isNull(), F.lit("missing_key")))
    parsed = typed.select("file_name", "line", F.col("line").rlike(r"^[ \t]*$").alias("blank"),
                          reason.alias("reason"), *SNAPSHOT_COLUMNS)
    return parsed.select(F.inline(F.array(F.struct(*parsed.columns))))


def materialized_parse(lines: DataFrame) -> DataFrame:
    """``parse_crawl_lines`` stored once (reliable checkpoint), so that the good rows, the
    quarantine and any further use all read one parse of each line."""
    shared_dir(lines.sparkSession)
    return parse_crawl_lines(lines).checkpoint(eager=True)


def good_snapshots(parsed: DataFrame) -> DataFrame:
    """Typed snapshot rows of the good lines; repeated lines and copied files repeat rows."""
    return parsed.where(~F.col("blank") & F.col("reason").isNull()).select(*SNAPSHOT_COLUMNS)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """The quarantine: every non-blank line that is not good, with its file and reason."""
    return parsed.where(~F.col("blank") & F.col("reason").isNotNull()).select("file_name", "line", "reason")


def crawl_times_of_files(lines: DataFrame) -> DataFrame:
    """One row per distinct file name with the crawl time its name encodes (or null)."""
    names = lines.select("file_name").distinct()
    return names.select("file_name", crawl_time_from_name(F.col("file_name")).alias("crawl_time"))


def split_rejects(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good snapshot rows, quarantined lines) of parsed crawl lines."""
    return good_snapshots(parsed), rejected_lines(parsed)
