"""Platform membership: which broadcasters stream from PS4, Xbox or PC.

Three id lists are kept: 'all' known channels and the two console lists. PC is not a list of
its own; it is derived as all - ps4 - xbox by counts, so an id on both consoles is subtracted
twice and the figure can be negative. Repeated ids count as often as they appear.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PLATFORMS = ["all", "ps4", "xbox"]


def parse_id_lines(lines: DataFrame) -> DataFrame:
    """Classify raw id-list lines (file_name, line).

    The list name is the file name's text before its first underscore. After removing spaces,
    tabs and carriage returns at both ends, a non-negative integer is a member, empty text is a
    blank line and anything else is junk. Adds platform, status and broadcaster_id.
    """
    base = F.regexp_extract(F.col("file_name"), r"([^/\\]*)$", 1)
    trimmed = F.regexp_replace(F.col("line"), r"^[ \t\r]+|[ \t\r]+$", "")
    as_id = trimmed.try_cast("bigint")
    status = (F.when(trimmed == "", F.lit("blank"))
              .when(trimmed.rlike(r"^[0-9]+$") & as_id.isNotNull(), F.lit("member"))
              .otherwise(F.lit("junk")))
    return lines.select("file_name", "line",
                        F.substring_index(base, "_", 1).alias("platform"),
                        status.alias("status"),
                        F.when(status == "member", as_id).alias("broadcaster_id"))


def members(lines: DataFrame) -> DataFrame:
    """The members table: one (platform, broadcaster_id) row per counted line."""
    return parse_id_lines(lines).where(F.col("status") == "member").select("platform", "broadcaster_id")


def junk_lines(lines: DataFrame) -> DataFrame:
    """Lines that are neither blank nor an id, with their file, to report to the list owner."""
    return parse_id_lines(lines).where(F.col("status") == "junk").select("file_name", "line")


def platform_counts(members_df: DataFrame) -> DataFrame:
    """One row: members per list and pc = all - ps4 - xbox (zeros for empty input)."""
    counts = members_df.agg(*[F.count_if(F.col("platform") == p).alias(f"{p}_broadcaster") for p in PLATFORMS])
    return counts.withColumn(
        "pc_broadcaster", F.col("all_broadcaster") - F.col("ps4_broadcaster") - F.col("xbox_broadcaster"))


def platform_audience(members_df: DataFrame, archive: DataFrame) -> DataFrame:
    """PS4, Xbox and PC ranked by the viewers of their broadcasters, summed over the archive.

    An id is on a list or not, however often it is listed. One on both console lists counts in full
    for each; PC has the ids of 'all' that are on neither. The archive is summed up per broadcaster
    before the join.
    """
    listed = members_df.groupBy("broadcaster_id").agg(*[F.bool_or(F.col("platform") == p).alias(p) for p in PLATFORMS])
    audience = archive.groupBy("broadcaster_id").agg(F.sum("current_view").alias("views"))
    on = {"ps4": F.col("ps4"), "xbox": F.col("xbox"), "pc": F.col("all") & ~F.col("ps4") & ~F.col("xbox")}
    sums = listed.join(audience, "broadcaster_id").agg(
        *[F.coalesce(F.sum(F.when(holds, F.col("views"))), F.lit(0)).alias(p) for p, holds in on.items()])
    long = sums.select(F.inline(F.array(*[F.struct(F.lit(p).alias("platform"), F.col(p).alias("sum_view")) for p in on])))
    # Three rows: a single-partition window is the whole ranking.
    w = Window.orderBy(F.col("sum_view").desc(), F.col("platform").asc())
    return long.withColumn("rank", F.row_number().over(w).cast("bigint"))


def platform_preference(members_df: DataFrame) -> DataFrame:
    """PS4, Xbox and PC ranked by broadcaster count (ties by platform name); rank 1 is the
    preferred platform."""
    counts = platform_counts(members_df)
    long = counts.select(F.inline(F.array(
        F.struct(F.lit("ps4").alias("platform"), F.col("ps4_broadcaster").alias("n_broadcasters")),
        F.struct(F.lit("xbox").alias("platform"), F.col("xbox_broadcaster").alias("n_broadcasters")),
        F.struct(F.lit("pc").alias("platform"), F.col("pc_broadcaster").alias("n_broadcasters")))))
    # Three rows: a single-partition window is the whole ranking.
    w = Window.orderBy(F.col("n_broadcasters").desc(), F.col("platform").asc())
    return long.withColumn("rank", F.row_number().over(w).cast("bigint"))


def table_counts(archive: DataFrame, members_df: DataFrame) -> DataFrame:
    """Row count of each stored collection: the archive and the three platform lists."""
    archive_rows = archive.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit("archive").alias("table_name"), "n_rows")
    lists = platform_counts(members_df).select(F.inline(F.array(*[
        F.struct(F.lit(p).alias("table_name"), F.col(f"{p}_broadcaster").alias("n_rows")) for p in PLATFORMS])))
    return archive_rows.unionByName(lists)
