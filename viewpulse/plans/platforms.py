"""Jobs over the platform id lists: load the members table and count platforms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.operators import members as ops
from viewpulse.operators import reports
from viewpulse.plans.archive_reports import archive
from viewpulse.session import use_utc, work_dir
from viewpulse.sinks.members import load_members, stored_members
from viewpulse.sources.tables import read_table


def id_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "id_lists").select("file_name", "line")


def load_platform_lists(lines: DataFrame, members_path: str, report_dir: str) -> DataFrame:
    """Validate the lists, report junk lines, then replace the members table.

    A failure at any step leaves the old members table as it was. Junk lines (file_name, line) are
    written to ``report_dir``/junk and returned.
    """
    ops.junk_lines(lines).write.mode("overwrite").parquet(f"{report_dir}/junk")
    load_members(ops.members(lines), members_path)
    return lines.sparkSession.read.parquet(f"{report_dir}/junk")


def platform_list_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The members table after loading the three lists."""
    root = work_dir(spark, "platform_list_load")
    load_platform_lists(id_lines(spark, tables_dir), f"{root}/members", f"{root}/load")
    return stored_members(spark, f"{root}/members")


def member_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The members table after loading the same lists twice: equal to one load."""
    root = work_dir(spark, "member_reload")
    lines = id_lines(spark, tables_dir)
    load_platform_lists(lines, f"{root}/members", f"{root}/load1")
    load_platform_lists(lines, f"{root}/members", f"{root}/load2")
    return stored_members(spark, f"{root}/members")


def platform_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.platform_counts(ops.members(id_lines(spark, tables_dir)))


def platform_preference(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.platform_preference(ops.members(id_lines(spark, tables_dir)))


def platform_audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.platform_audience(ops.members(id_lines(spark, tables_dir)), archive(spark, tables_dir))


def table_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.table_counts(archive(spark, tables_dir), ops.members(id_lines(spark, tables_dir)))


def batch_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch run: load the platform lists, then write platform counts, per-game
    broadcaster peaks and the archive leaderboards, in that order. Returns one row per stored
    report with its row count."""
    root = work_dir(spark, "batch_reports")
    load_platform_lists(id_lines(spark, tables_dir), f"{root}/members", f"{root}/load")
    snaps = archive(spark, tables_dir)
    outputs = {
        "platform_counts": ops.platform_counts(stored_members(spark, f"{root}/members")),
        "broadcaster_game_peak": reports.broadcaster_game_peak(snaps),
        "archive_leaderboards": reports.archive_leaderboards(snaps),
    }
    summary = None
    for name, df in outputs.items():
        df.write.mode("overwrite").parquet(f"{root}/{name}")
        part = spark.read.parquet(f"{root}/{name}").agg(F.count(F.lit(1)).alias("n_rows")) \
            .select(F.lit(name).alias("report"), "n_rows")
        summary = part if summary is None else summary.unionByName(part)
    return summary
