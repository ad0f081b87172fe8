"""Jobs over the snapshot archive: live rankings at the newest crawl, their per-crawl
histories, archive reports, filters and feed projections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewpulse.operators import audience, broadcasts, channels, histories, influence, rankings, reports, similarity, snapshots, summaries
from viewpulse.session import use_utc, work_dir
from viewpulse.sources.tables import read_archive, table_path


def archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_archive(spark, table_path(tables_dir, "archive"))


# Rankings of the newest crawl.
def current_view_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.current_view_ranking(archive(spark, tables_dir))


def mean_view_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.mean_view_ranking(archive(spark, tables_dir))


def trending_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.trending_games(archive(spark, tables_dir))


def view_percentage_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.view_percentage_ranking(archive(spark, tables_dir))


# The same rankings at every crawl.
def current_view_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return histories.current_view_history(archive(spark, tables_dir))


def mean_view_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return histories.mean_view_history(archive(spark, tables_dir))


def trending_games_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return histories.trending_games_history(archive(spark, tables_dir))


def view_percentage_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return histories.view_percentage_history(archive(spark, tables_dir))


# Archive reports.
def broadcaster_game_peak(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.broadcaster_game_peak(archive(spark, tables_dir))


def favourite_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.favourite_games(archive(spark, tables_dir))


def top_games_by_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_games_by_snapshots(archive(spark, tables_dir))


def top_games_by_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_games_by_views(archive(spark, tables_dir))


def top_broadcasters_by_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_broadcasters_by_views(archive(spark, tables_dir))


def monthly_top_games_by_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_top_games_by_snapshots(archive(spark, tables_dir))


def monthly_top_games_by_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_top_games_by_views(archive(spark, tables_dir))


def monthly_top_broadcasters_by_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_top_broadcasters_by_views(archive(spark, tables_dir))


def archive_leaderboards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.archive_leaderboards(archive(spark, tables_dir))


def approx_distinct_streams_per_game(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_distinct_streams_per_game(archive(spark, tables_dir))


def broadcast_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return broadcasts.broadcast_report(archive(spark, tables_dir))


def game_switches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return broadcasts.game_switches(archive(spark, tables_dir))


def follower_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return broadcasts.follower_growth(archive(spark, tables_dir))


def rising_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audience.rising_games(archive(spark, tables_dir))


def audience_day_before(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audience.audience_day_before(archive(spark, tables_dir))


def audience_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audience.audience_cube(archive(spark, tables_dir))


def crawl_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audience.crawl_completeness(archive(spark, tables_dir))


def channel_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return channels.channel_names(archive(spark, tables_dir))


def shared_broadcasters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return channels.shared_broadcasters(archive(spark, tables_dir))


def similar_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similarity.similar_channels(archive(spark, tables_dir))


def game_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return influence.game_influence(broadcasts.game_switches(archive(spark, tables_dir)))


# Reports from stored summaries of each day.
def stored_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summaries of all days of the archive, stored and read again."""
    path, made = work_dir(spark, "day_summaries"), summaries.day_summaries(archive(spark, tables_dir))
    made.write.parquet(path)
    return spark.read.schema(made.schema).parquet(path)


def distinct_streams_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.distinct_by_period(stored_summaries(spark, tables_dir))


def viewer_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.quantiles_by_month(stored_summaries(spark, tables_dir))


# Filters and projections.
def latest_crawl(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshots.latest_crawl(archive(spark, tables_dir))


def latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshots.latest_snapshot(archive(spark, tables_dir))


def trailing_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshots.trailing(archive(spark, tables_dir), hours=24)


def first_crawls(spark: SparkSession, tables_dir: str, n: int = 7) -> DataFrame:
    return snapshots.first_crawls(archive(spark, tables_dir), n)


def view_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshots.view_feed(archive(spark, tables_dir))


def game_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshots.game_feed(archive(spark, tables_dir))


def ratio_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshots.ratio_feed(archive(spark, tables_dir))
