"""Schemas, declared once and shared by batch and streaming code."""

from pyspark.sql import types as T

# The 16 snapshot fields in crawl-file order (crawl_time last, taken from the file name).
SNAPSHOT_FIELDS = [
    ("stream_id", T.StringType()),
    ("current_view", T.LongType()),
    ("stream_created_time", T.TimestampType()),
    ("game_name", T.StringType()),
    ("broadcaster_id", T.LongType()),
    ("broadcaster_name", T.StringType()),
    ("delay_settings", T.StringType()),
    ("follower_number", T.LongType()),
    ("partner_status", T.StringType()),
    ("broadcaster_language", T.StringType()),
    ("total_view_broadcaster", T.LongType()),
    ("language", T.StringType()),
    ("broadcaster_created_time", T.TimestampType()),
    ("playback_bitrate", T.DoubleType()),
    ("source_resolution", T.StringType()),
    ("crawl_time", T.TimestampType()),
]

SNAPSHOT_COLUMNS = [name for name, _ in SNAPSHOT_FIELDS]
SNAPSHOT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in SNAPSHOT_FIELDS])

# The 15 fields of one crawl-file line (no crawl_time).
LINE_FIELDS = SNAPSHOT_FIELDS[:-1]

# Archive documents carry the store's id in front of the snapshot fields.
ARCHIVE_COLUMNS = ["doc_id", *SNAPSHOT_COLUMNS]

# Source columns of the snapshot topic, as a Kafka-compatible reader delivers them.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
    T.StructField("topic", T.StringType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

# Archived snapshots: the decoded fields, the crawl day partition and the source position.
ARCHIVE_STREAM_COLUMNS = [*SNAPSHOT_COLUMNS, "crawl_date", "partition", "offset"]

# Feed files: headerless CSV columns, with crawl_time kept in the folder name.
VIEW_FEED_COLUMNS = ["stream_id", "game_name", "current_view", "stream_created_time"]
GAME_FEED_COLUMNS = ["game_name"]
RATIO_FEED_COLUMNS = ["stream_id", "game_name", "current_view", "broadcaster_id", "broadcaster_name",
                      "follower_number", "view_percentage"]
FEED_COLUMNS = {"view": VIEW_FEED_COLUMNS, "game": GAME_FEED_COLUMNS, "ratio": RATIO_FEED_COLUMNS}

# Column types of every ranking, and the flat union that stores all four rankings side by side.
RANKING_FIELDS = [
    ("ranking", T.StringType()),
    ("crawl_time", T.TimestampType()),
    ("rank", T.LongType()),
    ("stream_id", T.StringType()),
    ("game_name", T.StringType()),
    ("current_view", T.LongType()),
    ("sum_view", T.LongType()),
    ("n_snapshots", T.LongType()),
    ("average", T.DoubleType()),
    ("n_streams", T.LongType()),
    ("broadcaster_id", T.LongType()),
    ("broadcaster_name", T.StringType()),
    ("follower_number", T.LongType()),
    ("view_percentage", T.DoubleType()),
]
RANKING_COLUMNS = [n for n, _ in RANKING_FIELDS]
RANKING_TYPES = dict(RANKING_FIELDS)

# Columns of each ranking other than crawl_time, in output order.
RANKING_ITEM_COLUMNS = {
    "current_view": ["rank", "stream_id", "game_name", "current_view"],
    "mean_view": ["stream_id", "game_name", "sum_view", "n_snapshots", "average", "rank"],
    "trending_games": ["game_name", "n_streams", "rank"],
    "view_percentage": ["rank", "stream_id", "game_name", "current_view", "broadcaster_id",
                        "broadcaster_name", "follower_number", "view_percentage"],
}
RANKING_NAMES = list(RANKING_ITEM_COLUMNS)

MEMBER_SCHEMA = T.StructType([
    T.StructField("platform", T.StringType()),
    T.StructField("broadcaster_id", T.LongType()),
])
