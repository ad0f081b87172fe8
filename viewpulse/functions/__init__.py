"""Column expressions shared by the jobs: parsing, ratios, JSON codecs and ranking."""

from viewpulse.functions.broadcast import broadcast_if_small
from viewpulse.functions.columns import (
    crawl_month,
    crawl_time_from_name,
    null_if_sentinel,
    ratio,
)
from viewpulse.functions.messages import decode_snapshot, encode_snapshot, message_status
from viewpulse.functions.ranking import rank_rows

__all__ = [
    "broadcast_if_small",
    "crawl_month",
    "crawl_time_from_name",
    "decode_snapshot",
    "encode_snapshot",
    "message_status",
    "null_if_sentinel",
    "rank_rows",
    "ratio",
]
