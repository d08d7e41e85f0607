"""Streaming jobs: the routing-request feed monitor."""

from geoweave.streaming.request_feed import (
    fold_daily_counts,
    partial_daily_counts,
    read_partials,
    request_stream,
    start_feed_monitor,
)

__all__ = [
    "fold_daily_counts",
    "partial_daily_counts",
    "read_partials",
    "request_stream",
    "start_feed_monitor",
]
