"""Reusable DataFrame operators."""

from encore.operators.latest import earliest_per_key, latest_per_key
from encore.operators.merge import (
    change_rows,
    clean_export,
    clean_feed,
    merge_orders,
)
from encore.operators.skew import count_later_points, hot_keys, lookup_join
from encore.operators.ticks import bucket_counts, trailing_counts

__all__ = [
    "bucket_counts",
    "change_rows",
    "clean_export",
    "clean_feed",
    "count_later_points",
    "earliest_per_key",
    "hot_keys",
    "latest_per_key",
    "lookup_join",
    "merge_orders",
    "trailing_counts",
]
