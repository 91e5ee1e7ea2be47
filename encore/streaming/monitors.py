"""Streaming daily activity of the change feed.

A chain of event-time stateful operators in append mode: changes are deduplicated by id within the watermark, rolled up
per (day, order), then per day. Each day is emitted once, when the watermark shows that no more rows can change it. The
allowed lateness is a parameter (at least the feed's worst landing delay).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.columns import CANCELED, DELIVERED

LATENESS = "7 days"
CREATED = "created"


def daily_activity_stream(feed: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Stream of per-day change activity, each day emitted once it is closed."""
    # Clock rows stay in: a filter on them would be pushed below the watermark
    # into the scan and the clock would never move. They count no change.
    watched = feed.withWatermark("updated_at", lateness)
    changes = watched.dropDuplicatesWithinWatermark(["update_id"])
    per_order = changes.groupBy(F.window("updated_at", "1 day").alias("day"), "order_id").agg(
        F.count("update_id").alias("_changes"),
        F.max((F.col("order_status") == F.lit(CREATED)).cast("int")).alias("_new"),
        F.max((F.col("order_status") == F.lit(DELIVERED)).cast("int")).alias("_delivered"),
        F.max((F.col("order_status") == F.lit(CANCELED)).cast("int")).alias("_canceled"),
    )
    known = F.col("order_id").isNotNull()
    per_day = per_order.groupBy(F.window(F.window_time("day"), "1 day").alias("span")).agg(
        F.sum("_changes").cast("long").alias("changes"),
        F.count("order_id").alias("orders"),
        F.count(F.when(known & (F.col("_new") == 1), F.lit(1))).alias("new_orders"),
        F.count(F.when(known & (F.col("_delivered") == 1), F.lit(1))).alias("delivered"),
        F.count(F.when(known & (F.col("_canceled") == 1), F.lit(1))).alias("canceled"),
    )
    return per_day.where(F.col("changes") > 0).select(
        F.to_date(F.col("span.start")).alias("day"), "changes", "orders", "new_orders", "delivered",
        "canceled")
