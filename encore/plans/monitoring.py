"""Monitoring of the order change feed: cancellation alerts and feed progress.

A cancellation is a feed row whose status is exactly 'canceled'; each order
counts once, at its earliest such change. The alert is evaluated at ticks
every five minutes over the trailing 24 hours and fires above ten
cancellations. Window, step and threshold are parameters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.columns import CANCELED, DELIVERED, utc_date
from encore.operators.ticks import (
    bucket_counts,
    tick_index_after,
    tick_index_at_or_after,
    tick_time,
    trailing_counts,
)

ALERT_NAME = "high_cancellation_alert"
WINDOW_SECONDS = 24 * 3600
STEP_SECONDS = 5 * 60
THRESHOLD = 10
CREATED = "created"


def cancellations(feed: DataFrame) -> DataFrame:
    """One row per canceled order: ``order_id`` and its earliest cancellation time."""
    return (feed.where((F.col("order_status") == F.lit(CANCELED)) & F.col("order_id").isNotNull())
            .groupBy("order_id").agg(F.min("updated_at").alias("canceled_at")))


def _tick_counts(feed: DataFrame, window_seconds: int, step_seconds: int) -> DataFrame:
    buckets = bucket_counts(cancellations(feed), "canceled_at", step_seconds)
    return trailing_counts(buckets, window_seconds, step_seconds)


def cancellation_alerts(feed: DataFrame, window_seconds: int = WINDOW_SECONDS,
                        step_seconds: int = STEP_SECONDS, threshold: int = THRESHOLD) -> DataFrame:
    """Every tick with at least one cancellation in its trailing window, and whether it fired."""
    counts = _tick_counts(feed, window_seconds, step_seconds)
    return counts.select(
        tick_time("tick_index", step_seconds).alias("tick"),
        F.col("events").alias("cancellations"),
        (F.col("events") > F.lit(threshold)).alias("fired"),
    )


def alert_history(spark: SparkSession, feed: DataFrame, window_seconds: int = WINDOW_SECONDS,
                  step_seconds: int = STEP_SECONDS, threshold: int = THRESHOLD,
                  alert_name: str = ALERT_NAME) -> DataFrame:
    """Every evaluation over the feed's time span, zero counts included, newest first."""
    bounds = feed.agg(
        tick_index_after(F.min("updated_at"), step_seconds).alias("first"),
        tick_index_at_or_after(F.max("updated_at"), step_seconds).alias("last"),
    ).first()
    if bounds["first"] is None:
        return spark.createDataFrame(
            [], "alert_name string, evaluated_at timestamp, cancellations bigint, fired boolean")
    ticks = spark.range(int(bounds["first"]), int(bounds["last"]) + 1).withColumnRenamed("id", "tick_index")
    counts = _tick_counts(feed, window_seconds, step_seconds)
    every = ticks.join(counts, "tick_index", "left").select(
        F.lit(alert_name).alias("alert_name"),
        tick_time("tick_index", step_seconds).alias("evaluated_at"),
        F.coalesce(F.col("events"), F.lit(0)).cast("long").alias("cancellations"),
    ).withColumn("fired", F.col("cancellations") > F.lit(threshold))
    return every.orderBy(F.desc("evaluated_at"))


def change_feed_status(feed: DataFrame, consumed_through: dt.datetime) -> DataFrame:
    """Rows consumed up to a landing time, rows pending after it, and the oldest pending."""
    mark = F.lit(consumed_through).cast("timestamp")
    pending = F.col("landed_at") > mark
    return feed.agg(
        F.count(F.when(~pending, F.lit(1))).alias("consumed_rows"),
        F.count(F.when(pending, F.lit(1))).alias("pending_rows"),
        F.min(F.when(pending, F.col("landed_at"))).alias("oldest_pending_at"),
    ).select(mark.alias("consumed_through"), "consumed_rows", "pending_rows", "oldest_pending_at")


def daily_change_activity(feed: DataFrame) -> DataFrame:
    """Per UTC date of change: changes, orders touched, new, delivered and canceled orders."""
    changes = feed.dropDuplicates(["update_id"]).select(
        "update_id", "order_id", "order_status", utc_date("updated_at").alias("day"))
    per_order = changes.groupBy("day", "order_id").agg(
        F.count(F.lit(1)).alias("_changes"),
        F.max((F.col("order_status") == F.lit(CREATED)).cast("int")).alias("_new"),
        F.max((F.col("order_status") == F.lit(DELIVERED)).cast("int")).alias("_delivered"),
        F.max((F.col("order_status") == F.lit(CANCELED)).cast("int")).alias("_canceled"),
    )
    return per_order_to_days(per_order)


def per_order_to_days(per_order: DataFrame, day: str = "day") -> DataFrame:
    """Roll (day, order) activity up to days; a NULL order id adds changes only."""
    known = F.col("order_id").isNotNull()
    return per_order.groupBy(day).agg(
        F.sum("_changes").cast("long").alias("changes"),
        F.count("order_id").alias("orders"),
        F.count(F.when(known & (F.col("_new") == 1), F.lit(1))).alias("new_orders"),
        F.count(F.when(known & (F.col("_delivered") == 1), F.lit(1))).alias("delivered"),
        F.count(F.when(known & (F.col("_canceled") == 1), F.lit(1))).alias("canceled"),
    )
