"""Trailing-window event counts evaluated at regular ticks.

Ticks are multiples of ``step`` since 1970-01-01 00:00 UTC. The count at
tick ``t`` covers events with time in ``[t - window, t)``. Events are first
counted per step-sized bucket, an aggregate combined map-side. Each bucket
count is then added to the ``window / step`` ticks it belongs to. The work
is bounded by the number of non-empty buckets, not by the number of events,
and it needs no window function over a single partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def bucket_counts(events: DataFrame, ts: str, step_seconds: int) -> DataFrame:
    """Number of events per step bucket: ``bucket`` (index since the epoch), ``events``."""
    step = step_seconds * MICROS_PER_SECOND
    return (events.where(F.col(ts).isNotNull())
            .groupBy(F.floor(F.unix_micros(F.col(ts)) / F.lit(step)).alias("bucket"))
            .agg(F.count(F.lit(1)).alias("events")))


def trailing_counts(buckets: DataFrame, window_seconds: int, step_seconds: int) -> DataFrame:
    """Count per tick index over the trailing window, for ticks with a non-zero count.

    Returns ``tick_index`` (tick time = index * step) and ``events``.
    """
    if window_seconds % step_seconds:
        raise ValueError("the window must be a whole number of steps")
    span = window_seconds // step_seconds
    spread = buckets.select(
        "bucket", "events", F.explode(F.sequence(F.lit(1), F.lit(span))).alias("_k")
    ).select((F.col("bucket") + F.col("_k")).alias("tick_index"), "events")
    return spread.groupBy("tick_index").agg(F.sum("events").cast("long").alias("events"))


def tick_time(index_col: str, step_seconds: int):
    """Tick timestamp of a tick index."""
    return F.timestamp_micros(F.col(index_col) * F.lit(step_seconds * MICROS_PER_SECOND))


def tick_index_after(ts_col, step_seconds: int):
    """Index of the first tick strictly after an instant."""
    step = step_seconds * MICROS_PER_SECOND
    return F.floor(F.unix_micros(ts_col) / F.lit(step)) + F.lit(1)


def tick_index_at_or_after(ts_col, step_seconds: int):
    """Index of the first tick at or after an instant."""
    step = step_seconds * MICROS_PER_SECOND
    return F.ceil(F.unix_micros(ts_col) / F.lit(step))
