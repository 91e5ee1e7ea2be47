"""The high-cancellation alert over the change feed as a stream.

A micro-batch adds its cancellations to counts stored per five minutes, each order at its earliest one. If an earlier
cancellation of a counted order arrives, the order moves. The feed's clock is its latest change time, whatever the change
is. A tick is finished, and written once, when the clock has passed it by the allowed lateness. ``close_alerts`` finishes
the rest when no more rows can come.

Every table has one folder per micro-batch, and a step reads only those of earlier ones, so a micro-batch that is repeated
after a stop gives the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from encore.functions.columns import CANCELED
from encore.operators.ticks import tick_time, trailing_counts
from encore.plans import storage
from encore.plans.monitoring import ALERT_NAME, STEP_SECONDS, THRESHOLD, WINDOW_SECONDS
from encore.streaming import feed as fd
from encore.streaming.change_consumers import read_epochs_before

LATENESS = dt.timedelta(days=7)
STEP = STEP_SECONDS * 1_000_000
# The folder of the ticks that closing the feed finishes; it comes after every micro-batch.
CLOSED = 2**62

CANCELED_SCHEMA = "order_id string, canceled_at long"
COUNTS_SCHEMA = "bucket long, events long"
CLOCK_SCHEMA = "latest long, finished long"
ALERT_SCHEMA = "tick timestamp, cancellations long, fired boolean"
LOG_SCHEMA = "alert_name string, evaluated_at timestamp, cancellations long, fired boolean"


def _bucket(micros: str) -> Column:
    return F.floor(F.col(micros) / F.lit(STEP))


def _clock(spark: SparkSession, out: str, epoch: float) -> tuple[int | None, int | None]:
    """The feed's latest change time and the last finished tick before a micro-batch."""
    last = storage.epochs(spark, f"{out}/clock", epoch)[-1:]
    row = spark.read.schema(CLOCK_SCHEMA).parquet(f"{out}/clock/epoch={last[0]}").first() if last else (None, None)
    return row[0], row[1]


def _count_moves(seen: DataFrame, known: DataFrame, finished: int | None) -> DataFrame:
    """Orders whose earliest cancellation is new or earlier than before, with the earlier one in ``before``.

    A cancellation that arrives after its tick was finished is left out: it is later than the allowed lateness.
    """
    rows = seen.where(F.col("order_id").isNotNull())
    if finished is not None:
        rows = rows.where(_bucket("canceled_at") >= finished)
    before = known.join(rows.select("order_id"), "order_id", "left_semi").groupBy("order_id").agg(
        F.min("canceled_at").alias("before"))
    return rows.join(before, "order_id", "left").where(
        F.col("before").isNull() | (F.col("canceled_at") < F.col("before"))).select("order_id", "canceled_at", "before")


def _write_ticks(spark: SparkSession, out: str, epoch: int, after: int | None, through: int | None) -> None:
    """Finish the ticks after ``after`` up to ``through``; without a limit, all."""
    counts = read_epochs_before(spark, f"{out}/counts", epoch + 1, COUNTS_SCHEMA)
    if after is not None:
        counts = counts.where(F.col("bucket") >= after - WINDOW_SECONDS // STEP_SECONDS)
    totals = counts.groupBy("bucket").agg(F.sum("events").alias("events")).where("events != 0")
    ticks = trailing_counts(totals, WINDOW_SECONDS, STEP_SECONDS)
    if after is not None:
        ticks = ticks.where(F.col("tick_index") > after)
    if through is not None:
        ticks = ticks.where(F.col("tick_index") <= through)
    alerts = ticks.select(tick_time("tick_index", STEP_SECONDS).alias("tick"), F.col("events").alias("cancellations"),
                          (F.col("events") > THRESHOLD).alias("fired"))
    alerts.coalesce(1).write.mode("overwrite").parquet(f"{out}/alerts/epoch={epoch}")
    fired = spark.read.schema(ALERT_SCHEMA).parquet(f"{out}/alerts/epoch={epoch}").where("fired")
    fired.select(F.lit(ALERT_NAME).alias("alert_name"), F.col("tick").alias("evaluated_at"), "cancellations", "fired") \
        .coalesce(1).write.mode("overwrite").parquet(f"{out}/alert_log/epoch={epoch}")


def evaluate_alerts(out: str, lateness: dt.timedelta = LATENESS):
    """The ``foreachBatch`` function that counts a micro-batch and writes the ticks that it finishes."""

    def step(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        canceled = (F.col("order_status") == CANCELED) & F.col("update_id").isNotNull()
        at = F.unix_micros("updated_at")
        # All other rows fall into the group without an order, which only moves the clock.
        (batch.groupBy(F.when(canceled, F.col("order_id")).alias("order_id"))
         .agg(F.min(at).alias("canceled_at"), F.max(at).alias("latest"))
         .write.mode("overwrite").parquet(f"{out}/seen/epoch={epoch}"))
        seen = spark.read.schema(f"{CANCELED_SCHEMA}, latest long").parquet(f"{out}/seen/epoch={epoch}")
        latest, finished = _clock(spark, out, epoch)
        now = seen.agg(F.max("latest")).first()[0]
        latest = max(filter(None, (latest, now)), default=None)

        moves_path = f"{out}/moves/epoch={epoch}"
        known = read_epochs_before(spark, f"{out}/moves", epoch, CANCELED_SCHEMA)
        _count_moves(seen, known, finished).write.mode("overwrite").parquet(moves_path)
        moves = spark.read.schema(f"{CANCELED_SCHEMA}, before long").parquet(moves_path)
        added = moves.select(_bucket("canceled_at").alias("bucket"), F.lit(1).alias("events"))
        left = moves.where("before IS NOT NULL").select(_bucket("before").alias("bucket"), F.lit(-1).alias("events"))
        (added.union(left).groupBy("bucket").agg(F.sum("events").alias("events"))
         .coalesce(1).write.mode("overwrite").parquet(f"{out}/counts/epoch={epoch}"))

        if latest is not None:
            through = (latest - int(lateness.total_seconds()) * 1_000_000) // STEP
            through = through if finished is None else max(through, finished)
            _write_ticks(spark, out, epoch, finished, through)
            spark.createDataFrame([(latest, through)], CLOCK_SCHEMA).coalesce(1) \
                .write.mode("overwrite").parquet(f"{out}/clock/epoch={epoch}")

    return step


def start_cancellation_alerts(spark: SparkSession, feed_path: str, out_dir: str, checkpoint: str,
                              heartbeat_dir: str | None = None, available_now: bool = False,
                              lateness: dt.timedelta = LATENESS, every: str = "5 minutes",
                              max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the alert over the feed at ``feed_path``.

    Ticks go to ``out_dir/alerts``, fired ones also to ``out_dir/alert_log``. Clock rows in ``heartbeat_dir``, if given,
    finish ticks while the feed is quiet.
    """
    feed = fd.feed_stream(spark, feed_path, max_files_per_trigger)
    heartbeat = fd.feed_stream(spark, heartbeat_dir) if heartbeat_dir else None
    writer = fd.with_heartbeat(feed, heartbeat).writeStream.foreachBatch(evaluate_alerts(out_dir, lateness)) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.start()


def close_alerts(spark: SparkSession, out_dir: str) -> None:
    """Finish every open tick of a feed that has ended, up to the last one with cancellations."""
    _write_ticks(spark, out_dir, CLOSED, _clock(spark, out_dir, CLOSED)[1], None)


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """All finished ticks with cancellations."""
    return read_epochs_before(spark, f"{out_dir}/alerts", CLOSED + 1, ALERT_SCHEMA)


def read_alert_log(spark: SparkSession, out_dir: str) -> DataFrame:
    """All fired ticks."""
    return read_epochs_before(spark, f"{out_dir}/alert_log", CLOSED + 1, LOG_SCHEMA)
