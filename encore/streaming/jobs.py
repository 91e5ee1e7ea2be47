"""Streaming jobs: start, backfill and read the stream outputs.

Every sink writes one folder per micro-batch (``epoch=<id>``) with an
overwrite, so a micro-batch that is replayed after a failure replaces its
own output and nothing is appended twice. Progress lives in the checkpoint
folder, so a restart resumes where the last committed micro-batch ended.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from encore.jobs import upserted_store
from encore.plans import loading as ld
from encore.plans import storage
from encore.session import apply_settings, new_workspace
from encore.sources.tables import CLEAN_ORDER_COLUMNS, read_table, table_path
from encore.streaming import feed as fd
from encore.streaming import monitors as mn
from encore.streaming.cancellation_alerts import close_alerts, read_alerts, start_cancellation_alerts
from encore.streaming.change_consumers import start_consumer
from encore.streaming.live_sales import keep_sales_current, read_live_sales
from encore.streaming.order_changes import read_delivered, start_change_delivery
from encore.streaming.order_load import run_backfill

EVERY_FIVE_MINUTES = "5 minutes"
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _epoch_sink(path: str, transform=None):
    def write(batch: DataFrame, epoch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode("overwrite").parquet(f"{path}/epoch={int(epoch_id)}")
    return write


def start_sink(stream: DataFrame, sink, checkpoint: str, available_now: bool,
               every: str = EVERY_FIVE_MINUTES) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(sink).outputMode("append") \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.start()


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ------------------------------------------------------------- order load

def _streamed_store(spark: SparkSession, data_dir: str) -> ld.OrderStore:
    """Initial load, then the change feed read as a stream and merged per micro-batch."""
    apply_settings(spark)
    store = ld.OrderStore(new_workspace(spark, "stream_orders"), versioned=True)
    ld.initial_order_load(spark, store, read_table(spark, data_dir, "order_headers"),
                          dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc), pipeline="order_stream")
    feed = fd.feed_stream(spark, table_path(data_dir, "order_updates"))
    run_backfill(spark, store, feed, f"{store.root}/_checkpoints/order_load")
    return store


def streaming_order_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned orders after the stream has merged the whole change feed."""
    return ld.read_clean_orders(spark, _streamed_store(spark, data_dir)).select(*CLEAN_ORDER_COLUMNS)


def stream_load_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change that each cleaned order reflects, as the streaming load stored it; NULL for untouched orders."""
    return ld.read_versions(spark, _streamed_store(spark, data_dir))


def order_change_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every insert and update of the cleaned orders, delivered once by a stream over the change table."""
    store = upserted_store(spark, data_dir)
    delivered = f"{store.root}/delivered_changes"
    _finish(start_change_delivery(spark, store, delivered, f"{store.root}/_checkpoints/changes", available_now=True))
    return read_delivered(spark, delivered)


def live_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily sales summary after a stream has applied every change of the cleaned orders."""
    store = upserted_store(spark, data_dir)
    root = f"{store.root}/live_sales"
    step = keep_sales_current(root, read_table(spark, data_dir, "customers"), read_table(spark, data_dir, "order_items"))
    _finish(start_consumer(spark, store, root, step, available_now=True))
    return read_live_sales(spark, root)


def streaming_cancellation_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tick of the alert over the whole change feed as a stream, which ends with the table."""
    apply_settings(spark)
    out = new_workspace(spark, "stream_alerts")
    _finish(start_cancellation_alerts(spark, table_path(data_dir, "order_updates"), out, f"{out}/_checkpoint",
                                      available_now=True))
    close_alerts(spark, out)
    return read_alerts(spark, out)


# ------------------------------------------------------------ monitors

def monitor_session(spark: SparkSession) -> SparkSession:
    """A session of its own for a monitor: same cluster, but state in RocksDB. The caller's session stays as it is."""
    session = spark.newSession()
    apply_settings(session)
    session.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    return session


def _feed_and_heartbeat(session: SparkSession, feed_path: str, heartbeat_dir: str | None,
                        max_files_per_trigger: int | None):
    feed = fd.feed_stream(session, feed_path, max_files_per_trigger)
    heartbeat = fd.feed_stream(session, heartbeat_dir) if heartbeat_dir else None
    return feed, heartbeat


def read_epochs(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All committed micro-batch outputs under ``path`` (empty before the first)."""
    if not storage.has_data(spark, path):
        return spark.createDataFrame([], schema)
    cols = [c.strip().split(" ")[0] for c in schema.split(",")]
    return spark.read.parquet(path).select(*cols)


# ------------------------------------------------------------ daily activity

def start_daily_activity(spark: SparkSession, feed_path: str, out_dir: str, checkpoint: str,
                         heartbeat_dir: str | None = None, available_now: bool = False,
                         lateness: str = mn.LATENESS,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the streaming daily change activity, one row per closed day."""
    session = monitor_session(spark)
    feed, heartbeat = _feed_and_heartbeat(session, feed_path, heartbeat_dir, max_files_per_trigger)
    stream = mn.daily_activity_stream(fd.with_heartbeat(feed, heartbeat), lateness=lateness)
    return start_sink(stream, _epoch_sink(f"{out_dir}/activity"), checkpoint, available_now)


def read_activity(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_epochs(spark, f"{out_dir}/activity",
                       "day date, changes bigint, orders bigint, new_orders bigint, "
                       "delivered bigint, canceled bigint")


def run_available(start, spark: SparkSession, feed_path: str, out_dir: str, checkpoint: str,
                  heartbeat_dir: str | None = None) -> None:
    """Run a monitor started by ``start`` over everything available now, then stop.

    With ``heartbeat_dir``, clock rows found there are read with the feed;
    windows close once the clock passes them by the allowed lateness.
    """
    _finish(start(spark, feed_path, out_dir, checkpoint, heartbeat_dir=heartbeat_dir,
                  available_now=True))
