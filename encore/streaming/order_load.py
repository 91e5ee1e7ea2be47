"""Keep the cleaned orders current from the change feed, one merge per micro-batch.

The stream has no purchase-time mark: its checkpoint decides what is new, so
late rows and status changes of old orders arrive. Each micro-batch is
merged by the stored load (``encore.plans.loading``) as batch
``epoch + 1``, batch 0 being the initial load. That makes a replayed
micro-batch a no-op and a stopped one resumable. The target keeps the
version (change time, change id) of the change it holds. A change older
than the stored version is ignored, so a row arriving late never overrides
a later change, whatever the batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from encore.plans.loading import OrderStore, run_order_load

EVERY_FIVE_MINUTES = "5 minutes"


def merge_micro_batch(store: OrderStore, pipeline: str = "order_stream"):
    """The ``foreachBatch`` function merging one micro-batch into the store."""

    def apply(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            landed = batch.agg(F.max("landed_at").alias("at")).first()["at"]
            if landed is None:
                return
            run_order_load(spark, store, batch, int(epoch_id) + 1, landed, rule="feed",
                           use_mark=False, pipeline=pipeline)
        finally:
            batch.unpersist()

    return apply


def start_order_load(spark: SparkSession, store: OrderStore, feed: DataFrame, checkpoint: str,
                     available_now: bool = False, every: str = EVERY_FIVE_MINUTES,
                     pipeline: str = "order_stream") -> StreamingQuery:
    """Start the streaming load: every five minutes, or once over what is available."""
    if not store.versioned:
        raise ValueError("the streaming load needs a versioned order store")
    writer = (feed.writeStream.foreachBatch(merge_micro_batch(store, pipeline))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.start()


def run_backfill(spark: SparkSession, store: OrderStore, feed: DataFrame, checkpoint: str,
                 timeout_seconds: float | None = None,
                 pipeline: str = "order_stream") -> StreamingQuery:
    """Process everything available now, then stop."""
    query = start_order_load(spark, store, feed, checkpoint, available_now=True, pipeline=pipeline)
    query.awaitTermination(timeout_seconds)
    if query.exception() is not None:
        raise query.exception()
    return query
