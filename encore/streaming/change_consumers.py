"""Consumers of the changes of the cleaned orders.

A consumer keeps a table of its own current. It reads the change table as a stream and applies every change exactly once,
although a retried load records its changes again. Every table that it writes has one folder per micro-batch, and a step
reads only folders of earlier ones. A micro-batch that is replayed after a stop therefore repeats the same step.

A change row holds the order as it is and as it was. A consumer adds what the order counts for now and takes back what
it counted for before, so it keeps no copy of the orders, and neither the order of changes nor the way the stream is cut
matters.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from encore.functions.columns import CANCELED, DELIVERED, delivery_days, status_flag
from encore.plans import storage
from encore.plans.loading import OrderStore
from encore.streaming.order_changes import CHANGE_KEY, DELIVERED_SCHEMA, STREAM_SCHEMA, change_stream, deliver_once

TS = "order_purchase_timestamp"
DELIVERED_AT = "order_delivered_customer_date"


def signed_orders(changes: DataFrame) -> DataFrame:
    """Every change as the order it adds (``sign`` 1) and the order it takes back (``sign`` -1)."""
    now = changes.where(F.col("change_type") != "delete").select(
        "order_id", "customer_id", "order_status", TS, DELIVERED_AT, F.lit(1).alias("sign"))
    before = changes.where(F.col("change_type") != "insert").select(
        "order_id", "customer_id", F.col("previous_status").alias("order_status"),
        F.col("previous_purchase_timestamp").alias(TS),
        F.col("previous_delivered_customer_date").alias(DELIVERED_AT), F.lit(-1).alias("sign"))
    return now.union(before).select(
        "*", status_flag("order_status", DELIVERED).alias("is_delivered"),
        status_flag("order_status", CANCELED).alias("is_canceled"),
        delivery_days(TS, DELIVERED_AT).alias("delivery_days"))


def read_epochs_before(spark: SparkSession, path: str, epoch: float, schema: str) -> DataFrame:
    """Rows that the micro-batches before ``epoch`` wrote to a consumer's table."""
    parts = [f"{path}/epoch={n}" for n in storage.epochs(spark, path, epoch)]
    # The limit tells the optimizer that there are no rows, so that joins with them are left out of the plan.
    return spark.read.schema(schema).parquet(*parts) if parts else spark.createDataFrame([], schema).limit(0)


def start_consumer(spark: SparkSession, store: OrderStore, root: str, apply: Callable[[DataFrame, int], None],
                   available_now: bool = False, every: str = "5 minutes",
                   max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Call ``apply(changes, epoch)`` with the new changes of every micro-batch.

    ``root`` holds the consumer's tables, its checkpoint and, under ``changes``, the changes it has applied.
    """
    applied = f"{root}/changes"
    deliver = deliver_once(applied)

    def step(batch: DataFrame, epoch: int) -> None:
        deliver(batch, epoch)
        changes = batch.sparkSession.read.schema(DELIVERED_SCHEMA).parquet(applied).where(F.col("epoch") == epoch)
        apply(changes, epoch)
        (changes.groupBy(*CHANGE_KEY[:2]).agg(F.count(F.lit(1)).alias("rows"), F.max("changed_at").alias("changed_at"))
         .coalesce(1).write.mode("overwrite").parquet(f"{root}/progress/epoch={epoch}"))

    writer = change_stream(spark, store, max_files_per_trigger).writeStream.foreachBatch(step) \
        .option("checkpointLocation", f"{root}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.start()


PROGRESS_SCHEMA = "pipeline_name string, batch_id long, rows long, changed_at timestamp"


def consumer_status(spark: SparkSession, store: OrderStore, consumers: dict[str, str]) -> DataFrame:
    """How far each consumer has come, from the progress that it recorded under its own folder.

    ``consumers`` maps names to folders. A load batch is consumed when all its changes were applied; until then it is
    wholly pending.
    """
    batch = CHANGE_KEY[:2]
    recorded = spark.read.schema(STREAM_SCHEMA).parquet(store.order_changes).groupBy(*batch).agg(
        F.count(F.lit(1)).alias("_rows"), F.max("changed_at").alias("_at"))
    status = None
    for name, root in consumers.items():
        applied = read_epochs_before(spark, f"{root}/progress", math.inf, PROGRESS_SCHEMA).groupBy(*batch).agg(
            F.sum("rows").alias("_applied"))
        done = F.coalesce(F.col("_applied") >= F.col("_rows"), F.lit(False))
        total = lambda rows: F.coalesce(F.sum(rows), F.lit(0)).cast("long")
        own = recorded.join(applied, batch, "left").agg(
            F.max(F.when(done, F.col("batch_id"))).alias("last_batch_id"),
            F.max(F.when(done, F.col("_at"))).alias("consumed_through"),
            total(F.when(done, F.col("_rows"))).alias("consumed_rows"),
            total(F.when(~done, F.col("_rows"))).alias("pending_rows"),
            F.min(F.when(~done, F.col("_at"))).alias("oldest_pending_at")).select(F.lit(name).alias("consumer"), "*")
        status = own if status is None else status.union(own)
    return status
