"""Deliver the changes of the cleaned orders as a stream, each exactly once.

The loads write one folder of change rows per batch. A retried load writes its folder again under new file names, so the
stream can meet the same change in two micro-batches. Each micro-batch therefore leaves out what earlier ones delivered
of the same load batches. It compares with the delivered rows of those batches alone, so no stream state grows with
history. A replayed micro-batch replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from encore.plans import storage
from encore.plans.loading import CHANGE_SCHEMA, OrderStore
from encore.sources.tables import CLEAN_ORDER_COLUMNS

STREAM_SCHEMA = T.StructType(list(CHANGE_SCHEMA.fields) + [T.StructField("pipeline_name", T.StringType())])
DELIVERED_SCHEMA = T.StructType(list(STREAM_SCHEMA.fields) + [T.StructField("epoch", T.LongType())])
CHANGE_KEY = ["pipeline_name", "batch_id", "order_id"]
COLUMNS = CLEAN_ORDER_COLUMNS + ["batch_id", "changed_at", "change_type", "previous_status"]


def change_stream(spark: SparkSession, store: OrderStore, max_files_per_trigger: int | None = None) -> DataFrame:
    """The change table as a stream; a retried load's changes can come twice."""
    # Files that a retried load replaced before they were read are skipped: their rows come in the new files.
    reader = spark.readStream.schema(STREAM_SCHEMA).option("ignoreMissingFiles", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(store.order_changes)


def deliver_once(out: str):
    """The ``foreachBatch`` function that adds the changes not delivered yet to the table ``out``."""

    def deliver(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        new = batch.dropDuplicates(CHANGE_KEY)
        if storage.has_data(spark, out):
            span = batch.agg(F.min("batch_id").alias("low"), F.max("batch_id").alias("high")).first()
            earlier = spark.read.schema(DELIVERED_SCHEMA).parquet(out).where(
                (F.col("epoch") < epoch) & F.col("batch_id").between(span["low"], span["high"]))
            new = new.join(earlier.select(*CHANGE_KEY), CHANGE_KEY, "left_anti")
        (new.write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("pipeline_name", "batch_id").parquet(f"{out}/epoch={epoch}"))

    return deliver


def start_change_delivery(spark: SparkSession, store: OrderStore, out: str, checkpoint: str,
                          available_now: bool = False, every: str = "5 minutes",
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start delivering changes to ``out``: at every interval, or once over what is available."""
    writer = change_stream(spark, store, max_files_per_trigger).writeStream.foreachBatch(deliver_once(out)) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.start()


def read_delivered(spark: SparkSession, out: str) -> DataFrame:
    """All changes delivered so far."""
    return spark.read.schema(DELIVERED_SCHEMA).parquet(out).select(*COLUMNS)
