"""Carry the source's deletion notices into the stored orders."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.merge import PREVIOUS_COLUMNS, with_keys
from encore.plans import loading as ld
from encore.plans import storage

PIPELINE = "order_deletions"


def deleted_orders(orders: DataFrame, notices: DataFrame, feed: DataFrame) -> DataFrame:
    """The rows of ``orders`` that a notice removes.

    A change strictly later than an order's last notice means that the source restored the order, which then stays.
    """
    last_notice = notices.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.max("deleted_at").alias("_deleted_at"))
    noticed = orders.join(last_notice, "order_id")
    last_change = with_keys(feed).join(last_notice.select("order_id"), "order_id", "left_semi") \
        .groupBy("order_id").agg(F.max("updated_at").alias("_updated_at"))
    gone = F.col("_updated_at").isNull() | (F.col("_deleted_at") >= F.col("_updated_at"))
    return noticed.join(last_change, "order_id", "left").where(gone).select(*orders.columns)


def run_deletions(spark: SparkSession, store: ld.OrderStore, notices: DataFrame, feed: DataFrame, batch_id: int,
                  run_at: dt.datetime, on_step: Callable[[str], None] | None = None) -> ld.LoadResult:
    """Remove deleted orders from the store and record one change row of type ``delete`` for each.

    Only months that hold a removed order are rewritten. The removed rows are staged first, so a run that stopped at any
    step ends, when repeated, like one that did not; a run in the log is not repeated. In the log, the mark is the
    latest deletion time.
    """
    step = on_step or (lambda name: None)
    history = ld.pipeline_log(spark, store, PIPELINE, batch_id)
    if history.done is not None:
        # Committed already; a stop may have come before the state was written and the staging removed.
        ld.finish_committed(spark, store, PIPELINE, history)
        return history.done
    staging = store.staging(PIPELINE, batch_id)
    if not storage.committed(spark, f"{staging}/removed"):
        step("stage")
        deleted_orders(ld.read_clean_orders(spark, store), notices, feed) \
            .write.mode("overwrite").parquet(f"{staging}/removed")
    removed = spark.read.schema(store.schema).parquet(f"{staging}/removed")

    months = [tuple(r) for r in removed.select(*ld.PARTITIONS).distinct().collect()]
    if not storage.committed(spark, f"{staging}/kept"):
        step("keep")
        touched = ld.read_clean_orders(spark, store).where(ld.partition_filter(months))
        kept = touched.join(removed.select("order_id"), "order_id", "left_anti").select(*store.columns)
        ld.spread_over_files(kept, len(months)).write.mode("overwrite").parquet(f"{staging}/kept")
    kept = spark.read.schema(store.schema).parquet(f"{staging}/kept")
    step("overwrite")
    ld.write_months(kept, store)
    left = {tuple(r) for r in kept.select(*ld.PARTITIONS).distinct().collect()}
    for month in months:
        if month not in left:
            # A dynamic overwrite leaves months without rows as they were.
            kept.limit(0).drop(*ld.PARTITIONS).write.mode("overwrite").parquet(ld.month_path(store, *month))

    step("changes")
    before = [F.col(c).alias(name) for name, c in PREVIOUS_COLUMNS.items()]
    ld.write_changes(removed.select("*", *before, F.lit("delete").alias("change_type")), store, PIPELINE, batch_id,
                     run_at)
    read = notices.agg(F.count(F.lit(1)).alias("rows"), F.count("order_id").alias("keyed"),
                       F.unix_micros(F.max("deleted_at")).alias("mark")).first()
    result = ld.LoadResult(batch_id, read["rows"], read["rows"] - read["keyed"], 0, 0, read["mark"])
    ld.commit_log(spark, store, PIPELINE, run_at, result, history, step)
    storage.remove(spark, staging)
    return result
