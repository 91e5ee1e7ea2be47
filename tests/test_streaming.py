"""Structured Streaming jobs agree with their batch forms, across batches and restarts."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from encore.functions.columns import utc_date
from encore.plans import loading as ld
from encore.plans import monitoring as mo
from encore.plans import orders as od
from encore.sources.tables import read_table
from encore.streaming import cancellation_alerts as ca
from encore.streaming import feed as fd
from encore.streaming import jobs as sj
from encore.streaming.order_load import run_backfill

UTC = dt.timezone.utc
VERSIONED = ["order_id", "order_status", "order_purchase_timestamp", "order_delivered_customer_date",
             "delivery_days", "is_delivered", "is_canceled"]


def feed_weeks(spark, data_dir, days_per_file=7):
    """The feed cut into weeks of landing, in landing order."""
    feed = read_table(spark, data_dir, "order_updates")
    week = F.floor(F.datediff(utc_date("landed_at"), F.lit("2023-01-01")) / days_per_file)
    weeks = sorted(r[0] for r in feed.select(week.alias("w")).distinct().collect())
    return [feed.where(week == w) for w in weeks]


def test_streaming_load_matches_batch_merge_after_restart(spark, sf0001, workdir):
    source = f"{workdir}/feed"
    weeks = feed_weeks(spark, sf0001)
    store = ld.OrderStore(f"{workdir}/store", versioned=True)
    ld.initial_order_load(spark, store, read_table(spark, sf0001, "order_headers"),
                          dt.datetime(2023, 1, 1, tzinfo=UTC), pipeline="order_stream")
    checkpoint = f"{workdir}/checkpoint"
    # The first run sees the first half of the weeks, one file each; a restart sees the rest.
    half = len(weeks) // 2
    for i, w in enumerate(weeks[:half]):
        w.coalesce(1).write.mode("overwrite").parquet(f"{source}/week_{i:03d}")
    run_backfill(spark, store, fd.feed_stream(spark, source, max_files_per_trigger=1), checkpoint)
    first_batches = ld.read_log(spark, store).count()
    for i, w in enumerate(weeks[half:], start=half):
        w.coalesce(1).write.mode("overwrite").parquet(f"{source}/week_{i:03d}")
    run_backfill(spark, store, fd.feed_stream(spark, source, max_files_per_trigger=1), checkpoint)
    assert ld.read_log(spark, store).count() == len(weeks) + 1 > first_batches

    got = sorted(tuple(r) for r in ld.read_clean_orders(spark, store).select(*VERSIONED).collect())
    batch = od.order_upsert(read_table(spark, sf0001, "order_headers"),
                            read_table(spark, sf0001, "order_updates"))
    want = sorted(tuple(r) for r in batch.select(*VERSIONED).collect())
    assert got == want

    versions = {}
    for r in read_table(spark, sf0001, "order_updates").where("customer_id IS NOT NULL").collect():
        versions[r["order_id"]] = max(versions.get(r["order_id"], (r["updated_at"], 0)), (r["updated_at"], r["update_id"]))
    stored = ld.read_versions(spark, store).collect()
    assert {r["order_id"]: (r["version_at"], r["version_id"]) for r in stored} == \
        {row[0]: versions.get(row[0], (None, None)) for row in want}


def _backfill(spark, data_dir, workdir, start):
    heartbeat = f"{workdir}/heartbeat"
    os.makedirs(heartbeat)
    feed = f"{data_dir}/order_updates.parquet"
    sj.run_available(start, spark, feed, workdir, f"{workdir}/checkpoint", heartbeat)
    last = read_table(spark, data_dir, "order_updates").agg(F.max("updated_at")).first()[0]
    # A made-up clock row well after the feed's end closes the remaining windows.
    fd.clock_rows(spark, [last + dt.timedelta(days=9)]).write.mode("append").parquet(heartbeat)
    sj.run_available(start, spark, feed, workdir, f"{workdir}/checkpoint", heartbeat)


def sorted_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_streaming_alerts_equal_batch(spark, sf0001, workdir):
    """One file at a time, a restart, then the end of the feed."""
    source, checkpoint = f"{workdir}/feed", f"{workdir}/checkpoint"
    weeks = feed_weeks(spark, sf0001, days_per_file=14)

    def run(files):
        for i in files:
            weeks[i].coalesce(1).write.mode("overwrite").parquet(f"{source}/week_{i:03d}")
        query = ca.start_cancellation_alerts(spark, source, workdir, checkpoint, available_now=True,
                                             max_files_per_trigger=1)
        query.awaitTermination()

    want = mo.cancellation_alerts(read_table(spark, sf0001, "order_updates"))
    run(range(2))
    early = sorted_rows(ca.read_alerts(spark, workdir))
    assert early and set(early) < set(sorted_rows(want))
    run(range(2, len(weeks)))
    ca.close_alerts(spark, workdir)
    assert sorted_rows(ca.read_alerts(spark, workdir)) == sorted_rows(want)
    log = ca.read_alert_log(spark, workdir).collect()
    assert sorted(r["evaluated_at"] for r in log) == sorted(r["tick"] for r in want.where("fired").collect())


def test_earlier_cancellation_moves_the_order(spark, workdir):
    """Made-up changes: a second, earlier cancellation of an order arrives after the first was counted."""
    def rows(*changes):
        return spark.createDataFrame([(i, o, "c", s, None, None, None, None, None, t, t) for i, o, s, t in changes],
                                     fd.FEED_SCHEMA)
    at = lambda day, hour: dt.datetime(2018, 3, day, hour, tzinfo=UTC)
    step = ca.evaluate_alerts(workdir)
    batches = [rows((1, "a", "canceled", at(5, 10)), (2, "b", "canceled", at(5, 11)), (3, None, "canceled", at(5, 9))),
               rows((4, "a", "canceled", at(4, 10)), (1, "a", "canceled", at(5, 10))),
               rows((5, "c", "shipped", at(20, 0))), rows((6, "d", "canceled", at(21, 0)), (7, "a", "canceled", at(21, 1)))]
    for epoch, batch in enumerate(batches):
        step(batch, epoch)
        step(batch, epoch)
        if epoch == 2:
            assert len(ca.read_alerts(spark, workdir).collect()) == 288 + 288
    ca.close_alerts(spark, workdir)
    together = batches[0]
    for batch in batches[1:]:
        together = together.union(batch)
    assert sorted_rows(ca.read_alerts(spark, workdir)) == sorted_rows(mo.cancellation_alerts(together))


def test_streaming_activity_equals_batch(spark, sf0001, workdir):
    _backfill(spark, sf0001, workdir, sj.start_daily_activity)
    got = sorted(tuple(r) for r in sj.read_activity(spark, workdir).collect())
    want = sorted(tuple(r) for r in mo.daily_change_activity(read_table(spark, sf0001, "order_updates"))
                  .collect())
    assert got == want


def test_alert_fires_strictly_above_threshold(spark, workdir):
    # Made-up cancellations: eleven, one a minute from 10:00, then ten only.
    def feed(n):
        rows = [(i, f"o{i}", "c", "canceled", None, None, None, None, None,
                 dt.datetime(2018, 3, 1, 10, i, tzinfo=UTC), dt.datetime(2018, 3, 1, 10, i, tzinfo=UTC))
                for i in range(n)]
        return spark.createDataFrame(rows, fd.FEED_SCHEMA)
    eleven = mo.cancellation_alerts(feed(11))
    fired = eleven.where("fired").orderBy("tick").collect()
    assert len(fired) == 286
    assert fired[0]["tick"].replace(tzinfo=None) == dt.datetime(2018, 3, 1, 10, 15)
    assert all(r["cancellations"] == 11 for r in fired)
    assert mo.cancellation_alerts(feed(10)).where("fired").count() == 0


def test_wall_clock_heartbeat_has_the_feed_schema(spark):
    beat = fd.wall_clock_heartbeat(spark)
    assert beat.isStreaming
    assert [(f.name, f.dataType) for f in beat.schema.fields] == \
        [(f.name, f.dataType) for f in fd.FEED_SCHEMA.fields]
    rows = fd.clock_rows(spark, [dt.datetime(2018, 1, 1, tzinfo=UTC)]).collect()
    assert rows[0]["update_id"] is None and rows[0]["updated_at"] is not None
