"""Deletion notices and the stream of order changes, on made-up orders."""

from __future__ import annotations

import datetime as dt

import pytest

from encore.plans import loading as ld
from encore.plans import orders as od
from encore.plans.deletions import run_deletions
from encore.streaming.order_changes import COLUMNS, read_delivered, start_change_delivery
from tests import builders as b
from tests.test_loading import EXPORT, FEED, RUN_AT, run_all

# o1 is the only order of its month; o2 has a later change, o4 a change at the same time; o9 is unknown.
NOTICES = [(1, "o1", "2018-03-20"), (2, "o2", "2018-03-09"), (3, "o4", "2018-03-12"), (3, "o4", "2018-03-12"),
           (4, "o9", "2018-03-20"), (5, None, "2018-03-20"), (6, "o2", "2018-03-01")]


def notices(spark):
    return spark.createDataFrame([(i, o, b.ts(t), b.ts(t)) for i, o, t in NOTICES],
                                 "deletion_id long, order_id string, deleted_at timestamp, landed_at timestamp")


def delete(spark, store, on_step=None):
    return run_deletions(spark, store, notices(spark), b.updates(spark, FEED), 2, RUN_AT, on_step)


@pytest.mark.parametrize("stop_at", [None, "stage", "keep", "overwrite", "changes", "log", "state"])
def test_deleted_orders_leave_once(spark, workdir, stop_at):
    store = ld.OrderStore(workdir)
    run_all(spark, store)
    before = {r["order_id"]: r for r in ld.read_clean_orders(spark, store).collect()}
    if stop_at:
        def stop(name):
            if name == stop_at:
                raise RuntimeError(name)
        with pytest.raises(RuntimeError):
            delete(spark, store, stop)
    result = delete(spark, store)
    assert delete(spark, store) == result and (result.rows_read, result.rows_rejected) == (7, 1)
    after = {r["order_id"]: r for r in ld.read_clean_orders(spark, store).collect()}
    assert after == {k: before[k] for k in ("o2", "o3")}
    gone = ld.read_changes(spark, store).where("change_type = 'delete'").collect()
    assert sorted((r["order_id"], r["previous_status"]) for r in gone) == [("o1", "delivered"), ("o4", "approved")]


def test_every_change_is_delivered_once(spark, workdir):
    """Small micro-batches, a restart, and a load whose changes are recorded again under new file names."""
    store, out = ld.OrderStore(f"{workdir}/store"), f"{workdir}/delivered"

    def deliver():
        query = start_change_delivery(spark, store, out, f"{workdir}/checkpoint", available_now=True,
                                      max_files_per_trigger=1)
        query.awaitTermination()
        assert query.exception() is None

    run_all(spark, store)
    deliver()
    folder = f"{store.order_changes}/pipeline_name={ld.PIPELINE}/batch_id=1"
    again = spark.createDataFrame(spark.read.parquet(folder).collect(), spark.read.parquet(folder).schema)
    again.repartition(2).write.mode("overwrite").parquet(folder)
    late = b.updates(spark, [(9, "o3", "c3", "shipped", "2018-03-05", "2018-03-19", "2018-03-19")])
    ld.run_order_load(spark, store, late, 2, RUN_AT, use_mark=False)
    deliver()
    deliver()
    got = sorted(tuple(r) for r in read_delivered(spark, out).collect())
    assert got == sorted(tuple(r) for r in ld.read_changes(spark, store).select(*COLUMNS).collect())
    assert len(got) == 3 + 3 + 1


def test_load_gaps(spark):
    current = b.orders(spark, [("a", "c", "shipped", "2018-01-01", None), ("b", "c", "shipped", "2018-01-01", None),
                               ("d", "c", None, "2018-01-01", None), ("e", "c", "delivered", "2018-01-01", "2018-01-02")])
    loaded = b.orders(spark, [("a", "x", "shipped", "2018-01-01", None), ("d", "c", None, "2018-01-01", None),
                              ("e", "c", "delivered", "2018-01-01", "2018-01-03")])
    assert sorted(map(tuple, od.load_gaps(loaded, current).collect())) == [
        ("b", "missing", None, "shipped"), ("e", "stale", "delivered", "delivered")]
    assert od.load_gaps(current, current).count() == 0
