"""Tables kept current from order changes equal a full rebuild after every load; all orders are made up."""

from __future__ import annotations

import os
import random

import pytest

from encore.plans import features as fe
from encore.plans import loading as ld
from encore.plans import reference_sql
from encore.plans import reports as rp
from encore.plans import scoring as sc
from encore.plans.deletions import run_deletions
from encore.streaming.change_consumers import read_epochs_before, start_consumer
from encore.streaming.live_sales import keep_sales_current, read_live_sales
from encore.streaming.live_scores import (
    LOG_SCHEMA,
    SCORES_SCHEMA,
    _persons_to_score,
    keep_scores_current,
    read_live_scores,
)
from tests import builders as b
from tests.compare import diff
from tests.test_loading import RUN_AT
from tests.test_plans import formatted

ACCOUNTS = [f"c{i}" for i in range(12)]
FOREST = [(0, 0, "first_order_total_spend", 50.0, 1, 2, None), (0, 1, None, None, None, None, 0.2),
          (0, 2, "first_order_delivery_days", 4.0, 3, 4, None), (0, 3, None, None, None, None, 0.6),
          (0, 4, None, None, None, None, 0.9)]


def day(n):
    return f"2018-01-{n:02d}"


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(2)
    people = b.customers(spark, [(a, f"p{i % 7}", "x", "SP") for i, a in enumerate(ACCOUNTS[:-1])])
    items = b.items(spark, [(f"o{i}", n, rng.choice([10, 30.5, None, 80]), 2) for i in range(60)
                            for n in range(rng.randrange(4)) for _ in (0, 1)])
    payments = b.payments(spark, [(f"o{i}", 1, "voucher", i % 5) for i in range(0, 60, 2)])
    return people, items, payments, spark.createDataFrame(FOREST, sc.NODE_SCHEMA)


def feed(spark, rng, first_id, orders):
    rows = []
    for i in range(first_id, first_id + 25):
        key = rng.choice(orders)
        rows.append((i, key, ACCOUNTS[int(key[1:]) % 12], rng.choice(["delivered", "delivered", "canceled", "shipped"]),
                     day(rng.randrange(1, 9)), f"2018-02-01 {i % 24:02d}:{i % 60:02d}", "2018-02-02"))
    return b.updates(spark, rows)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


class Stopped(Exception):
    pass


def run(spark, store, root, step, stop=False):
    """Apply all available changes, three files at a time; with ``stop``, the first micro-batch fails after its writes."""
    def apply(changes, epoch):
        step(changes, epoch)
        if stop:
            raise Stopped
    query = start_consumer(spark, store, root, apply, available_now=True, max_files_per_trigger=3)
    try:
        query.awaitTermination()
    except Exception:
        if not stop:
            raise


def check(spark, store, tables, sales, scores):
    people, items, payments, forest = tables
    orders = ld.read_clean_orders(spark, store)
    want = rp.daily_sales_summary(orders, people, items)
    assert rows_of(read_live_sales(spark, sales).select(*want.columns)) == rows_of(want)
    features = fe.first_order_features(people, orders, items, payments)
    assert rows_of(read_live_scores(spark, scores)) == rows_of(sc.score_with_forest(spark, features, forest))


def test_live_tables_follow_every_load(spark, workdir, tables):
    """Loads, a stop within a micro-batch, a load recorded twice and out of turn, and deletions."""
    rng = random.Random(4)
    store = ld.OrderStore(f"{workdir}/store")
    sales, scores = f"{workdir}/sales", f"{workdir}/scores"
    people, items, payments, forest = tables
    steps = [(sales, keep_sales_current(sales, people, items)),
             (scores, keep_scores_current(scores, people, items, payments, forest))]
    export = b.orders(spark, [(f"o{i}", ACCOUNTS[i % 12], rng.choice(["delivered", "shipped", "canceled"]),
                               None if i == 7 else day(i % 8 + 1), day(i % 9 + 9)) for i in range(40)])
    ld.run_order_load(spark, store, export, 0, RUN_AT, rule="export")
    ld.run_order_load(spark, store, feed(spark, rng, 0, [f"o{i}" for i in range(50)]), 1, RUN_AT, use_mark=False)
    # Recorded again under newer file names, so the stream reads batch 1 before it.
    folder = f"{store.order_changes}/pipeline_name={ld.PIPELINE}/batch_id=0"
    again = spark.createDataFrame(spark.read.parquet(folder).collect(), spark.read.parquet(folder).schema)
    again.repartition(3).write.mode("overwrite").parquet(folder)
    for root, step in steps:
        run(spark, store, root, step, stop=True)
        run(spark, store, root, step)
    check(spark, store, tables, sales, scores)
    again.repartition(2).write.mode("overwrite").parquet(folder)
    updates = feed(spark, rng, 100, [f"o{i}" for i in range(60)])
    ld.run_order_load(spark, store, updates, 2, RUN_AT, use_mark=False)
    for root, step in steps:
        run(spark, store, root, step)
    check(spark, store, tables, sales, scores)
    notices = spark.createDataFrame([(i, f"o{i}", b.ts("2018-03-01"), b.ts("2018-03-01")) for i in range(0, 60, 3)],
                                    "deletion_id long, order_id string, deleted_at timestamp, landed_at timestamp")
    run_deletions(spark, store, notices, updates, 3, RUN_AT)
    for root, step in steps:
        run(spark, store, root, step)
    check(spark, store, tables, sales, scores)


def test_order_after_the_first_reads_no_history(spark, workdir, tables):
    people, items, payments, forest = tables
    store, root = ld.OrderStore(f"{workdir}/store"), f"{workdir}/scores"
    step = keep_scores_current(root, people, items, payments, forest)
    ld.run_order_load(spark, store, b.orders(spark, [("o1", "c1", "delivered", day(2), day(5))]), 0, RUN_AT,
                      rule="export")
    run(spark, store, root, step)
    later = [(1, "o13", "c1", "delivered", day(3), day(20), day(20)), (2, "o2", "c2", "delivered", day(3), day(20), day(20))]
    ld.run_order_load(spark, store, b.updates(spark, later), 1, RUN_AT, use_mark=False)
    run(spark, store, root, step)
    looked_at = spark.read.parquet(f"{root}/persons_to_score").where("epoch > 0").collect()
    assert [r["customer_unique_id"] for r in looked_at] == ["p2"]


def test_first_micro_batch_joins_no_history(spark, workdir, tables):
    """Nothing is joined with scores that do not exist yet; orders without keys or person get no score."""
    people, items, payments, forest = tables
    none = read_epochs_before(spark, f"{workdir}/nothing", 0, SCORES_SCHEMA)
    added = spark.createDataFrame([("p1", "c1", "o1", b.ts(day(2)), None, 1)], LOG_SCHEMA)
    assert "Join" not in formatted(_persons_to_score(added, none))
    people = people.unionByName(b.customers(spark, [("c90", None, "x", "SP"), ("c91", "p91", None, None)]))
    store, root = ld.OrderStore(f"{workdir}/store"), f"{workdir}/scores"
    step = keep_scores_current(root, people, items, payments, forest)
    export = [("o1", "c90", "delivered", day(2), day(5)), ("o2", "c91", "delivered", day(2), None),
              ("o3", None, "delivered", day(2), None), ("o4", "c2", "delivered", day(2), day(3))]
    ld.run_order_load(spark, store, b.orders(spark, export + export), 0, RUN_AT, rule="export")
    run(spark, store, root, step)
    assert [r[:3] for r in rows_of(read_live_scores(spark, root))] == [("p2", "c2", "SP"), ("p91", "c91", None)]
    canceled = [(1, "o2", "c91", "canceled", day(2), day(20), day(20))]
    ld.run_order_load(spark, store, b.updates(spark, canceled), 1, RUN_AT, use_mark=False)
    run(spark, store, root, step)
    assert [r[0] for r in rows_of(read_live_scores(spark, root))] == ["p2"]
