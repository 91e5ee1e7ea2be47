"""Customers of trailing windows from stored sketches, and score lookups, on made-up rows."""

from __future__ import annotations

import glob
import random

from pyspark.sql import functions as F

from encore.plans.active_customers import active_customers, store_daily_sketches
from encore.plans.reports import customer_score_lookup, store_scores
from tests import builders as b


def test_windows_count_each_person_once(spark, workdir):
    rng = random.Random(3)
    people = {f"c{i}": f"p{i // 2}" for i in range(900)}
    customers = b.customers(spark, [(a, p, "x", "SP") for a, p in people.items()])
    rows = [(f"o{i}", f"c{min(rng.randrange(1000), rng.randrange(3000))}", "shipped", f"2018-01-{rng.choice([1, 2, 3, 9, 12]):02d}", None)
            for i in range(4000)]
    rows += [("x", "unknown", "shipped", "2018-03-01", None), ("y", "c1", "shipped", None, None), rows[0]]
    orders = b.orders(spark, rows)
    early = F.col("order_purchase_timestamp") < "2018-01-12"
    store_daily_sketches(orders.where(early), customers, workdir)
    files = set(glob.glob(f"{workdir}/*/*.parquet"))
    store_daily_sketches(orders.where(~early), customers, workdir)
    assert len(files) == 4 and files < set(glob.glob(f"{workdir}/*/*.parquet"))
    found = {str(r["sales_date"]): r for r in active_customers(spark, workdir).collect()}
    assert len(found) == 6
    for date, row in found.items():
        for days, name in ((7, "customers_7d"), (28, "customers_28d")):
            last = int(date[8:]) if date < "2018-02" else 60
            exact = len({people[a] for _, a, _, t, _ in rows if t and t < "2018-02" and a in people
                         and last - days < int(t[8:]) <= last})
            assert abs(row[name] - exact) <= 0.05 * exact, (date, name, exact)


def test_scores_are_found_by_exact_key(spark, workdir):
    scores = spark.range(5000).select(F.concat(F.lit("P"), "id").alias("customer_unique_id"),
                                      (F.col("id") / 5000).alias("repeat_score"))
    store_scores(scores, workdir)
    stored = spark.read.parquet(workdir)
    assert [tuple(r) for r in customer_score_lookup(stored, "P1250").collect()] == [("P1250", 0.25)]
    assert not customer_score_lookup(stored, "p1250").count() and not customer_score_lookup(stored, "P1250 ").count()
