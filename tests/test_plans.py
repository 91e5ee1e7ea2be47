"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

import datetime as dt
import re

from encore.operators.merge import clean_feed
from encore.plans import features as fe
from encore.plans import loading as ld
from tests import builders as b

UTC = dt.timezone.utc


def formatted(df) -> str:
    return df._sc._jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted")


def test_merge_reads_only_touched_partitions(spark, workdir):
    store = ld.OrderStore(workdir)
    export = b.orders(spark, [("o1", "c1", "shipped", "2018-01-05", None),
                              ("o2", "c2", "shipped", "2018-02-05", None),
                              ("o3", "c3", "shipped", "2018-03-05", None)])
    ld.run_order_load(spark, store, export, 0, dt.datetime(2018, 6, 1, tzinfo=UTC), rule="export")
    # A made-up change to the February order only.
    feed = b.updates(spark, [(1, "o2", "c2", "delivered", "2018-02-05", "2018-02-09", "2018-02-09")])
    merged, parts, counts = ld._merge_touched(spark, store, clean_feed(feed))
    assert parts == 1 and counts == (0, 1)
    plan = formatted(merged)
    assert "PartitionFilters: [" in plan and "order_month" in plan.split("PartitionFilters: [", 1)[1]


def test_feature_scan_pushes_filters_and_prunes_columns(spark):
    c = b.customers(spark, [("c1", "u1", "x", "S")])
    o = b.orders(spark, [("o1", "c1", "delivered", "2018-01-01", "2018-01-03")])
    path = f"{spark.conf.get('spark.checkpoint.dir')}/plan_orders"
    o.write.mode("overwrite").parquet(path)
    stored = spark.read.schema(o.schema).parquet(path)
    plan = formatted(fe.first_order_features(c, stored, b.items(spark, []), b.payments(spark, [])))
    scan = [block for block in plan.split("Scan parquet") if path.split("/")[-1] in block][0]
    assert "EqualTo(order_status,delivered)" in scan
    read_schema = scan.split("ReadSchema:", 1)[1].split("\n", 1)[0]
    assert "order_approved_at" not in read_schema and "order_estimated_delivery_date" not in read_schema


def test_first_order_uses_aggregates_not_windows(spark):
    c = b.customers(spark, [("c1", "u1", "x", "S")])
    o = b.orders(spark, [("o1", "c1", "delivered", "2018-01-01", "2018-01-03")])
    plan = formatted(fe.person_first_orders(c, o))
    assert "Window" not in plan


def test_older_reading_deals_order_lines_by_order_alone(spark):
    """Repeated lines are not removed before their distinct count; two made-up orders of one moment merge."""
    c = b.customers(spark, [("c1", "u1", "x", "S")])
    o = b.orders(spark, [("o1", "c1", "delivered", "2018-01-01", None), ("o2", "c1", "delivered", "2018-01-01", None)])
    lines = b.items(spark, [("o1", 1, 10, None), ("o1", 1, 10, None), ("o1", 2, None, 1), ("o2", 1, 4, 2),
                            ("o2", None, 6, None), (None, 7, 99, 99)])
    result = fe.first_order_features_as_coded(c, o, lines, b.payments(spark, []))
    assert not re.search(r"hashpartitioning\(order_id#\d+, order_item_id#\d+", formatted(result))
    row = result.first()
    assert (row["first_order_items_count"], row["first_order_total_spend"], row["first_order_avg_item_price"],
            row["first_order_total_freight"]) == (2, 30.0, 7.5, 3.0)
