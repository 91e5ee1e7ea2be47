"""Skew-safe operators against plain joins and brute force, on made-up skewed keys."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from encore.operators.latest import latest_per_key
from encore.operators.skew import count_later_points, hot_keys, lookup_join
from encore.operators.ticks import bucket_counts, trailing_counts


def skewed_facts(spark, n=4000, hot_share=0.4, seed=7):
    """Made-up facts where key 'hot' holds a large share of the rows."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rnd.random() < hot_share else f"k{rnd.randrange(200)}"
        rows.append((f"r{i}", key, rnd.randrange(1000)))
    rows.append(("r-null", None, 5))
    return spark.createDataFrame(rows, "row_id string, key string, t int")


def test_hot_keys_finds_the_hot_key(spark):
    hot = hot_keys(skewed_facts(spark), ["key"])
    assert hot is not None
    keys = [r["key"] for r in hot.collect()]
    assert keys[0] == "hot" and None not in keys
    assert all(r["_salts"] >= 2 for r in hot.collect())


def test_lookup_join_equals_plain_join(spark):
    facts = skewed_facts(spark)
    dim = spark.createDataFrame([("hot", "H")] + [(f"k{i}", f"V{i}") for i in range(0, 200, 2)],
                                "key string, value string")
    for how in ("inner", "left"):
        got = sorted(tuple(r) for r in lookup_join(facts, dim, ["key"], how, salt_by=["row_id"])
                     .select("row_id", "key", "t", "value").collect())
        want = sorted(tuple(r) for r in facts.join(dim, "key", how)
                      .select("row_id", "key", "t", "value").collect())
        assert got == want, how


def test_lookup_join_spreads_the_hot_key(spark):
    facts = skewed_facts(spark)
    dim = spark.createDataFrame([("hot", "H")], "key string, value string")
    joined = lookup_join(facts, dim, ["key"], "inner", salt_by=["row_id"])
    plan = joined._jdf.queryExecution().analyzed().toString()
    assert "_salt" in plan


def test_count_later_points_brute_force(spark):
    rnd = random.Random(3)
    points = [(f"p{i}", "hot" if i % 2 else f"k{i % 7}", rnd.randrange(50)) for i in range(1500)]
    points += [(f"d{i}", "hot", 10) for i in range(5)]  # repeated times
    marks = [(f"m{i}", "hot" if i % 3 == 0 else f"k{i % 7}", rnd.randrange(50)) for i in range(300)]
    p = spark.createDataFrame(points, "pid string, key string, t int")
    m = spark.createDataFrame(marks, "mid string, key string, t int")
    want = {mid: sum(1 for _, pk, pt in points if pk == key and pt > t) for mid, key, t in marks}
    for width in (1, 7, 100):
        later = count_later_points(p, m, ["key"], "t", ["mid"], F.floor(F.col("t") / width))
        assert {r["mid"]: r["later"] for r in later.collect()} == want


def test_count_later_points_with_missing_values(spark):
    p = spark.createDataFrame([("a", 1), ("a", 5), ("a", None), (None, 9)], "key string, t int")
    m = spark.createDataFrame([("m0", "a", None), ("m1", "a", 1), ("m2", None, 3), ("m3", "b", 0)],
                              "mid string, key string, t int")
    later = count_later_points(p, m, ["key"], "t", ["mid"], F.floor(F.col("t") / 2))
    assert {r["mid"]: r["later"] for r in later.collect()} == {"m0": 2, "m1": 1, "m2": 1, "m3": 0}


def test_count_later_points_copies_no_row(spark):
    p = spark.createDataFrame([("hot", i) for i in range(2000)], "key string, t int")
    m = spark.createDataFrame([("m", "hot", 10)], "mid string, key string, t int")
    later = count_later_points(p, m, ["key"], "t", ["mid"], F.floor(F.col("t") / 60))
    assert "Generate" not in later._jdf.queryExecution().toString()
    assert later.first()["later"] == 1989


def test_latest_per_key_nulls_lowest(spark):
    df = spark.createDataFrame([("a", None, "x"), ("a", 2, "y"), ("a", 2, "z"), ("b", None, "q")],
                               "k string, v int, w string")
    got = {r["k"]: (r["v"], r["w"]) for r in latest_per_key(df, ["k"], ["v"]).collect()}
    assert got == {"a": (2, "z"), "b": (None, "q")}


def test_trailing_counts_brute_force(spark):
    rnd = random.Random(5)
    times = [rnd.randrange(0, 20 * 3600) for _ in range(400)]
    events = spark.createDataFrame([(t,) for t in times], "s long").select(
        F.timestamp_seconds("s").alias("ts"))
    got = {r["tick_index"]: r["events"] for r in
           trailing_counts(bucket_counts(events, "ts", 300), 3600, 300).collect()}
    want = {}
    for k in range(0, 20 * 12 + 14):
        tick = k * 300
        n = sum(1 for t in times if tick - 3600 <= t < tick)
        if n:
            want[k] = n
    assert got == want
