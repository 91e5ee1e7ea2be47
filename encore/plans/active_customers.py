"""Distinct customers of trailing windows, counted from one small stored sketch per day.

Distinct counts do not add up over days, but HyperLogLog sketches merge. Each day's sketch is written once. Any range of
days is then counted from its sketches, without reading an order again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.columns import utc_date

TS = "order_purchase_timestamp"
# 2 ** 13 registers: a standard error of about 1 percent in 8 KB a day at most.
SKETCH_SIZE = 13
SCHEMA = "sketch binary, sales_date date"


def store_daily_sketches(orders: DataFrame, customers: DataFrame, path: str) -> None:
    """Write one sketch of persons for every purchase date of ``orders``; stored days without orders here stay.

    ``orders`` must hold all orders of their dates. Accounts are made distinct per day before they meet their person, so
    an account with very many orders is one row.
    """
    accounts = orders.where(F.col(TS).isNotNull()).select(utc_date(TS).alias("sales_date"), "customer_id").distinct()
    persons = accounts.join(customers.select("customer_id", "customer_unique_id"), "customer_id", "left")
    sketches = persons.groupBy("sales_date").agg(F.hll_sketch_agg("customer_unique_id", SKETCH_SIZE).alias("sketch"))
    (sketches.repartition("sales_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("sales_date").parquet(path))


def active_customers(spark: SparkSession, path: str, windows: tuple[int, ...] = (7, 28)) -> DataFrame:
    """Per stored day, the estimated distinct persons of that day and the days before it, for each window length."""
    days = spark.read.schema(SCHEMA).parquet(path)
    result = days.select("sales_date")
    for window in windows:
        ends = F.explode(F.sequence("sales_date", F.date_add("sales_date", window - 1))).alias("sales_date")
        merged = days.select("sketch", ends).groupBy("sales_date").agg(
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(f"customers_{window}d"))
        result = result.join(merged, "sales_date")
    return result
