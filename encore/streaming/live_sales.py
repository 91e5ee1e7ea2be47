"""The daily sales summary, kept current from the changes of the cleaned orders.

Counts and sums of a day are adjusted by what a micro-batch adds and takes back. Distinct persons are not additive, so a
second table keeps, per day, how many orders each person has. A person joins a day's customers when that count leaves 0
and leaves them when it returns to 0.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.columns import utc_date
from encore.plans import storage
from encore.plans.features import distinct_lines
from encore.plans.reports import MONEY
from encore.streaming.change_consumers import TS, read_epochs_before, signed_orders

COUNTS = ["orders", "customers", "delivered_orders", "canceled_orders"]
DAYS_SCHEMA = ("sales_date date, orders long, customers long, delivered_orders long, canceled_orders long, "
               f"revenue {MONEY}, freight {MONEY}, delivery_days long, delivery_orders long")
PERSONS_SCHEMA = "sales_date date, customer_unique_id string, orders long"
MEASURES = [field.split(" ")[0] for field in DAYS_SCHEMA.split(", ")[1:]]


def _person_changes(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """By how much the number of orders of each person changes on each day.

    Orders are summed by account first, so an account with very many orders is one row a day when it meets its person.
    """
    by_account = orders.groupBy("sales_date", "customer_id").agg(F.sum("sign").alias("sign")).where("sign != 0")
    return (by_account.join(customers.select("customer_id", "customer_unique_id"), "customer_id")
            .groupBy("sales_date", "customer_unique_id").agg(F.sum("sign").alias("orders")).where("orders != 0"))


def _customer_changes(changed: DataFrame, before: DataFrame) -> DataFrame:
    """By how much each day's number of distinct persons changes."""
    key = ["sales_date", "customer_unique_id"]
    known = before.join(changed.select(*key), key, "left_semi").groupBy(*key).agg(F.sum("orders").alias("_before"))
    had = F.coalesce(F.col("_before"), F.lit(0))
    change = (had + F.col("orders") > 0).cast("int") - (had > 0).cast("int")
    return changed.join(known, key, "left").groupBy("sales_date").agg(F.sum(change).alias("customers"))


def _money_changes(orders: DataFrame, items: DataFrame) -> DataFrame:
    """By how much each day's revenue and freight change; canceled orders have none."""
    counted = (orders.where("is_canceled = 0").groupBy("sales_date", "order_id")
               .agg(F.sum("sign").alias("sign")).where("sign != 0"))
    lines = items.join(counted.select("order_id"), "order_id", "left_semi")
    totals = distinct_lines(lines.select("order_id", "order_item_id", "price", "freight_value")).groupBy(
        "order_id").agg(F.sum("price").alias("price"), F.sum("freight_value").alias("freight_value"))
    return counted.join(totals, "order_id").groupBy("sales_date").agg(
        F.sum(F.col("sign") * F.col("price")).alias("revenue"),
        F.sum(F.col("sign") * F.col("freight_value")).alias("freight"))


def keep_sales_current(root: str, customers: DataFrame, items: DataFrame) -> Callable[[DataFrame, int], None]:
    """The step that applies a micro-batch of order changes to the summary under ``root``."""

    def apply(changes: DataFrame, epoch: int) -> None:
        spark = changes.sparkSession
        orders = signed_orders(changes).where(F.col(TS).isNotNull()).withColumn("sales_date", utc_date(TS))
        persons_path = f"{root}/day_persons/epoch={epoch}"
        _person_changes(orders, customers).write.mode("overwrite").parquet(persons_path)
        persons = spark.read.schema(PERSONS_SCHEMA).parquet(persons_path)
        before = read_epochs_before(spark, f"{root}/day_persons", epoch, PERSONS_SCHEMA)

        signed = lambda column: F.sum(F.col("sign") * F.col(column))
        counts = orders.groupBy("sales_date").agg(
            F.sum("sign").alias("orders"), signed("is_delivered").alias("delivered_orders"),
            signed("is_canceled").alias("canceled_orders"), signed("delivery_days").alias("delivery_days"),
            F.sum(F.when(F.col("delivery_days").isNotNull(), F.col("sign"))).alias("delivery_orders"))
        parts = [counts, _customer_changes(persons, before), _money_changes(orders, items)]
        # The last summary holds every day; its few rows are written anew.
        last = storage.epochs(spark, f"{root}/days", epoch)[-1:]
        parts += [spark.read.schema(DAYS_SCHEMA).parquet(f"{root}/days/epoch={n}") for n in last]
        together = parts[0]
        for part in parts[1:]:
            together = together.unionByName(part, allowMissingColumns=True)
        days = together.groupBy("sales_date").agg(
            *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in MEASURES])
        typed = [F.col(name).cast(kind) for name, kind in (field.split(" ") for field in DAYS_SCHEMA.split(", "))]
        days.select(*typed).coalesce(1).write.mode("overwrite").parquet(f"{root}/days/epoch={epoch}")

    return apply


def read_live_sales(spark: SparkSession, root: str) -> DataFrame:
    """The summary after the last finished micro-batch, with the columns of the daily sales summary."""
    last = storage.epochs(spark, f"{root}/days")[-1]
    days = spark.read.schema(DAYS_SCHEMA).parquet(f"{root}/days/epoch={last}")
    return days.where("orders > 0").select(
        "sales_date", *COUNTS, "revenue", "freight",
        F.when(F.col("delivery_orders") > 0, F.col("delivery_days") / F.col("delivery_orders"))
        .alias("avg_delivery_days"))
