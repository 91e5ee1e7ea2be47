"""Sales reports, repeat-rate views, score reports and customer data checks.

Reports that need a person or a state for each order pre-aggregate per
(period, account) before looking the account up in the customer table.
The guest-checkout account then reaches that join as one row per period,
not one row per order.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions.columns import month_start, score_bucket, segment, utc_date, week_start
from encore.operators.skew import lookup_join
from encore.plans.features import distinct_lines
from encore.session import ship_package

TS = "order_purchase_timestamp"
MONEY = "decimal(22,2)"

# Probabilities reported by the first-order spend quantiles.
SPEND_QUANTILES = [0.1, 0.25, 0.5, 0.75, 0.9, 0.99]
# Accuracy of the approximate percentiles: rank error at most 1/accuracy of n.
PERCENTILE_ACCURACY = 10_000
# Relative standard deviation of the approximate distinct-person count.
DISTINCT_RSD = 0.01


# ------------------------------------------------------------- sales

def sales_summary(orders: DataFrame, customers: DataFrame, items: DataFrame,
                  period: Column, period_name: str) -> DataFrame:
    """Orders, persons, deliveries, cancellations, revenue, freight and delivery time per period.

    ``orders`` are cleaned rows, one per order id. Measures are computed from
    orders directly, never added up from smaller periods, because distinct
    persons do not add up.
    """
    o = orders.where(F.col(TS).isNotNull()).select(
        "order_id", "customer_id", "is_delivered", "is_canceled", "delivery_days",
        period.alias(period_name))
    counts = o.groupBy(period_name).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("is_delivered").cast("long").alias("delivered_orders"),
        F.sum("is_canceled").cast("long").alias("canceled_orders"),
        F.avg("delivery_days").cast("double").alias("avg_delivery_days"),
    )
    per_account = o.select(period_name, "customer_id").where(F.col("customer_id").isNotNull()).distinct()
    persons = (per_account.join(customers.select("customer_id", "customer_unique_id"), "customer_id")
               .groupBy(period_name).agg(F.count_distinct("customer_unique_id").alias("customers")))
    lines = distinct_lines(items.select("order_id", "order_item_id", "price", "freight_value"))
    money = (lines.join(o.where(F.col("is_canceled") == 0).select("order_id", period_name), "order_id")
             .groupBy(period_name).agg(F.sum("price").alias("_rev"), F.sum("freight_value").alias("_fr")))
    out = counts.join(persons, period_name, "left").join(money, period_name, "left")
    return out.select(
        period_name, "orders",
        F.coalesce(F.col("customers"), F.lit(0)).cast("long").alias("customers"),
        "delivered_orders", "canceled_orders",
        F.coalesce(F.col("_rev"), F.lit(0)).cast(MONEY).alias("revenue"),
        F.coalesce(F.col("_fr"), F.lit(0)).cast(MONEY).alias("freight"),
        "avg_delivery_days",
    )


def daily_sales_summary(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """The daily sales dashboard table, per UTC purchase date."""
    return sales_summary(orders, customers, items, utc_date(TS), "sales_date")


def weekly_sales_report(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """The weekly report, per week starting Monday."""
    return sales_summary(orders, customers, items, week_start(utc_date(TS)), "week_start")


def payment_mix_monthly(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per purchase month and payment type: orders, payment rows and amount."""
    o = orders.where(F.col(TS).isNotNull()).select("order_id", month_start(TS).alias("month"))
    pays = payments.select("order_id", "payment_sequential", "payment_type", "payment_value") \
        .dropDuplicates(["order_id", "payment_sequential"])
    return (pays.join(o, "order_id").groupBy("month", "payment_type").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("payments"),
        F.sum("payment_value").cast(MONEY).alias("value")))


def order_status_counts(orders: DataFrame) -> DataFrame:
    """Orders per purchase month and status as stored (NULL month for NULL purchase time)."""
    return orders.groupBy(month_start(TS).alias("month"), "order_status").agg(
        F.count(F.lit(1)).alias("orders"))


def late_deliveries_weekly(orders: DataFrame) -> DataFrame:
    """Per week of the promised day: delivered orders, late ones and their share."""
    d = orders.where((F.col("is_delivered") == 1)
                     & F.col("order_delivered_customer_date").isNotNull()
                     & F.col("order_estimated_delivery_date").isNotNull())
    late = utc_date("order_delivered_customer_date") > utc_date("order_estimated_delivery_date")
    agg = d.groupBy(week_start(utc_date("order_estimated_delivery_date")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count(F.when(late, F.lit(1))).alias("late_orders"))
    return agg.withColumn("late_share", (F.col("late_orders") / F.col("delivered_orders")).cast("double"))


def state_sales_monthly(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """Per purchase month and customer state: orders and revenue of orders not canceled."""
    o = orders.where(F.col(TS).isNotNull()).select(
        "order_id", "customer_id", "is_canceled", month_start(TS).alias("month"))
    lines = distinct_lines(items.select("order_id", "order_item_id", "price"))
    order_rev = lines.groupBy("order_id").agg(F.sum("price").alias("_rev"))
    per_order = o.join(order_rev, "order_id", "left").withColumn(
        "_rev", F.when(F.col("is_canceled") == 0, F.col("_rev")))
    per_account = per_order.groupBy("month", "customer_id").agg(
        F.count(F.lit(1)).alias("_orders"), F.sum("_rev").alias("_rev"))
    with_state = per_account.join(customers.select("customer_id", "customer_state"),
                                  "customer_id", "left")
    return with_state.groupBy("month", "customer_state").agg(
        F.sum("_orders").cast("long").alias("orders"),
        F.coalesce(F.sum("_rev"), F.lit(0)).cast(MONEY).alias("revenue"))


def person_order_history(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """Per person: orders, deliveries, accounts, first and last purchase, delivered spend."""
    o = orders.where(F.col(TS).isNotNull()).select("order_id", "customer_id", "is_delivered", TS)
    lines = distinct_lines(items.select("order_id", "order_item_id", "price"))
    order_spend = lines.groupBy("order_id").agg(F.sum("price").alias("_spend"))
    per_account = (o.join(order_spend, "order_id", "left")
                   .groupBy("customer_id").agg(
                       F.count(F.lit(1)).alias("_orders"),
                       F.sum("is_delivered").alias("_delivered"),
                       F.min(TS).alias("_first"),
                       F.max(TS).alias("_last"),
                       F.sum(F.when(F.col("is_delivered") == 1, F.col("_spend"))).alias("_spend")))
    persons = per_account.join(customers.select("customer_id", "customer_unique_id"), "customer_id")
    return persons.groupBy("customer_unique_id").agg(
        F.sum("_orders").cast("long").alias("orders"),
        F.sum("_delivered").cast("long").alias("delivered_orders"),
        F.count(F.lit(1)).alias("accounts"),
        F.min("_first").alias("first_purchase"),
        F.max("_last").alias("last_purchase"),
        F.coalesce(F.sum("_spend"), F.lit(0)).cast(MONEY).alias("delivered_spend"))


def approx_daily_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per UTC purchase date: exact distinct orders and an estimate of distinct persons."""
    rows = orders.where(F.col(TS).isNotNull() & F.col("customer_id").isNotNull()).select(
        "order_id", "customer_id", utc_date(TS).alias("sales_date"))
    # Each account once a day, so the hot account is gone before the join and each day keeps one sketch.
    accounts = rows.select("sales_date", "customer_id").distinct()
    persons = (accounts.join(customers.select("customer_id", "customer_unique_id"), "customer_id")
               .groupBy("sales_date")
               .agg(F.approx_count_distinct("customer_unique_id", DISTINCT_RSD).alias("_persons")))
    known = lookup_join(rows, customers.select("customer_id").distinct(), ["customer_id"], salt_by=["order_id"])
    orders_per_day = known.groupBy("sales_date").agg(F.count_distinct("order_id").alias("orders"))
    return orders_per_day.join(persons, "sales_date").select("sales_date", "orders",
                      F.least(F.col("_persons"), F.col("orders")).cast("long").alias("customers"))


def top_sellers_by_items(items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sellers with most order lines (ties by seller id), with orders and revenue."""
    lines = distinct_lines(items.select("order_id", "order_item_id", "seller_id", "price"))
    per_seller = lines.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("price").cast(MONEY).alias("revenue"))
    top = per_seller.orderBy(F.desc("lines"), F.asc("seller_id")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("lines"), F.asc("seller_id"))).cast("int"))
    return ranked.select("rank", "seller_id", "lines", "orders", "revenue")


# ------------------------------------------------------- repeat rates

def _repeat_rate(features: DataFrame, group: Column, name: str) -> DataFrame:
    return features.groupBy(group.alias(name)).agg(
        F.count(F.lit(1)).alias("persons"),
        F.sum("is_repeat").cast("long").alias("repeaters"),
    ).withColumn("repeat_rate", (F.col("repeaters") / F.col("persons")).cast("double"))


def repeat_rate_by_cohort_month(features: DataFrame) -> DataFrame:
    """Repeat rate per month of the first delivered order."""
    return _repeat_rate(features, month_start("first_order_date"), "cohort_month")


def repeat_rate_by_state(features: DataFrame) -> DataFrame:
    """Repeat rate per customer state of the first order's account."""
    return _repeat_rate(features, F.col("customer_state"), "customer_state")


def repeat_rate_by_delivery_days(features: DataFrame) -> DataFrame:
    """Repeat rate against the first order's delivery days (NULL its own group)."""
    return _repeat_rate(features, F.col("first_order_delivery_days"), "first_order_delivery_days")


def first_order_spend_quantiles(features: DataFrame, quantiles: list[float] | None = None) -> DataFrame:
    """Approximate percentiles of first-order spend (rank error within 1% of n)."""
    qs = quantiles or SPEND_QUANTILES
    spend = features.where(F.col("first_order_total_spend").isNotNull())
    approx = spend.agg(F.percentile_approx("first_order_total_spend", qs, PERCENTILE_ACCURACY)
                       .alias("_v"))
    return approx.select(F.posexplode("_v").alias("_i", "spend")).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("_i") + 1).alias("q"),
        F.col("spend").cast("double").alias("spend"))


# ------------------------------------------------------------ scores

def score_segments(scores: DataFrame) -> DataFrame:
    """Scored customers per repeat-probability segment (empty segments absent)."""
    return scores.groupBy(segment("repeat_score").alias("segment")).agg(
        F.count(F.lit(1)).alias("customers"))


def score_histogram(scores: DataFrame) -> DataFrame:
    """Scores rounded to two decimals, with counts, ascending, NULL last."""
    return (scores.groupBy(score_bucket("repeat_score").alias("score_bucket"))
            .agg(F.count(F.lit(1)).alias("customers"))
            .orderBy(F.asc_nulls_last("score_bucket")))


def segments_by_state(scores: DataFrame) -> DataFrame:
    """Segments per customer state, with each segment's share of the state's rows."""
    counts = scores.groupBy("customer_state", segment("repeat_score").alias("segment")).agg(
        F.count(F.lit(1)).alias("customers"))
    state_total = F.sum("customers").over(Window.partitionBy("customer_state"))
    return counts.withColumn("share", (F.col("customers") / state_total).cast("double"))


def top_repeat_prospects(scores: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` customers most likely to buy again, ranked (NULL scores last)."""
    order = [F.desc_nulls_last("repeat_score"), F.asc("customer_unique_id")]
    top = scores.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "customer_unique_id", "customer_id", "customer_state", "repeat_score")


def store_scores(scores: DataFrame, path: str) -> None:
    """Store scores in the order of their person key, with Bloom filters, for lookups of single persons."""
    key = "customer_unique_id"
    (scores.repartitionByRange(key).sortWithinPartitions(key).write.mode("overwrite")
     .option(f"parquet.bloom.filter.enabled#{key}", "true").option("parquet.block.size", 16 << 20).parquet(path))


def customer_score_lookup(scores: DataFrame, person: str) -> DataFrame:
    """The score of one person key, matched exactly; no row when absent.

    Of scores that ``store_scores`` wrote, only the row groups that may hold the key are read.
    """
    return scores.where(F.col("customer_unique_id") == F.lit(person)).select(
        "customer_unique_id", "repeat_score")


# ----------------------------------------------------- customer checks

def city_key_text(value: str | None) -> str | None:
    """Compatibility-decomposed, without combining marks, lower case, single-spaced."""
    if value is None:
        return None
    text = unicodedata.normalize("NFKD", value)
    text = "".join(ch for ch in text if not unicodedata.combining(ch))
    return re.sub(r"\s+", " ", text.lower()).strip()


@F.pandas_udf(T.StringType())
def city_key(cities: pd.Series) -> pd.Series:
    """Spelling-insensitive key of a city name (see ``city_key_text``)."""
    return cities.map(city_key_text)


def city_spelling_variants(customers: DataFrame) -> DataFrame:
    """City keys written in two or more ways, with spellings and accounts.

    Accounts are first counted per raw spelling, so the key function runs
    once per distinct spelling rather than once per account.
    """
    ship_package(customers.sparkSession)
    raw = customers.where(F.col("customer_city").isNotNull()).groupBy("customer_city").agg(
        F.count(F.lit(1)).alias("_accounts"))
    keyed = raw.withColumn("city_key", city_key(F.col("customer_city")))
    return (keyed.groupBy("city_key").agg(
        F.count(F.lit(1)).alias("spellings"),
        F.sum("_accounts").cast("long").alias("accounts"))
        .where(F.col("spellings") >= 2))


def multi_account_persons(customers: DataFrame) -> DataFrame:
    """Persons with two or more accounts, and how many city spellings they use."""
    return (customers.groupBy("customer_unique_id").agg(
        F.count_distinct("customer_id").alias("accounts"),
        F.count_distinct("customer_city").alias("city_spellings"))
        .where(F.col("accounts") >= 2))
