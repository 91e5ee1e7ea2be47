"""Order cleaning, the upsert as a pure function, and order data checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.columns import clean_order_columns, utc_date
from encore.operators.merge import clean_export, clean_feed, merge_orders, with_keys
from encore.operators.skew import lookup_join
from encore.sources.tables import CLEAN_ORDER_COLUMNS, ORDER_COLUMNS, SCHEMAS

TS = "order_purchase_timestamp"

# Order statuses the marketplace emits, exactly as written.
KNOWN_STATUSES = ["created", "approved", "invoiced", "processing", "shipped",
                  "delivered", "canceled", "unavailable"]


def clean_orders(orders: DataFrame) -> DataFrame:
    """Cleaning step alone: drop rows without keys, add the derived columns."""
    return with_keys(orders).select(*clean_order_columns())


def orders_after_mark(orders: DataFrame, mark: dt.datetime | None) -> DataFrame:
    """Source rows a load run reads: purchased strictly after the mark, or all rows."""
    rows = orders.select(*ORDER_COLUMNS)
    if mark is None:
        return rows
    return rows.where(F.col(TS) > F.lit(mark).cast("timestamp"))


def initial_clean_orders(headers: DataFrame) -> DataFrame:
    """The cleaned order table an initial load builds: one row per order id."""
    return clean_export(headers)


def upsert_orders(target: DataFrame, feed: DataFrame) -> DataFrame:
    """The cleaned table after merging every feed row (no mark) into ``target``."""
    return merge_orders(target, clean_feed(feed)).select(*CLEAN_ORDER_COLUMNS)


def order_upsert(headers: DataFrame, feed: DataFrame) -> DataFrame:
    """Export cleaned, then the whole change feed merged into it."""
    return upsert_orders(initial_clean_orders(headers), feed)


def order_state_as_of(headers: DataFrame, feed: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The cleaned order table as known at ``as_of``: only feed rows landed by then."""
    known = feed.where(F.col("landed_at") <= F.lit(as_of).cast("timestamp"))
    return order_upsert(headers, known)


# --------------------------------------------------------------- checks

def load_gaps(loaded: DataFrame, current: DataFrame) -> DataFrame:
    """Orders of ``current`` that ``loaded`` lacks (missing) or holds with another status or time (stale)."""
    compared = ["order_status", TS, "order_delivered_customer_date"]
    held = loaded.select("order_id", F.struct(*compared).alias("held"))
    now = current.select("order_id", F.struct(*compared).alias("now"))
    gap = F.when(F.col("held").isNull(), F.lit("missing")).when(~F.col("held").eqNullSafe(F.col("now")), F.lit("stale"))
    return (now.join(held, "order_id", "left").withColumn("gap", gap).where(F.col("gap").isNotNull())
            .select("order_id", "gap", F.col("held.order_status").alias("loaded_status"),
                    F.col("now.order_status").alias("current_status")))



def order_row_validation(orders: DataFrame) -> DataFrame:
    """One row per failing order row and failed check, with the reason."""
    checks = F.array(
        F.when(F.col("order_id").isNull(), F.lit("missing_order_id")),
        F.when(F.col("customer_id").isNull(), F.lit("missing_customer_id")),
        F.when(F.col(TS).isNull(), F.lit("missing_purchase_time")),
        F.when(~F.coalesce(F.col("order_status").isin(*KNOWN_STATUSES), F.lit(False)),
               F.lit("unknown_status")),
    )
    reasons = F.filter(checks, lambda r: r.isNotNull())
    return (orders.select("order_id", "customer_id", "order_status", TS,
                          F.explode(reasons).alias("reason")))


def valid_orders(orders: DataFrame) -> DataFrame:
    """Rows passing every check of ``order_row_validation``."""
    ok = (F.col("order_id").isNotNull() & F.col("customer_id").isNotNull() & F.col(TS).isNotNull()
          & F.coalesce(F.col("order_status").isin(*KNOWN_STATUSES), F.lit(False)))
    return orders.where(ok)


def duplicate_order_keys(orders: DataFrame) -> DataFrame:
    """Order ids on two or more export rows, with distinct rows and statuses."""
    rows = orders.select(*ORDER_COLUMNS).where(F.col("order_id").isNotNull())
    # Distinct over the whole row as a struct: NULL fields compare equal.
    whole = F.struct(*[F.col(c) for c in ORDER_COLUMNS])
    return (rows.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(whole).alias("distinct_rows"),
        F.count_distinct("order_status").alias("statuses"))
        .where(F.col("rows") >= 2))


def unknown_account_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Order and account pairs whose account is missing from the customer table."""
    pairs = with_keys(orders).groupBy("order_id", "customer_id").agg(F.count(F.lit(1)).alias("rows"))
    # Unknown accounts first, one row each, so a hot account never meets the
    # customer table row by row; the pairs then attach through a salted lookup.
    unknown = (pairs.select("customer_id").distinct()
               .join(customers.select("customer_id"), "customer_id", "left_anti"))
    return lookup_join(pairs, unknown, ["customer_id"], "inner", salt_by=["order_id"]) \
        .select("order_id", "customer_id", "rows")


def orphan_order_lines(orders: DataFrame, feed: DataFrame, items: DataFrame) -> DataFrame:
    """Lines whose order id is in neither the export nor the change feed."""
    # Distinct first: replayed feed rows repeat an order id many times.
    known = orders.select("order_id").unionByName(feed.select("order_id")) \
        .where(F.col("order_id").isNotNull()).distinct()
    lines = items.select("order_id", "order_item_id", "seller_id", "price") \
        .dropDuplicates(["order_id", "order_item_id"])
    return lines.join(known, "order_id", "left_anti")


def payment_reconciliation(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose payments differ from the price plus freight of their lines."""
    ids = orders.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    lines = items.select("order_id", "order_item_id", "price", "freight_value") \
        .dropDuplicates(["order_id", "order_item_id"])
    item_totals = lines.groupBy("order_id").agg(
        (F.coalesce(F.sum("price"), F.lit(0)) + F.coalesce(F.sum("freight_value"), F.lit(0)))
        .alias("items_total"))
    paid = payments.select("order_id", "payment_sequential", "payment_value") \
        .dropDuplicates(["order_id", "payment_sequential"]) \
        .groupBy("order_id").agg(F.sum("payment_value").alias("paid_total"))
    money = "decimal(22,2)"
    out = ids.join(item_totals, "order_id", "left").join(paid, "order_id", "left").select(
        "order_id",
        F.coalesce(F.col("items_total"), F.lit(0)).cast(money).alias("items_total"),
        F.coalesce(F.col("paid_total"), F.lit(0)).cast(money).alias("paid_total"))
    return (out.where(F.col("items_total") != F.col("paid_total"))
            .withColumn("difference", (F.col("paid_total") - F.col("items_total")).cast(money)))


def update_feed_dedup(feed: DataFrame) -> DataFrame:
    """Every change of the feed once; replays of an update id are identical copies."""
    cols = [f.name for f in SCHEMAS["order_updates"].fields]
    return feed.select(*cols).dropDuplicates(["update_id"])


def late_arriving_updates(feed: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Per landing day: changes, those landed more than a day late, and the longest delay."""
    changes = update_feed_dedup(feed)
    delay = F.unix_micros("landed_at") - F.unix_micros("updated_at")
    delay_h = delay / F.lit(3_600_000_000)
    return (changes.groupBy(utc_date("landed_at").alias("landed_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(delay > F.lit(late_after_hours * 3_600_000_000), F.lit(1))).alias("late_rows"),
        F.max(delay_h).cast("double").alias("max_delay_hours")))
