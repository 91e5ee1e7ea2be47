"""First-order features and the repeat label.

Two readings of "the first order" are built:

- ``first_order_features``: per person (all of a person's accounts), the
  delivered order with the least (purchase time, order id, delivery time),
  its basket and payments, and whether any delivered order came strictly
  later. This is the training table of the repeat model.
- ``first_order_features_as_coded``: the older per-account computation, where
  every account's earliest delivered purchase is an anchor, item rows are
  weighted by the fan-out of anchors and payments, and the label needs more
  than one (anchor, later order) pair. It is kept for comparison with
  historical tables built that way.

Skew: a single guest-checkout account can hold a large share of all orders.
Per-account minima and maxima are aggregated before the account is joined to
its person, so that join sees one row per account. Where order-level rows
must meet person-level values, the operators in ``encore.operators.skew``
split the hot keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.columns import DELIVERED, delivery_days
from encore.operators.skew import count_later_points, lookup_join

TS = "order_purchase_timestamp"
DELIVERED_AT = "order_delivered_customer_date"
HORIZON_DAYS = 180

FEATURE_COLUMNS = [
    "customer_unique_id",
    "customer_id",
    "customer_city",
    "customer_state",
    "first_order_date",
    "first_order_delivery_days",
    "first_order_items_count",
    "first_order_total_spend",
    "first_order_avg_item_price",
    "first_order_total_freight",
    "first_order_payment_type",
    "first_order_payment_installments",
    "is_repeat",
]


def delivered_rows(orders: DataFrame, require_order_id: bool = True) -> DataFrame:
    """Order rows with status exactly 'delivered', an account and a purchase time."""
    cond = (F.col("order_status") == F.lit(DELIVERED)) & F.col("customer_id").isNotNull() \
        & F.col(TS).isNotNull()
    if require_order_id:
        cond = cond & F.col("order_id").isNotNull()
    return orders.where(cond).select("order_id", "customer_id", TS, DELIVERED_AT)


def accounts(customers: DataFrame) -> DataFrame:
    """Account to person, city and state."""
    return customers.select("customer_id", "customer_unique_id", "customer_city", "customer_state")


# ---------------------------------------------------------------- baskets

def distinct_lines(items: DataFrame) -> DataFrame:
    """Order lines, each (order id, line number) once; copies are identical."""
    return items.dropDuplicates(["order_id", "order_item_id"])


def line_totals(items: DataFrame) -> DataFrame:
    """Per order: line count, spend, priced lines, mean price and freight."""
    lines = distinct_lines(items.select("order_id", "order_item_id", "price", "freight_value"))
    agg = lines.groupBy("order_id").agg(
        F.count("order_item_id").alias("items_count"),
        F.sum("price").alias("_spend"),
        F.count("price").alias("_priced"),
        F.sum("freight_value").alias("_freight"),
    )
    return agg.select(
        "order_id",
        "items_count",
        F.col("_spend").cast("double").alias("total_spend"),
        F.when(F.col("_priced") > 0, F.col("_spend").cast("double") / F.col("_priced"))
        .alias("avg_item_price"),
        F.col("_freight").cast("double").alias("total_freight"),
    )


def payment_summary(payments: DataFrame) -> DataFrame:
    """Per order: greatest payment type (binary order) and most installments, separately."""
    return payments.groupBy("order_id").agg(
        F.max("payment_type").alias("payment_type"),
        F.max("payment_installments").alias("payment_installments"),
    )


def order_baskets(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Basket of every distinct order id of the export, orders without lines kept."""
    ids = orders.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    return (ids.join(line_totals(items), "order_id", "left")
            .select("order_id",
                    F.coalesce(F.col("items_count"), F.lit(0)).cast("long").alias("items_count"),
                    "total_spend", "avg_item_price", "total_freight"))


def order_payment_summary(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Payment type and installments of every distinct order id of the export."""
    ids = orders.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    return ids.join(payment_summary(payments), "order_id", "left") \
        .select("order_id", "payment_type", "payment_installments")


# ---------------------------------------------------------- first orders

def _account_firsts(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per account with a delivered order: its earliest and latest delivered order."""
    d = delivered_rows(orders)
    per_account = d.groupBy("customer_id").agg(
        F.min(F.struct(F.col(TS).alias("ts"), F.col("order_id").alias("order_id"),
                       F.col(DELIVERED_AT).alias("delivered"))).alias("first"),
        F.max(TS).alias("last"),
    )
    return per_account.join(accounts(customers), "customer_id")


def person_first_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per person: the first delivered order and the latest delivered purchase.

    Columns: customer_unique_id, customer_id, customer_city, customer_state,
    order_id, order_purchase_timestamp, order_delivered_customer_date,
    last_purchase.
    """
    acc = _account_firsts(customers, orders)
    best = acc.groupBy("customer_unique_id").agg(
        F.min(F.struct(
            F.col("first.ts").alias("ts"),
            F.col("first.order_id").alias("order_id"),
            F.col("first.delivered").alias("delivered"),
            F.col("customer_id").alias("customer_id"),
            F.col("customer_city").alias("customer_city"),
            F.col("customer_state").alias("customer_state"),
        )).alias("f"),
        F.max("last").alias("last_purchase"),
    )
    return best.select(
        "customer_unique_id",
        F.col("f.customer_id").alias("customer_id"),
        F.col("f.customer_city").alias("customer_city"),
        F.col("f.customer_state").alias("customer_state"),
        F.col("f.order_id").alias("order_id"),
        F.col("f.ts").alias(TS),
        F.col("f.delivered").alias(DELIVERED_AT),
        "last_purchase",
    )


def delivered_first_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Each person's first delivered order across all of the person's accounts."""
    return person_first_orders(customers, orders).select(
        "customer_unique_id", "customer_id", "order_id", TS, DELIVERED_AT)


def first_order_features(customers: DataFrame, orders: DataFrame, items: DataFrame,
                         payments: DataFrame) -> DataFrame:
    """The documented feature table: one row per person with a delivered order."""
    return features_of(person_first_orders(customers, orders), items, payments)


def features_of(first: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Features of given first orders, which have the columns of ``person_first_orders``."""
    joined = (first.join(line_totals(items), "order_id", "left")
              .join(payment_summary(payments), "order_id", "left"))
    return joined.select(
        "customer_unique_id",
        "customer_id",
        "customer_city",
        "customer_state",
        F.col(TS).alias("first_order_date"),
        delivery_days(TS, DELIVERED_AT).alias("first_order_delivery_days"),
        F.coalesce(F.col("items_count"), F.lit(0)).cast("long").alias("first_order_items_count"),
        F.col("total_spend").alias("first_order_total_spend"),
        F.col("avg_item_price").alias("first_order_avg_item_price"),
        F.col("total_freight").alias("first_order_total_freight"),
        F.col("payment_type").alias("first_order_payment_type"),
        F.col("payment_installments").alias("first_order_payment_installments"),
        F.when(F.col("last_purchase") > F.col(TS), F.lit(1)).otherwise(F.lit(0)).alias("is_repeat"),
    )


def _later_delivered(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct delivered orders of each person purchased strictly after the first.

    Order rows meet their person's first purchase through two skew-safe
    lookups: account to (person, first purchase), then order to account.
    """
    first = person_first_orders(customers, orders).select(
        "customer_unique_id", F.col(TS).alias("first_purchase"))
    account_first = lookup_join(accounts(customers).select("customer_id", "customer_unique_id"),
                                first, ["customer_unique_id"], salt_by=["customer_id"])
    rows = delivered_rows(orders).select("order_id", "customer_id", TS).distinct()
    with_first = lookup_join(rows, account_first, ["customer_id"], salt_by=["order_id"])
    return with_first.where(F.col(TS) > F.col("first_purchase"))


def repeat_labels(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Documented label: a delivered order strictly after the person's first one."""
    first = person_first_orders(customers, orders).select("customer_unique_id")
    later = _later_delivered(customers, orders).groupBy("customer_unique_id").agg(
        F.count_distinct("order_id").alias("orders_after_first"))
    return (first.join(later, "customer_unique_id", "left")
            .select("customer_unique_id",
                    F.when(F.col("orders_after_first") > 0, F.lit(1)).otherwise(F.lit(0))
                    .alias("is_repeat"),
                    F.coalesce(F.col("orders_after_first"), F.lit(0)).cast("long")
                    .alias("orders_after_first")))


def days_to_second_order(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per repeater: first and second delivered purchase and the days between them."""
    later = _later_delivered(customers, orders)
    second = later.groupBy("customer_unique_id").agg(
        F.min("first_purchase").alias("first_purchase"),
        F.min(TS).alias("second_purchase"))
    return second.select("customer_unique_id", "first_purchase", "second_purchase",
                         delivery_days("first_purchase", "second_purchase").alias("days"))


def repeat_within_horizon(customers: DataFrame, orders: DataFrame, observed_until: dt.datetime,
                          horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Whether each person ordered again within the horizon after the first delivered order.

    Only persons whose horizon ended by ``observed_until`` have a row, so recent customers do not count as
    non-repeaters for lack of time.
    """
    horizon = F.make_dt_interval(F.lit(horizon_days))
    first = person_first_orders(customers, orders).select("customer_unique_id", F.col(TS).alias("first_order_date"))
    closed = first.where(F.col("first_order_date") + horizon <= F.lit(observed_until).cast("timestamp"))
    second = _later_delivered(customers, orders).groupBy("customer_unique_id").agg(F.min(TS).alias("second"))
    in_time = F.col("second") <= F.col("first_order_date") + horizon
    return closed.join(second, "customer_unique_id", "left").select(
        "customer_unique_id", "first_order_date", F.when(in_time, F.lit(1)).otherwise(F.lit(0)).alias("is_repeat"))


# ------------------------------------------------------- as-coded reading

def account_anchors(customers: DataFrame, orders: DataFrame,
                    require_order_id: bool = False) -> DataFrame:
    """Earliest delivered purchase of every account that has one, with its person."""
    d = delivered_rows(orders, require_order_id=require_order_id)
    per_account = d.groupBy("customer_id").agg(F.min(TS).alias("first_order_date"))
    return per_account.join(customers.select("customer_id", "customer_unique_id"), "customer_id") \
        .select("customer_unique_id", "customer_id", "first_order_date")


def _person_rows(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Delivered order rows as they appear, with the person of their account."""
    rows = delivered_rows(orders)
    return lookup_join(rows, accounts(customers), ["customer_id"], salt_by=["order_id"])


def repeat_pairs(customers: DataFrame, orders: DataFrame,
                 anchors_require_order_id: bool = False,
                 person_rows: DataFrame | None = None) -> DataFrame:
    """Per person with an anchor: (anchor, strictly later delivered order row) pairs.

    Counted without forming the pairs: for each anchor, the number of the
    person's delivered rows after it, summed over the person's anchors.
    """
    anchors = account_anchors(customers, orders, require_order_id=anchors_require_order_id)
    rows = person_rows if person_rows is not None else _person_rows(customers, orders)
    points = rows.select("customer_unique_id", TS)
    marks = anchors.select("customer_unique_id", "customer_id",
                           F.col("first_order_date").alias(TS))
    later = count_later_points(points, marks, ["customer_unique_id"], TS,
                               mark_id=["customer_id"], span=F.date_trunc("hour", TS))
    per_anchor = marks.select("customer_unique_id", "customer_id").join(later, "customer_id", "left")
    return per_anchor.groupBy("customer_unique_id").agg(
        F.coalesce(F.sum("later"), F.lit(0)).cast("long").alias("pairs"))


def repeat_labels_as_coded(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """As-coded label: more than one (anchor, later delivered order row) pair."""
    pairs = repeat_pairs(customers, orders, anchors_require_order_id=False)
    return pairs.select("customer_unique_id", "pairs",
                        F.when(F.col("pairs") > 1, F.lit(1)).otherwise(F.lit(0)).alias("is_repeat"))


def first_order_features_as_coded(customers: DataFrame, orders: DataFrame, items: DataFrame,
                                  payments: DataFrame) -> DataFrame:
    """The per-account feature table with fan-out weights, as historically computed.

    A delivered order row qualifies when its purchase time equals an anchor of
    its person; ``m`` anchors at that time and ``p = max(1, payment rows)``
    weigh each of its item rows. Rows are grouped by account, purchase time
    and delivery time, so orders agreeing on all three merge.
    """
    anchors = account_anchors(customers, orders, require_order_id=True)
    m = anchors.groupBy("customer_unique_id", F.col("first_order_date").alias(TS)).agg(
        F.count(F.lit(1)).alias("m"))
    rows = _person_rows(customers, orders)
    qualifying = rows.join(m, ["customer_unique_id", TS])
    group = ["customer_unique_id", "customer_id", "customer_city", "customer_state", TS, DELIVERED_AT]

    item_rows = items.select("order_id", "order_item_id", "price", "freight_value")
    per_order_items = item_rows.groupBy("order_id").agg(
        F.sum("price").alias("_price_sum"),
        F.count("price").alias("_price_n"),
        F.sum("freight_value").alias("_freight_sum"),
    )
    per_order_pay = payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_pay_rows"),
        F.max("payment_type").alias("_type"),
        F.max("payment_installments").alias("_inst"),
    )
    weighted = (qualifying.join(per_order_items, "order_id", "left")
                .join(per_order_pay, "order_id", "left")
                .withColumn("_w", F.col("m") * F.greatest(F.lit(1), F.coalesce(F.col("_pay_rows"), F.lit(0)))))
    sums = weighted.groupBy(*group).agg(
        F.sum(F.col("_price_sum") * F.col("_w")).alias("_spend"),
        F.sum(F.col("_price_n") * F.col("_w")).alias("_priced"),
        F.sum(F.col("_freight_sum") * F.col("_w")).alias("_freight"),
        F.max("_type").alias("first_order_payment_type"),
        F.max("_inst").alias("first_order_payment_installments"),
    )
    # Distinct line numbers over all orders merged into a group. The group is
    # fixed by account, purchase and delivery time; delivery may be NULL, so
    # the count joins back null-safely. Repeated lines need no removal before a
    # distinct count.
    gkey = ["customer_id", TS, DELIVERED_AT]
    group_orders = qualifying.select(*gkey, "order_id").distinct()
    line_ids = item_rows.select("order_id", "order_item_id")
    counts = group_orders.join(line_ids, "order_id").groupBy(*gkey).agg(
        F.count_distinct("order_item_id").alias("_items"))
    counts = counts.select(*[F.col(c).alias(f"_k_{i}") for i, c in enumerate(gkey)], "_items")
    cond = [sums[c].eqNullSafe(counts[f"_k_{i}"]) for i, c in enumerate(gkey)]
    pairs = repeat_pairs(customers, orders, anchors_require_order_id=True, person_rows=rows)
    out = (sums.join(counts, cond, "left")
           .join(pairs, "customer_unique_id", "left"))
    return out.select(
        "customer_unique_id",
        "customer_id",
        "customer_city",
        "customer_state",
        F.col(TS).alias("first_order_date"),
        delivery_days(TS, DELIVERED_AT).alias("first_order_delivery_days"),
        F.coalesce(F.col("_items"), F.lit(0)).cast("long").alias("first_order_items_count"),
        F.col("_spend").cast("double").alias("first_order_total_spend"),
        F.when(F.col("_priced") > 0, F.col("_spend").cast("double") / F.col("_priced"))
        .alias("first_order_avg_item_price"),
        F.col("_freight").cast("double").alias("first_order_total_freight"),
        "first_order_payment_type",
        "first_order_payment_installments",
        F.when(F.col("pairs") > 1, F.lit(1)).otherwise(F.lit(0)).alias("is_repeat"),
    )


def create_first_order_features(customers: DataFrame, orders: DataFrame, items: DataFrame,
                                payments: DataFrame, semantics: str = "documented") -> DataFrame:
    """The feature table in one of its two readings: ``documented`` (per person) or ``as_coded``."""
    if semantics == "documented":
        return first_order_features(customers, orders, items, payments)
    if semantics == "as_coded":
        return first_order_features_as_coded(customers, orders, items, payments)
    raise ValueError(f"unknown semantics {semantics!r}: use 'documented' or 'as_coded'")
