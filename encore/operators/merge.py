"""The order upsert as a pure DataFrame operator.

A merge keyed by ``order_id``: a source winner that matches a target row
replaces only the status-related columns; an unmatched winner is inserted
whole; nothing is deleted. The result also tells, per row, what the merge
did, so the change rows and load counts come from the same single join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.columns import clean_order_columns
from encore.operators.latest import latest_per_key
from encore.sources.tables import CLEAN_ORDER_COLUMNS, ORDER_COLUMNS

# Columns a matched source row replaces; every other column keeps its value,
# the year and month partition columns included, so a row never moves.
UPDATED_COLUMNS = [
    "order_status",
    "order_purchase_timestamp",
    "order_delivered_customer_date",
    "delivery_days",
    "is_delivered",
    "is_canceled",
]

# Tie-breaking order of the export: latest purchase, then the other columns.
EXPORT_ORDER = [
    "order_purchase_timestamp",
    "order_delivered_customer_date",
    "order_delivered_carrier_date",
    "order_approved_at",
    "order_status",
    "customer_id",
    "order_estimated_delivery_date",
]

# Tie-breaking order of the change feed: latest change, then greatest id.
FEED_ORDER = ["updated_at", "update_id"]

# What a change row keeps of the order as it was before, so that a consumer can take back what it counted.
PREVIOUS_COLUMNS = {
    "previous_status": "order_status",
    "previous_purchase_timestamp": "order_purchase_timestamp",
    "previous_delivered_customer_date": "order_delivered_customer_date",
}

# Column names of the version a feed-applied row carries.
VERSION_COLUMNS = ["version_updated_at", "version_update_id"]


def with_keys(df: DataFrame) -> DataFrame:
    """Rows whose order and account keys are both present."""
    return df.where(F.col("order_id").isNotNull() & F.col("customer_id").isNotNull())


def clean_export(rows: DataFrame) -> DataFrame:
    """One cleaned row per order id of export rows (the export tie rule)."""
    winners = latest_per_key(with_keys(rows).select(*ORDER_COLUMNS), ["order_id"],
                             EXPORT_ORDER, keep=ORDER_COLUMNS)
    return winners.select(*clean_order_columns())


def clean_feed(rows: DataFrame, keep_version: bool = False) -> DataFrame:
    """One cleaned row per order id of change-feed rows: the latest change wins."""
    winners = latest_per_key(with_keys(rows).select(*ORDER_COLUMNS, *FEED_ORDER),
                             ["order_id"], FEED_ORDER, keep=ORDER_COLUMNS + FEED_ORDER)
    extra = [F.col("updated_at").alias(VERSION_COLUMNS[0]),
             F.col("update_id").alias(VERSION_COLUMNS[1])] if keep_version else []
    return winners.select(*clean_order_columns(), *extra)


def merge_orders(target: DataFrame, winners: DataFrame, versioned: bool = False) -> DataFrame:
    """Merge cleaned source winners (one per order id) into cleaned target rows.

    Returns the merged rows with the clean columns, the target's values of
    ``PREVIOUS_COLUMNS`` and ``change_type``: ``insert``, ``update`` (some
    column changed), ``same`` (matched, nothing changed) or NULL (target row
    not in the source).

    With ``versioned`` both sides carry the version of the change they hold;
    a source row older than the stored version leaves the row alone, so a
    late-arriving change never overrides a later one.
    """
    cols = CLEAN_ORDER_COLUMNS + (VERSION_COLUMNS if versioned else [])
    t = target.select(*cols).withColumn("_in_t", F.lit(True))
    s = winners.select(*cols).withColumn("_in_s", F.lit(True))
    joined = t.alias("t").join(s.alias("s"), F.col("t.order_id") == F.col("s.order_id"), "full_outer")
    return _combine(joined, cols, versioned)


def _combine(joined: DataFrame, cols: list[str], versioned: bool) -> DataFrame:
    in_t = F.col("t._in_t").isNotNull()
    in_s = F.col("s._in_s").isNotNull()
    apply = in_s
    if versioned:
        # The stored version is NULL for export rows: any change is newer.
        newer = F.struct(F.col("s.version_updated_at"), F.col("s.version_update_id")) > \
            F.struct(F.col("t.version_updated_at"), F.col("t.version_update_id"))
        apply = in_s & (~in_t | F.col("t.version_updated_at").isNull() | newer)
    replaced = set(UPDATED_COLUMNS) | (set(VERSION_COLUMNS) if versioned else set())
    out = []
    for c in cols:
        if c in replaced:
            expr = F.when(apply, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}"))
        else:
            expr = F.when(in_t, F.col(f"t.{c}")).otherwise(F.col(f"s.{c}"))
        out.append(expr.alias(c))
    merged = joined.select(
        *out,
        *[F.col(f"t.{c}").alias(name) for name, c in PREVIOUS_COLUMNS.items()],
        F.col("t._in_t").alias("_in_t"),
        F.col("s._in_s").alias("_in_s"),
        *[F.col(f"t.{c}").alias(f"_t_{c}") for c in CLEAN_ORDER_COLUMNS],
    )
    differs = F.greatest(*[~F.col(c).eqNullSafe(F.col(f"_t_{c}")) for c in CLEAN_ORDER_COLUMNS])
    change = (F.when(F.col("_in_t").isNull(), F.lit("insert"))
              .when(F.col("_in_s").isNull(), F.lit(None).cast("string"))
              .when(differs, F.lit("update"))
              .otherwise(F.lit("same")))
    return merged.withColumn("change_type", change).select(*cols, *PREVIOUS_COLUMNS, "change_type")


def change_rows(merged: DataFrame, batch_id: int, changed_at) -> DataFrame:
    """Inserts, real updates and deletions of a batch, stamped with the batch and time."""
    return (merged.where(F.col("change_type").isin("insert", "update", "delete"))
            .select(*CLEAN_ORDER_COLUMNS,
                    F.lit(batch_id).cast("long").alias("batch_id"),
                    F.lit(changed_at).cast("timestamp").alias("changed_at"),
                    "change_type", *PREVIOUS_COLUMNS))
