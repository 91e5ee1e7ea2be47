"""Declared schemas of the marketplace tables and their readers.

Every table is read with an explicit schema, so a file with a drifted type
fails at read time instead of producing silently different results, and the
scan reads only the columns and row groups a job needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, TS, I, L = T.StringType(), T.TimestampType(), T.IntegerType(), T.LongType()
MONEY = T.DecimalType(12, 2)

# The eight columns of an order row, in export order.
ORDER_COLUMNS = [
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
]

# Columns of the cleaned order table: the order row plus derived columns.
CLEAN_ORDER_COLUMNS = ORDER_COLUMNS + [
    "order_year",
    "order_month",
    "is_delivered",
    "is_canceled",
    "delivery_days",
]

_ORDER_FIELDS = [
    T.StructField("order_id", S),
    T.StructField("customer_id", S),
    T.StructField("order_status", S),
    T.StructField("order_purchase_timestamp", TS),
    T.StructField("order_approved_at", TS),
    T.StructField("order_delivered_carrier_date", TS),
    T.StructField("order_delivered_customer_date", TS),
    T.StructField("order_estimated_delivery_date", TS),
]

SCHEMAS: dict[str, T.StructType] = {
    "customers": T.StructType([
        T.StructField("customer_id", S),
        T.StructField("customer_unique_id", S),
        T.StructField("customer_zip_code_prefix", S),
        T.StructField("customer_city", S),
        T.StructField("customer_state", S),
    ]),
    "order_headers": T.StructType(_ORDER_FIELDS),
    "order_items": T.StructType([
        T.StructField("order_id", S),
        T.StructField("order_item_id", I),
        T.StructField("product_id", S),
        T.StructField("seller_id", S),
        T.StructField("shipping_limit_date", TS),
        T.StructField("price", MONEY),
        T.StructField("freight_value", MONEY),
    ]),
    "order_payments": T.StructType([
        T.StructField("order_id", S),
        T.StructField("payment_sequential", I),
        T.StructField("payment_type", S),
        T.StructField("payment_installments", I),
        T.StructField("payment_value", MONEY),
    ]),
    "order_updates": T.StructType(
        [T.StructField("update_id", L)] + _ORDER_FIELDS + [
            T.StructField("updated_at", TS),
            T.StructField("landed_at", TS),
        ]
    ),
    "order_deletions": T.StructType([
        T.StructField("deletion_id", L),
        T.StructField("order_id", S),
        T.StructField("deleted_at", TS),
        T.StructField("landed_at", TS),
    ]),
}

CLEAN_ORDER_SCHEMA = T.StructType(_ORDER_FIELDS + [
    T.StructField("order_year", I),
    T.StructField("order_month", I),
    T.StructField("is_delivered", I),
    T.StructField("is_canceled", I),
    T.StructField("delivery_days", I),
])


def table_path(root: str, name: str) -> str:
    """Location of a named table under a data folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a data folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    """Read several tables of a data folder by name."""
    return {name: read_table(spark, root, name) for name in names}
