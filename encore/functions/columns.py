"""Column expressions: UTC calendar parts, order flags, score segments.

Calendar parts are computed from the instant's microseconds since the epoch,
so they are UTC dates whatever the session time zone is, and they stay
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from encore.sources.tables import ORDER_COLUMNS

MICROS_PER_DAY = 86_400_000_000

# Status values the cleaning step turns into flags (exact match, case counts).
DELIVERED = "delivered"
CANCELED = "canceled"

# Score thresholds of the repeat-probability segments.
HIGH_FROM = 0.7
MEDIUM_FROM = 0.4


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day_number(ts: str | Column) -> Column:
    """Whole days since 1970-01-01 of an instant, in UTC (NULL stays NULL)."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(utc_day_number(ts))


def month_start(ts: str | Column) -> Column:
    """First day of the UTC month of an instant."""
    return F.trunc(utc_date(ts), "month")


def week_start(day: str | Column) -> Column:
    """The Monday on or before a date."""
    return F.trunc(_col(day), "week")


def status_flag(status: str | Column, value: str) -> Column:
    """1 when the status equals ``value`` exactly, else 0 (NULL gives 0)."""
    return F.when(_col(status) == F.lit(value), F.lit(1)).otherwise(F.lit(0))


def delivery_days(purchase: str | Column, delivered: str | Column) -> Column:
    """UTC date of delivery minus UTC date of purchase; NULL if either is NULL."""
    return (utc_day_number(delivered) - utc_day_number(purchase)).cast("int")


def clean_order_columns(purchase: str = "order_purchase_timestamp") -> list[Column]:
    """The eight order columns followed by the five derived cleaning columns."""
    day = utc_date(purchase)
    return [F.col(c) for c in ORDER_COLUMNS] + [
        F.year(day).alias("order_year"),
        F.month(day).alias("order_month"),
        status_flag("order_status", DELIVERED).alias("is_delivered"),
        status_flag("order_status", CANCELED).alias("is_canceled"),
        delivery_days(purchase, "order_delivered_customer_date").alias("delivery_days"),
    ]


def segment(score: str | Column) -> Column:
    """High from 0.7, Medium from 0.4, otherwise Low (a NULL score is Low)."""
    s = _col(score)
    return (F.when(s >= F.lit(HIGH_FROM), F.lit("High"))
            .when(s >= F.lit(MEDIUM_FROM), F.lit("Medium"))
            .otherwise(F.lit("Low")))


def score_bucket(score: str | Column) -> Column:
    """Score rounded to two decimals, halves away from zero."""
    return F.round(_col(score), 2)
