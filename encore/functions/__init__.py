"""Column expressions shared by the jobs."""

from encore.functions.columns import (
    clean_order_columns,
    delivery_days,
    month_start,
    score_bucket,
    segment,
    status_flag,
    utc_date,
    utc_day_number,
    week_start,
)

__all__ = [
    "clean_order_columns",
    "delivery_days",
    "month_start",
    "score_bucket",
    "segment",
    "status_flag",
    "utc_date",
    "utc_day_number",
    "week_start",
]
