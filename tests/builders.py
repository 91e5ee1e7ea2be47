"""Small made-up tables for hand-worked tests (all rows are invented)."""

from __future__ import annotations

import datetime as dt

from encore.sources.tables import SCHEMAS

UTC = dt.timezone.utc


def ts(text: str | None) -> dt.datetime | None:
    """'2018-01-01 23:00' (or a bare date) as a UTC instant."""
    if text is None:
        return None
    fmt = "%Y-%m-%d %H:%M" if " " in text else "%Y-%m-%d"
    return dt.datetime.strptime(text, fmt).replace(tzinfo=UTC)


def customers(spark, rows):
    """rows: (account, person, city, state)."""
    return spark.createDataFrame([(a, p, "00000", c, s) for a, p, c, s in rows], SCHEMAS["customers"])


def orders(spark, rows):
    """rows: (order, account, status, purchased, delivered)."""
    out = []
    for o, a, st, bought, got in rows:
        b = ts(bought)
        out.append((o, a, st, b, b, b, ts(got), b))
    return spark.createDataFrame(out, SCHEMAS["order_headers"])


def items(spark, rows):
    """rows: (order, line, price, freight)."""
    from decimal import Decimal
    return spark.createDataFrame(
        [(o, n, "p1", "s1", ts("2018-01-01"),
          None if p is None else Decimal(str(p)), None if f is None else Decimal(str(f)))
         for o, n, p, f in rows], SCHEMAS["order_items"])


def payments(spark, rows):
    """rows: (order, sequential, type, installments)."""
    from decimal import Decimal
    return spark.createDataFrame([(o, s, t, i, Decimal("1.00")) for o, s, t, i in rows],
                                 SCHEMAS["order_payments"])


def updates(spark, rows):
    """rows: (update id, order, account, status, purchased, updated, landed)."""
    out = []
    for uid, o, a, st, bought, upd, landed in rows:
        b = ts(bought)
        out.append((uid, o, a, st, b, b, None, None, b, ts(upd), ts(landed)))
    return spark.createDataFrame(out, SCHEMAS["order_updates"])
