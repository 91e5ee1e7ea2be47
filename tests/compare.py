"""Row comparison of a Spark result with a DuckDB result, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pandas as pd

TABLES = ["customers", "order_headers", "order_items", "order_payments", "order_updates"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the tables registered as views under their names."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(value):
    if value is None or value is pd.NaT:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, pd.Timestamp):
        if value is pd.NaT:
            return None
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "tolist"):
        return _norm(value.tolist())
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    return value


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def spark_rows(df, columns):
    return [tuple(_norm(getattr(r, c) if not isinstance(r, dict) else r[c]) for c in columns)
            for r in df.select(*columns).collect()]


def diff(spark_df, con: duckdb.DuckDBPyConnection, sql: str, limit: int = 5):
    """(ok, message): whether the rows of both results agree as multisets."""
    columns = spark_df.columns
    expected = con.execute(sql).fetchdf()
    if list(expected.columns) != columns:
        return False, f"columns differ: spark {columns} duckdb {list(expected.columns)}"
    got = sorted(spark_rows(spark_df, columns), key=_key)
    want = sorted(rows_of(expected, columns), key=_key)
    if got == want:
        return True, f"{len(got)} rows"
    from collections import Counter
    g, w = Counter(got), Counter(want)
    extra = list((g - w).elements())[:limit]
    missing = list((w - g).elements())[:limit]
    return False, f"spark {len(got)} rows, duckdb {len(want)}; extra {extra}; missing {missing}"
