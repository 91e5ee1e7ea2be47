"""Pick one row per key by an ordering, as an aggregate.

A ``max`` over a struct whose leading fields are the ordering keeps the
winner in a single aggregation. Spark combines it map-side, so a key that
holds a large share of the rows is reduced to one row per task before the
shuffle. A ``row_number`` window would sort every row of that key in one task.
Struct comparison puts NULL fields lowest, the order the load rules use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str],
                   keep: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` (NULL lowest).

    ``keep`` lists the other columns carried from the winner, in output order
    (by default every non-key column). Rows that tie on ``order`` are broken
    by the kept columns in their given order, so the result is deterministic.
    """
    key = list(key)
    order = list(order)
    keep = [c for c in (keep if keep is not None else df.columns) if c not in key]
    tail = [c for c in keep if c not in order]
    fields = order + tail
    packed = F.struct(*[F.col(c).alias(f"_{i}") for i, c in enumerate(fields)])
    best = df.groupBy(*key).agg(F.max(packed).alias("_best"))
    return best.select(*key, *[F.col(f"_best._{fields.index(c)}").alias(c) for c in keep])


def earliest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str],
                     keep: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key``: the row with the least ``order`` (NULL lowest)."""
    key = list(key)
    order = list(order)
    keep = [c for c in (keep if keep is not None else df.columns) if c not in key]
    tail = [c for c in keep if c not in order]
    fields = order + tail
    packed = F.struct(*[F.col(c).alias(f"_{i}") for i, c in enumerate(fields)])
    best = df.groupBy(*key).agg(F.min(packed).alias("_best"))
    return best.select(*key, *[F.col(f"_best._{fields.index(c)}").alias(c) for c in keep])
