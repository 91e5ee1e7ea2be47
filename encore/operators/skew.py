"""Skew-safe joins and rank counts.

The order tables have hot keys: one guest-checkout account, a single person,
holds a large share of all orders. Any shuffle keyed on that account or
person would send those rows to one task. These operators find the hot keys
with one partially aggregated count, then spread their rows over several
salted sub-keys. They replicate only the bounded partner rows of the hot
keys.

A hot key holds at least half of a shuffle partition's fair share, so there
are at most twice as many hot keys as partitions. That bounds what reaches the
driver and what is broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _shuffle_partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def hot_keys(df: DataFrame, key: Sequence[str], share: float | None = None,
             min_rows: int = 2) -> DataFrame | None:
    """Keys holding more than ``share`` of the non-NULL-key rows, with a salt count.

    The default share is half a shuffle partition's fair share. Returns a
    small local DataFrame (``key`` columns plus ``_salts``), or None when no
    key is hot. At most ``1 / share`` rows can reach the driver.
    """
    key = list(key)
    parts = _shuffle_partitions(df)
    if share is None:
        share = 1.0 / (2 * parts)
    keyed = df.select(*key).where(F.greatest(*[F.col(k).isNotNull() for k in key])
                                  if len(key) > 1 else F.col(key[0]).isNotNull())
    counts = keyed.groupBy(*key).agg(F.count(F.lit(1)).alias("_rows"))
    total_row = counts.agg(F.sum("_rows").alias("total")).first()
    total = int(total_row["total"] or 0) if total_row else 0
    if total == 0:
        return None
    threshold = max(min_rows, math.ceil(total * share))
    top = counts.where(F.col("_rows") >= threshold).collect()
    if not top:
        return None
    fair = max(1, total // parts)
    rows = []
    for r in top:
        salts = max(2, math.ceil(r["_rows"] / fair))
        rows.append(tuple(r[k] for k in key) + (salts,))
    fields = [df.schema[k] for k in key]
    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in fields]
                          + [T.StructField("_salts", T.IntegerType(), False)])
    return df.sparkSession.createDataFrame(rows, schema)


def lookup_join(fact: DataFrame, dim: DataFrame, on: Sequence[str], how: str = "inner",
                salt_by: Sequence[str] | None = None, hot: DataFrame | None = None,
                detect: bool = True) -> DataFrame:
    """Join a fact table to a table with at most one row per key, salting hot keys.

    Fact rows of a hot key are spread over ``_salts`` sub-keys by a hash of
    ``salt_by`` (deterministic, so a recomputed task produces the same rows).
    The single matching row of ``dim`` is copied once per sub-key. Cold keys
    join as usual. ``how`` is ``inner`` or ``left`` (fact side kept).
    """
    on = list(on)
    if how not in ("inner", "left"):
        raise ValueError("lookup_join supports inner and left joins")
    if hot is None and detect:
        hot = hot_keys(fact, on)
    if hot is None:
        return fact.join(dim, on, how)
    salt_cols = list(salt_by) if salt_by else [c for c in fact.columns if c not in on]
    hot_b = F.broadcast(hot)
    fact_s = (fact.join(hot_b, on, "left")
              .withColumn("_salt", F.when(F.col("_salts").isNull(), F.lit(0))
                          .otherwise(F.pmod(F.xxhash64(*salt_cols), F.col("_salts")).cast("int")))
              .drop("_salts"))
    dim_s = (dim.join(hot_b, on, "left")
             .withColumn("_salt", F.explode(
                 F.when(F.col("_salts").isNull(), F.array(F.lit(0)))
                 .otherwise(F.sequence(F.lit(0), F.col("_salts") - 1))))
             .drop("_salts"))
    return fact_s.join(dim_s, on + ["_salt"], how).drop("_salt")


def count_later_points(points: DataFrame, marks: DataFrame, key: Sequence[str],
                       ts: str, mark_id: Sequence[str], span: Column) -> DataFrame:
    """For every mark, the number of points of the same key with a strictly later ``ts``.

    ``points`` and ``marks`` both carry ``key`` and ``ts``; marks are
    identified by ``mark_id``. Each is counted as it appears. ``span`` cuts
    time into spans, such as the hour of ``ts``, and must not fall as ``ts``
    rises. A mark's count is that of the later points in its own span plus
    the totals of all later spans. Points reach a span as one count for each
    time, so a hot key is spread over its spans and no row is copied.
    A missing ``ts`` is earlier than any other.
    Returns ``mark_id`` columns plus ``later``.
    """
    key = list(key)
    mark_id = list(mark_id)
    placed = [*key, F.col(ts).alias("_ts"), span.alias("_span")]
    counts = points.select(*placed).groupBy(*key, "_span", "_ts").agg(F.count(F.lit(1)).alias("_n"))
    both = counts.unionByName(marks.select(*placed, F.lit(0).cast("long").alias("_n"), *mark_id),
                              allowMissingColumns=True)
    # Latest first; at equal times marks come before points, so only points
    # strictly later than a mark precede it.
    within = (Window.partitionBy(*key, "_span").orderBy(F.desc("_ts"), F.asc("_n"))
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    counted = both.withColumn("_within", F.sum("_n").over(within)).where(F.col("_n") == 0)

    place = {c: f"_of_{c}" for c in [*key, "_span"]}
    totals = both.groupBy(*[F.col(c).alias(name) for c, name in place.items()]).agg(F.sum("_n").alias("_total"))
    after = (Window.partitionBy(*[place[c] for c in key]).orderBy(F.desc(place["_span"]))
             .rowsBetween(Window.unboundedPreceding, -1))
    totals = totals.select(*place.values(), F.coalesce(F.sum("_total").over(after), F.lit(0)).alias("_after"))
    same = [F.col(c).eqNullSafe(F.col(name)) for c, name in place.items()]
    return counted.join(totals, same).groupBy(*mark_id).agg(
        F.sum(F.col("_within") + F.col("_after")).alias("later"))
