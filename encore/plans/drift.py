"""Drift of the model's inputs: each month's first orders against the earlier ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.columns import utc_date
from encore.plans.model import MODEL_INPUTS

# Running counts are taken within slices of the value range, so no single task orders all values of an input.
SLICES = 64


def _input_counts(features: DataFrame, baseline_end: dt.datetime) -> DataFrame:
    """How often each month's persons (baseline: NULL month) have each value of each input."""
    bought = F.col("first_order_date")
    month = F.when(bought >= F.lit(baseline_end).cast("timestamp"), F.trunc(utc_date("first_order_date"), "month"))
    inputs = F.array(*[F.struct(F.lit(c).alias("feature"),
                                F.round(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), 6).alias("value"))
                       for c in MODEL_INPUTS])
    return (features.select(month.alias("month"), F.inline(inputs))
            .groupBy("month", "feature", "value").agg(F.count(F.lit(1)).alias("n")))


def _before_slice(counts: DataFrame, group: list[str], name: str) -> DataFrame:
    """Per group and slice, the group's persons in earlier slices and in all of them."""
    whole = Window.partitionBy(*group)
    return counts.select(*group, "slice", (F.sum("n").over(whole.orderBy("slice")) - F.col("n")).alias(f"{name}_before"),
                         F.sum("n").over(whole).alias(f"{name}_total"))


def input_drift(features: DataFrame, baseline_end: dt.datetime) -> DataFrame:
    """Per month from ``baseline_end`` on and model input: means, and the distance from the baseline.

    The distance is the two-sample Kolmogorov-Smirnov statistic: the greatest difference between the shares of persons
    at or below any value. Without baseline persons it is NULL.
    """
    counts = _input_counts(features, baseline_end)
    cuts = counts.groupBy("feature").agg(F.percentile_approx(
        "value", F.array(*[F.lit(i / SLICES) for i in range(1, SLICES)])).alias("cuts"))
    # One row of cuts for each model input.
    sliced = counts.join(F.broadcast(cuts), "feature").withColumn(
        "slice", F.size(F.filter("cuts", lambda cut: cut < F.col("value")))).drop("cuts")

    in_baseline = F.col("month").isNull()
    values = sliced.groupBy("feature", "slice", "value").agg(
        F.coalesce(F.sum(F.when(in_baseline, F.col("n"))), F.lit(0)).alias("base_n"),
        F.collect_list(F.when(~in_baseline, F.struct("month", "n"))).alias("months"))
    upto = Window.partitionBy("feature", "slice").orderBy("value")
    points = values.withColumn("base_upto", F.sum("base_n").over(upto)).select(
        "feature", "slice", "value", "base_n", "base_upto", F.inline("months"))
    month_upto = Window.partitionBy("month", "feature", "slice").orderBy("value")
    points = points.withColumn("month_upto", F.sum("n").over(month_upto))

    base_slices = values.groupBy("feature", "slice").agg(F.sum("base_n").alias("n"))
    month_slices = sliced.where(~in_baseline).groupBy("month", "feature", "slice").agg(F.sum("n").alias("n"))
    points = (points.join(_before_slice(base_slices, ["feature"], "base"), ["feature", "slice"])
              .join(_before_slice(month_slices, ["month", "feature"], "month"), ["month", "feature", "slice"]))

    # Between two values of the month only the baseline's share grows, so the greatest difference lies at a value of the
    # month or just below one.
    month_seen, base_seen = F.col("month_before") + F.col("month_upto"), F.col("base_before") + F.col("base_upto")
    base_total = F.when(F.col("base_total") > 0, F.col("base_total"))
    at = F.abs(month_seen / F.col("month_total") - base_seen / base_total)
    below = F.abs((month_seen - F.col("n")) / F.col("month_total") - (base_seen - F.col("base_n")) / base_total)
    mean = F.sum(F.col("value") * F.col("n")) / F.sum("n")
    by_month = points.groupBy("month", "feature").agg(
        F.sum("n").alias("persons"), mean.alias("month_mean"), F.max(F.greatest(at, below)).alias("distance"))
    baseline = counts.where(in_baseline).groupBy("feature").agg(mean.alias("baseline_mean"))
    return by_month.join(baseline, "feature", "left").select(
        "month", "feature", "persons", "month_mean", "baseline_mean", "distance")
