"""Backtest of the repeat model: what would each quarter's model have said about that quarter's new customers?"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.plans import storage
from encore.plans.features import HORIZON_DAYS
from encore.plans.model import LABEL, MAX_DEPTH, NUM_TREES, fitting_rows, model_pipeline, probability_of_repeat

SCHEMA = "quarter_start date, customer_unique_id string, is_repeat int, probability double"
REPORT_SCHEMA = "quarter_start date, persons bigint, repeat_rate double, area_under_roc double"


def backtest(labelled: DataFrame, out: str, horizon_days: int = HORIZON_DAYS, num_trees: int = NUM_TREES,
             max_depth: int = MAX_DEPTH) -> DataFrame:
    """Score every quarter's persons with a forest fitted on the persons whose horizon had ended when it began.

    ``labelled`` holds the model inputs, ``first_order_date`` and ``is_repeat``, the label within the horizon. Quarters
    that began before both labels were known are left out. Each quarter's scores are written under ``out``.
    """
    spark = labelled.sparkSession
    quarter = F.date_trunc("quarter", "first_order_date")
    known_at = F.col("first_order_date") + F.make_dt_interval(F.lit(horizon_days))
    quarters = [r[0] for r in labelled.select(quarter.cast("date")).distinct().collect()]
    for start in sorted(quarters):
        rows = fitting_rows(labelled.where(known_at <= F.lit(start).cast("timestamp"))).persist()
        try:
            if rows.agg(F.count_distinct("_label")).first()[0] < 2:
                continue
            model = model_pipeline(num_trees, max_depth).fit(rows)
        finally:
            rows.unpersist()
        scored = model.transform(labelled.where(quarter.cast("date") == F.lit(start)))
        scored.select(F.lit(start).alias("quarter_start"), "customer_unique_id", F.col(LABEL).cast("int").alias(LABEL),
                      probability_of_repeat(scored).alias("probability")) \
            .write.mode("overwrite").parquet(f"{out}/quarter={start}")
    if not storage.has_data(spark, out):
        return spark.createDataFrame([], SCHEMA)
    return spark.read.parquet(out).drop("quarter")


def backtest_report(scores: DataFrame) -> DataFrame:
    """Per quarter: persons, repeat rate and area under the ROC curve (NULL where all persons have one label)."""
    area = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol=LABEL)
    quarters = scores.groupBy("quarter_start").agg(
        F.count(F.lit(1)).alias("persons"), F.avg(LABEL).alias("rate")).collect()
    rows = [(q["quarter_start"], q["persons"], q["rate"],
             area.evaluate(scores.where(F.col("quarter_start") == q["quarter_start"])) if 0 < q["rate"] < 1 else None)
            for q in quarters]
    return scores.sparkSession.createDataFrame(rows, REPORT_SCHEMA)
