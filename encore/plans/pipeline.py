"""The end-to-end run: load, features, training, publishing, scoring, sales summary."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.plans import features as fe
from encore.plans import loading as ld
from encore.plans import model as md
from encore.plans import reports as rp
from encore.plans import scoring as sc
from encore.sources.tables import read_tables


@dataclass(frozen=True)
class Warehouse:
    """Locations of every table the pipeline writes under one folder."""

    root: str

    @property
    def orders(self) -> ld.OrderStore:
        return ld.OrderStore(f"{self.root}/orders")

    @property
    def features(self) -> str:
        return f"{self.root}/customer_features"

    @property
    def model(self) -> str:
        return f"{self.root}/models/repeat_model"

    @property
    def forest_nodes(self) -> str:
        return f"{self.root}/models/repeat_model_nodes"

    @property
    def scores(self) -> str:
        return f"{self.root}/customer_scores"

    @property
    def daily_sales(self) -> str:
        return f"{self.root}/daily_sales_summary"


class StepFailed(RuntimeError):
    """A pipeline step failed; the run stopped there."""


def _step(name: str, fn):
    try:
        return fn()
    except Exception as exc:
        raise StepFailed(f"pipeline step '{name}' failed: {exc}") from exc


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Replace a table with ``df`` and return the stored table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def run_full_pipeline(spark: SparkSession, data_dir: str, warehouse: Warehouse,
                      run_at: dt.datetime) -> DataFrame:
    """Run every step in order; return new orders, feature rows, accuracy and scored rows."""
    t = read_tables(spark, data_dir, "customers", "order_headers", "order_items", "order_payments")
    store = warehouse.orders
    has_runs, _ = ld.current_mark(spark, store)
    batch_id = 0
    if has_runs:
        batch_id = int(ld.read_log(spark, store).agg(F.max("batch_id")).first()[0]) + 1
    loaded = _step("load", lambda: ld.run_order_load(
        spark, store, t["order_headers"], batch_id, run_at, rule="export"))
    feats = _step("features", lambda: write_table(
        fe.first_order_features(t["customers"], t["order_headers"], t["order_items"],
                                t["order_payments"]), warehouse.features))
    feature_rows = feats.count()
    trained = _step("training", lambda: md.train(feats))
    accuracy = _step("evaluation", lambda: md.holdout_accuracy(
        md.holdout_predictions(trained, feats)).first()["accuracy"])
    _step("publish", lambda: (
        md.save_model(trained, warehouse.model),
        sc.save_forest_nodes(sc.forest_nodes_from_model(spark, warehouse.model, trained),
                             warehouse.forest_nodes),
        sc.register_predict_repeat(spark, sc.load_forest_nodes(spark, warehouse.forest_nodes))))
    scores = _step("scoring", lambda: write_table(sc.score_customers(trained, feats), warehouse.scores))
    scored_rows = scores.count()
    _step("sales summary", lambda: write_table(
        rp.daily_sales_summary(ld.read_clean_orders(spark, store), t["customers"], t["order_items"]),
        warehouse.daily_sales))
    return spark.createDataFrame(
        [(loaded.rows_read, feature_rows, float(accuracy) if accuracy is not None else None,
          scored_rows)],
        "new_orders bigint, feature_rows bigint, accuracy double, scored_rows bigint")
