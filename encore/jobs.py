"""Runnable jobs: each takes a Spark session and a data folder and returns a DataFrame.

The data folder holds the marketplace tables as ``<name>.parquet``. Jobs
that write tables (cleaned orders, load log and state, features, models,
scores, reports) write them into a new workspace under the session's
shared checkpoint folder (``spark.checkpoint.dir``) and return what they
stored. Parameters with defaults reproduce the standard reports; call the
plan functions in ``encore.plans`` directly for other settings.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.plans import features as fe
from encore.plans import loading as ld
from encore.plans import model as md
from encore.plans import monitoring as mo
from encore.plans import orders as od
from encore.plans import reports as rp
from encore.plans import scoring as sc
from encore.plans.active_customers import active_customers as count_active_customers
from encore.plans.active_customers import store_daily_sketches
from encore.plans.backtest import backtest, backtest_report
from encore.plans.deletions import run_deletions
from encore.plans.drift import input_drift
from encore.plans.pipeline import Warehouse, run_full_pipeline, write_table
from encore.session import apply_settings, new_workspace
from encore.sources.tables import CLEAN_ORDER_COLUMNS, read_table, read_tables

UTC = dt.timezone.utc
# When the order export was taken; the initial load runs then.
EXPORT_TAKEN_AT = dt.datetime(2023, 1, 1, tzinfo=UTC)
# When the whole change feed has landed; a one-off merge of the feed runs then.
FEED_COMPLETE_AT = dt.datetime(2023, 3, 1, tzinfo=UTC)
DEFAULT_MARK = dt.datetime(2022, 12, 1, tzinfo=UTC)
DEFAULT_AS_OF = dt.datetime(2023, 2, 1, tzinfo=UTC)
# First orders before this time are what later months' model inputs are compared with.
DRIFT_BASELINE_END = dt.datetime(2022, 7, 1, tzinfo=UTC)
DEFAULT_CONSUMED_THROUGH = dt.datetime(2023, 2, 15, tzinfo=UTC)

log = logging.getLogger("encore")


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    apply_settings(spark)
    t = read_tables(spark, data_dir, *names)
    return [t[n] for n in names]


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    c, o, i, p = _tables(spark, data_dir, "customers", "order_headers", "order_items",
                         "order_payments")
    return fe.first_order_features(c, o, i, p)


def _clean_export(spark: SparkSession, data_dir: str) -> DataFrame:
    (o,) = _tables(spark, data_dir, "order_headers")
    return od.initial_clean_orders(o)


# ------------------------------------------------------------- features

def first_order_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documented feature table (replacing it) and return it."""
    ws = Warehouse(new_workspace(spark, "features"))
    table = write_table(_features(spark, data_dir), ws.features)
    log.info("feature table %s: %d rows", ws.features, table.count())
    return table.select(*fe.FEATURE_COLUMNS)


def first_order_features_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    c, o, i, p = _tables(spark, data_dir, "customers", "order_headers", "order_items",
                         "order_payments")
    return fe.first_order_features_as_coded(c, o, i, p)


def delivered_first_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    c, o = _tables(spark, data_dir, "customers", "order_headers")
    return fe.delivered_first_orders(c, o)


def account_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    c, o = _tables(spark, data_dir, "customers", "order_headers")
    return fe.account_anchors(c, o)


def order_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    o, i = _tables(spark, data_dir, "order_headers", "order_items")
    return fe.order_baskets(o, i)


def order_payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    o, p = _tables(spark, data_dir, "order_headers", "order_payments")
    return fe.order_payment_summary(o, p)


def repeat_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    c, o = _tables(spark, data_dir, "customers", "order_headers")
    return fe.repeat_labels(c, o)


def repeat_labels_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    c, o = _tables(spark, data_dir, "customers", "order_headers")
    return fe.repeat_labels_as_coded(c, o)


def repeat_within_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat label within 180 days, for persons observed that long when the export was taken."""
    c, o = _tables(spark, data_dir, "customers", "order_headers")
    return fe.repeat_within_horizon(c, o, EXPORT_TAKEN_AT)


def days_to_second_order(spark: SparkSession, data_dir: str) -> DataFrame:
    c, o = _tables(spark, data_dir, "customers", "order_headers")
    return fe.days_to_second_order(c, o)


def features_from_current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features rebuilt from the cleaned orders after the whole feed is merged."""
    c, o, u, i, p = _tables(spark, data_dir, "customers", "order_headers", "order_updates",
                            "order_items", "order_payments")
    return fe.first_order_features(c, od.order_upsert(o, u), i, p)


# ---------------------------------------------------------------- model

def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return md.feature_matrix(_features(spark, data_dir))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return md.holdout_split(_features(spark, data_dir))


def _trained(spark: SparkSession, data_dir: str):
    ws = Warehouse(new_workspace(spark, "model"))
    feats = write_table(_features(spark, data_dir), ws.features)
    trained = md.train(feats)
    md.save_model(trained, ws.model)
    return ws, feats, trained


def repeat_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the model and its report; return predictions for the held-out persons."""
    ws, feats, trained = _trained(spark, data_dir)
    predictions = md.holdout_predictions(trained, feats)
    report = md.training_report(spark, trained, predictions)
    report.write.mode("overwrite").parquet(f"{ws.model}_report")
    row = report.first()
    log.info("model %s: holdout accuracy %.4f, top inputs %s", ws.model, row["accuracy"],
             row["top_features"])
    return predictions


def holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    _, feats, trained = _trained(spark, data_dir)
    return md.holdout_accuracy(md.holdout_predictions(trained, feats))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibration of the trained model on held-out persons, per tenth of probability."""
    _, feats, trained = _trained(spark, data_dir)
    return md.score_calibration(md.holdout_predictions(trained, feats))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, trained = _trained(spark, data_dir)
    return md.feature_importance(spark, trained)


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, trained = _trained(spark, data_dir)
    return md.top_features(md.feature_importance(spark, trained))


def model_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance of each new month's model inputs from those of the earlier first orders."""
    return input_drift(_features(spark, data_dir), DRIFT_BASELINE_END)


def model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each quarter's new customers with a model of what was known when the quarter began."""
    c, o = _tables(spark, data_dir, "customers", "order_headers")
    ws = Warehouse(new_workspace(spark, "backtest"))
    features = write_table(_features(spark, data_dir).drop("first_order_date", "is_repeat"), ws.features)
    labels = fe.repeat_within_horizon(c, o, EXPORT_TAKEN_AT)
    labelled = write_table(labels.join(features, "customer_unique_id"), f"{ws.root}/labelled")
    scores = backtest(labelled, f"{ws.root}/quarters")
    report = write_table(backtest_report(scores), f"{ws.root}/report")
    for row in report.orderBy("quarter_start").collect():
        log.info("backtest %s: %d persons, repeat rate %.4f, area under ROC %s", *row)
    return scores


def sql_function_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored model as ``predict_repeat`` and score every feature row in SQL."""
    ws, feats, trained = _trained(spark, data_dir)
    nodes = sc.forest_nodes_from_model(spark, ws.model, trained)
    sc.save_forest_nodes(nodes, ws.forest_nodes)
    sc.register_predict_repeat(spark, sc.load_forest_nodes(spark, ws.forest_nodes))
    return sc.sql_scores(spark, feats)


def customer_repeat_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every feature row with the trained model and write the scores table."""
    ws, feats, trained = _trained(spark, data_dir)
    return write_table(sc.score_customers(trained, feats), ws.scores)


def end_to_end_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole pipeline from an empty warehouse; one summary row."""
    apply_settings(spark)
    ws = Warehouse(new_workspace(spark, "pipeline"))
    return run_full_pipeline(spark, data_dir, ws, EXPORT_TAKEN_AT)


# ---------------------------------------------------------------- loads

def initial_store(spark: SparkSession, data_dir: str) -> tuple[ld.OrderStore, DataFrame]:
    apply_settings(spark)
    store = ld.OrderStore(new_workspace(spark, "orders"))
    headers = read_table(spark, data_dir, "order_headers")
    ld.initial_order_load(spark, store, headers, EXPORT_TAKEN_AT)
    return store, read_table(spark, data_dir, "order_updates")


def initial_order_load(spark: SparkSession, data_dir: str) -> DataFrame:
    store, _ = initial_store(spark, data_dir)
    return ld.read_clean_orders(spark, store).select(*CLEAN_ORDER_COLUMNS)


def incremental_order_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initial load, then one marked run over the change feed."""
    store, feed = initial_store(spark, data_dir)
    ld.run_order_load(spark, store, feed, 1, FEED_COMPLETE_AT, rule="feed", use_mark=True)
    return ld.read_clean_orders(spark, store).select(*CLEAN_ORDER_COLUMNS)


def upserted_store(spark: SparkSession, data_dir: str) -> ld.OrderStore:
    """A new warehouse after the initial load and one merge of the whole feed."""
    store, feed = initial_store(spark, data_dir)
    ld.run_order_load(spark, store, feed, 1, FEED_COMPLETE_AT, rule="feed", use_mark=False)
    return store


def order_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initial load, then the whole feed merged with no mark."""
    store = upserted_store(spark, data_dir)
    return ld.read_clean_orders(spark, store).select(*CLEAN_ORDER_COLUMNS)


def order_change_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change rows the whole-feed merge appended to the change table."""
    store = upserted_store(spark, data_dir)
    return ld.read_changes(spark, store).where(F.col("batch_id") == 1)


def _replayed_store(spark: SparkSession, data_dir: str) -> ld.OrderStore:
    """A new warehouse after the initial load and one run for every landing day."""
    store, feed = initial_store(spark, data_dir)
    ld.daily_order_loads(spark, store, feed)
    return store


def daily_incremental_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _replayed_store(spark, data_dir)
    return ld.read_clean_orders(spark, store).select(*CLEAN_ORDER_COLUMNS)


def load_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that the daily marked loads leave missing or out of date."""
    loaded = ld.read_clean_orders(spark, _replayed_store(spark, data_dir))
    o, u = _tables(spark, data_dir, "order_headers", "order_updates")
    return od.load_gaps(loaded, od.order_upsert(o, u))


def orders_after_deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged orders after the source's deletion notices are carried into the table."""
    store = upserted_store(spark, data_dir)
    notices, feed = _tables(spark, data_dir, "order_deletions", "order_updates")
    run_deletions(spark, store, notices, feed, 2, FEED_COMPLETE_AT)
    return ld.read_clean_orders(spark, store).select(*CLEAN_ORDER_COLUMNS)


def load_state_table(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _replayed_store(spark, data_dir)
    return ld.read_state(spark, store)


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _replayed_store(spark, data_dir)
    return ld.read_log(spark, store).orderBy(F.desc("run_at"), F.desc("batch_id"))


def orders_after_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    (o,) = _tables(spark, data_dir, "order_headers")
    return od.orders_after_mark(o, DEFAULT_MARK)


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    (o,) = _tables(spark, data_dir, "order_headers")
    return od.clean_orders(o)


def order_row_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine failing rows with their reason; clean the rows that pass. Return the quarantine."""
    (o,) = _tables(spark, data_dir, "order_headers")
    ws = new_workspace(spark, "validation")
    od.clean_orders(od.valid_orders(o)).write.mode("overwrite").parquet(f"{ws}/validated_orders")
    return write_table(od.order_row_validation(o), f"{ws}/order_quarantine")


def order_state_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    o, u = _tables(spark, data_dir, "order_headers", "order_updates")
    return od.order_state_as_of(o, u, DEFAULT_AS_OF)


# --------------------------------------------------------- data checks

def duplicate_order_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    (o,) = _tables(spark, data_dir, "order_headers")
    return od.duplicate_order_keys(o)


def orphan_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    o, u, i = _tables(spark, data_dir, "order_headers", "order_updates", "order_items")
    return od.orphan_order_lines(o, u, i)


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    o, i, p = _tables(spark, data_dir, "order_headers", "order_items", "order_payments")
    return od.payment_reconciliation(o, i, p)


def unknown_account_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    c, o = _tables(spark, data_dir, "customers", "order_headers")
    return od.unknown_account_orders(c, o)


def update_feed_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated change feed as a table and return it."""
    (u,) = _tables(spark, data_dir, "order_updates")
    ws = new_workspace(spark, "feed")
    return write_table(od.update_feed_dedup(u), f"{ws}/order_updates_dedup")


def late_arriving_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    (u,) = _tables(spark, data_dir, "order_updates")
    return od.late_arriving_updates(u)


def city_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    (c,) = _tables(spark, data_dir, "customers")
    return rp.city_spelling_variants(c)


def multi_account_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    (c,) = _tables(spark, data_dir, "customers")
    return rp.multi_account_persons(c)


# ------------------------------------------------------------ monitoring

def cancellation_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    (u,) = _tables(spark, data_dir, "order_updates")
    return mo.cancellation_alerts(u)


def alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every evaluation to the alert log and return the log, newest first."""
    (u,) = _tables(spark, data_dir, "order_updates")
    ws = new_workspace(spark, "alerts")
    log = write_table(mo.alert_history(spark, u), f"{ws}/alert_log")
    return log.orderBy(F.desc("evaluated_at"))


def change_feed_status(spark: SparkSession, data_dir: str) -> DataFrame:
    (u,) = _tables(spark, data_dir, "order_updates")
    return mo.change_feed_status(u, DEFAULT_CONSUMED_THROUGH)


# --------------------------------------------------------------- reports

def daily_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily summary table (replacing it) and return it."""
    c, i = _tables(spark, data_dir, "customers", "order_items")
    ws = Warehouse(new_workspace(spark, "reports"))
    return write_table(rp.daily_sales_summary(_clean_export(spark, data_dir), c, i), ws.daily_sales)


def weekly_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    c, i = _tables(spark, data_dir, "customers", "order_items")
    return rp.weekly_sales_report(_clean_export(spark, data_dir), c, i)


def payment_mix_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    (p,) = _tables(spark, data_dir, "order_payments")
    return rp.payment_mix_monthly(_clean_export(spark, data_dir), p)


def order_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.order_status_counts(_clean_export(spark, data_dir))


def late_deliveries_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.late_deliveries_weekly(_clean_export(spark, data_dir))


def state_sales_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    c, i = _tables(spark, data_dir, "customers", "order_items")
    return rp.state_sales_monthly(_clean_export(spark, data_dir), c, i)


def person_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    c, i = _tables(spark, data_dir, "customers", "order_items")
    return rp.person_order_history(_clean_export(spark, data_dir), c, i)


def approx_daily_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    c, o = _tables(spark, data_dir, "customers", "order_headers")
    return rp.approx_daily_customers(o, c)


def active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one customer sketch per day and count the last 7 and 28 days of every day from them."""
    (c,) = _tables(spark, data_dir, "customers")
    path = f"{new_workspace(spark, 'active_customers')}/daily_sketches"
    store_daily_sketches(_clean_export(spark, data_dir), c, path)
    return count_active_customers(spark, path)


def top_sellers_by_items(spark: SparkSession, data_dir: str) -> DataFrame:
    (i,) = _tables(spark, data_dir, "order_items")
    return rp.top_sellers_by_items(i)


def repeat_rate_by_cohort_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.repeat_rate_by_cohort_month(_features(spark, data_dir))


def repeat_rate_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.repeat_rate_by_state(_features(spark, data_dir))


def repeat_rate_by_delivery_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.repeat_rate_by_delivery_days(_features(spark, data_dir))


def first_order_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.first_order_spend_quantiles(_features(spark, data_dir))
