"""Training, evaluation, publishing and scoring of the repeat model."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from encore import jobs
from encore.plans import model as md
from encore.plans import scoring as sc
from encore.sources.tables import read_tables
from encore.plans.features import first_order_features


@pytest.fixture(scope="module")
def features(spark, sf001):
    t = read_tables(spark, sf001, "customers", "order_headers", "order_items", "order_payments")
    return first_order_features(t["customers"], t["order_headers"], t["order_items"],
                                t["order_payments"]).persist()


@pytest.fixture(scope="module")
def trained(features):
    return md.train(features, num_trees=30, max_depth=6)


def test_planted_signal_is_learned(spark, features):
    planted = features.withColumn(
        "is_repeat", (F.coalesce(F.col("first_order_delivery_days"), F.lit(0)) <= 15).cast("int"))
    model = md.train(planted, num_trees=20, max_depth=5)
    acc = md.holdout_accuracy(md.holdout_predictions(model, planted)).first()
    assert acc["accuracy"] > 0.97
    top = md.top_features(md.feature_importance(spark, model)).collect()
    assert top[0]["feature"] == "first_order_delivery_days"
    assert [r["rank"] for r in top] == [1, 2, 3]


def test_kept_tree_places_give_the_same_forest(spark):
    # Made-up inputs; the label follows two of them.
    rows = spark.range(2000).select(
        F.concat(F.lit("p"), "id").alias("customer_unique_id"),
        *[F.pmod(F.xxhash64("id", F.lit(i)), F.lit(50)).alias(c) for i, c in enumerate(md.MODEL_INPUTS)])
    rows = rows.withColumn(md.LABEL, (F.col(md.MODEL_INPUTS[0]) + F.col(md.MODEL_INPUTS[2]) > 60).cast("int"))
    pipeline = md.model_pipeline(num_trees=10, max_depth=6)
    assert pipeline.getStages()[-1].getCacheNodeIds()
    fitted = md.fitting_rows(rows)
    kept = pipeline.fit(fitted).stages[-1]
    pipeline.getStages()[-1].setCacheNodeIds(False)
    walked = pipeline.fit(fitted).stages[-1]
    assert [t.toDebugString.split("\n", 1)[1] for t in kept.trees] == \
        [t.toDebugString.split("\n", 1)[1] for t in walked.trees]


def test_quality_law_and_importance(spark, features, trained):
    acc = md.holdout_accuracy(md.holdout_predictions(trained, features)).first()
    assert acc["accuracy"] >= acc["majority_share"] - 0.02
    imp = md.feature_importance(spark, trained).collect()
    assert len(imp) == 6 and all(r["importance"] >= 0 for r in imp)
    assert abs(sum(r["importance"] for r in imp) - 1.0) < 1e-9


def test_split_keeps_persons_whole(features):
    split = md.holdout_split(features)
    assert split.select("customer_unique_id").distinct().count() == split.count()
    share = split.where("is_test").count() / split.count()
    assert 0.15 < share < 0.25


def test_single_class_is_rejected(features):
    with pytest.raises(ValueError):
        md.train(features.withColumn("is_repeat", F.lit(0)), num_trees=2, max_depth=2)


def test_sql_function_equals_model(spark, features, trained, workdir):
    path = md.save_model(trained, f"{workdir}/model")
    nodes = sc.forest_nodes_from_model(spark, path, trained)
    sc.register_predict_repeat(spark, nodes, name="predict_repeat_check")
    via_sql = sc.sql_scores(spark, features, function="predict_repeat_check", view="f_check")
    via_model = sc.score_customers(md.load_model(path), features)
    joined = via_sql.join(via_model.withColumnRenamed("repeat_score", "m"), "customer_unique_id")
    worst = joined.agg(F.max(F.abs(F.col("repeat_score") - F.col("m"))).alias("d"),
                       F.count(F.lit(1)).alias("n")).first()
    assert worst["n"] == features.count()
    assert worst["d"] < 1e-9


def test_saved_model_scores_like_trained(spark, features, trained, workdir):
    path = md.save_model(trained, f"{workdir}/model")
    a = sc.score_customers(trained, features)
    b = sc.score_customers(md.load_model(path), features)
    diff = a.join(b.withColumnRenamed("repeat_score", "b"), "customer_unique_id").agg(
        F.max(F.abs(F.col("repeat_score") - F.col("b")))).first()[0]
    assert diff == 0.0


def test_forest_arrays_hand_made(spark):
    # A made-up one-tree forest: spend <= 100 gives 0.2, else 0.9.
    nodes = spark.createDataFrame(
        [(0, 0, "first_order_total_spend", 100.0, 1, 2, None),
         (0, 1, None, None, None, None, 0.2), (0, 2, None, None, None, None, 0.9)], sc.NODE_SCHEMA)
    rows = spark.createDataFrame([("a", None), ("b", 100.0), ("c", 100.5)],
                                 "customer_unique_id string, first_order_total_spend double")
    rows = rows.select("*", *[F.lit(None).cast("double").alias(c) for c in md.MODEL_INPUTS
                              if c != "first_order_total_spend"],
                       F.lit("x").alias("customer_id"), F.lit("S").alias("customer_state"))
    got = {r["customer_unique_id"]: r["repeat_score"]
           for r in sc.score_with_forest(spark, rows, nodes).collect()}
    assert got == {"a": 0.2, "b": 0.2, "c": 0.9}


def test_end_to_end_run(spark, sf0001):
    row = jobs.end_to_end_run(spark, sf0001).first()
    assert row["new_orders"] == 296
    assert row["scored_rows"] == row["feature_rows"] > 0
    assert 0.0 <= row["accuracy"] <= 1.0


def test_score_calibration_brute_force(spark):
    # Made-up held-out predictions.
    rows = [("a", 1, 0.05), ("b", 0, 0.05), ("c", 1, 0.95), ("d", 1, 1.0), ("e", 0, 0.55),
            ("f", 0, 0.1)]
    preds = spark.createDataFrame(rows, "customer_unique_id string, is_repeat int, probability double")
    got = {r["bin"]: (r["persons"], round(r["mean_score"], 9), round(r["repeat_rate"], 9), r["low"])
           for r in md.score_calibration(preds).collect()}
    assert got == {0: (2, 0.05, 0.5, 0.0), 1: (1, 0.1, 0.0, 0.1), 5: (1, 0.55, 0.0, 0.5),
                   9: (2, 0.975, 1.0, 0.9)}
