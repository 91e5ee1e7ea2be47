"""The repeat-purchase model: inputs, split, training, evaluation, importances.

Training runs on MLlib, so split statistics are computed by the executors and
only the trees reach the driver. The fitted pipeline fills missing inputs
with 0, assembles the six inputs in a fixed order and applies the forest, so
a saved model carries its own input order and NULL handling into scoring.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Model inputs, in the order the model and the SQL function take them.
MODEL_INPUTS = [
    "first_order_delivery_days",
    "first_order_items_count",
    "first_order_total_spend",
    "first_order_avg_item_price",
    "first_order_total_freight",
    "first_order_payment_installments",
]
LABEL = "is_repeat"

# Forest settings: 100 trees of depth at most 10, seed 42, two candidate
# inputs per split (the square root of six, rounded down).
NUM_TREES = 100
MAX_DEPTH = 10
SEED = 42
FEATURE_SUBSET = "2"
# Rows are hash-partitioned by person and sorted before fitting, so one seed and one number of partitions give one
# forest whatever the input layout. This session setting holds the number; the default is the session's parallelism.
PARTITIONS_SETTING = "spark.encore.trainingPartitions"

# Held-out share: an MD5 prefix below this bound (a fifth of the range).
HOLDOUT_BOUND = "33333333"


def feature_matrix(features: DataFrame) -> DataFrame:
    """One row per person: the six inputs as an array of doubles and the label."""
    return features.select(
        "customer_unique_id",
        F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in MODEL_INPUTS])
        .alias("features"),
        F.col(LABEL).cast("double").alias("label"),
    )


def holdout_flag(person_col: str = "customer_unique_id", seed: int = SEED):
    """True for held-out persons: MD5 of '<seed>:<person>' starts below the bound."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(person_col)))
    return F.substring(digest, 1, 8) < F.lit(HOLDOUT_BOUND)


def holdout_split(features: DataFrame, seed: int = SEED) -> DataFrame:
    """Each person once, with ``is_test`` for the held-out side (about 20%)."""
    return features.select("customer_unique_id", holdout_flag(seed=seed).alias("is_test"))


def model_pipeline(num_trees: int = NUM_TREES, max_depth: int = MAX_DEPTH,
                   seed: int = SEED) -> Pipeline:
    """Fill, assemble in the fixed order, then the random forest.

    Each row's place in every tree is kept between levels, so a level does not walk the trees from their roots again.
    """
    fill = SQLTransformer(statement="SELECT *, " + ", ".join(
        f"coalesce(cast({c} AS double), 0D) AS _in_{c}" for c in MODEL_INPUTS) + " FROM __THIS__")
    assemble = VectorAssembler(inputCols=[f"_in_{c}" for c in MODEL_INPUTS], outputCol="_features")
    forest = RandomForestClassifier(
        featuresCol="_features", labelCol="_label", numTrees=num_trees, maxDepth=max_depth,
        seed=seed, featureSubsetStrategy=FEATURE_SUBSET, probabilityCol="_probability",
        rawPredictionCol="_raw", predictionCol="_prediction", cacheNodeIds=True, checkpointInterval=-1)
    return Pipeline(stages=[fill, assemble, forest])


@dataclass
class TrainedModel:
    model: PipelineModel
    inputs: list[str]


def training_rows(features: DataFrame, seed: int = SEED) -> DataFrame:
    """Rows of training persons, laid out deterministically for fitting."""
    return fitting_rows(features.where(~holdout_flag(seed=seed)))


def fitting_rows(features: DataFrame) -> DataFrame:
    """Inputs and label of all given persons, laid out deterministically for fitting."""
    rows = features.select("customer_unique_id", *MODEL_INPUTS, F.col(LABEL).cast("double").alias("_label"))
    spark = features.sparkSession
    partitions = int(spark.conf.get(PARTITIONS_SETTING, None) or spark.sparkContext.defaultParallelism)
    return rows.repartition(partitions, "customer_unique_id") \
        .sortWithinPartitions("customer_unique_id")


def train(features: DataFrame, seed: int = SEED, num_trees: int = NUM_TREES,
          max_depth: int = MAX_DEPTH) -> TrainedModel:
    """Fit the forest on the training persons; refuse data with a single label class."""
    rows = training_rows(features, seed).persist()
    try:
        classes = rows.agg(F.count_distinct("_label").alias("n")).first()["n"]
        if classes < 2:
            raise ValueError("training data has a single label class; the repeat "
                             "probability would be undefined")
        model = model_pipeline(num_trees, max_depth, seed).fit(rows)
    finally:
        rows.unpersist()
    return TrainedModel(model, list(MODEL_INPUTS))


def probability_of_repeat(scored: DataFrame):
    """The model's probability of class 1."""
    return vector_to_array(F.col("_probability")).getItem(1)


def holdout_predictions(trained: TrainedModel, features: DataFrame, seed: int = SEED) -> DataFrame:
    """Held-out persons with their label, prediction (probability > 0.5) and probability."""
    test = features.where(holdout_flag(seed=seed))
    scored = trained.model.transform(test)
    prob = probability_of_repeat(scored)
    return scored.select(
        "customer_unique_id",
        F.col(LABEL).cast("int").alias("is_repeat"),
        F.when(prob > F.lit(0.5), F.lit(1)).otherwise(F.lit(0)).alias("prediction"),
        prob.alias("probability"),
    )


def holdout_accuracy(predictions: DataFrame) -> DataFrame:
    """Test rows, accuracy, and the share of the most frequent label."""
    return predictions.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg((F.col("prediction") == F.col("is_repeat")).cast("double")).alias("accuracy"),
        F.sum("is_repeat").alias("_ones"),
    ).select(
        "test_rows", "accuracy",
        (F.greatest(F.col("_ones"), F.col("test_rows") - F.col("_ones"))
         / F.col("test_rows")).cast("double").alias("majority_share"),
    )


def score_calibration(predictions: DataFrame, bins: int = 10) -> DataFrame:
    """Per probability bin of held-out persons: mean predicted probability against the observed rate.

    Bin ``b`` holds probabilities in ``[b / bins, (b + 1) / bins)``, the last
    bin including 1. A well-calibrated model has ``mean_score`` close to
    ``repeat_rate`` in every bin, which is what makes the segment thresholds
    meaningful.
    """
    b = F.least(F.floor(F.col("probability") * F.lit(bins)), F.lit(bins - 1)).cast("int")
    return (predictions.groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("persons"),
        F.avg("probability").alias("mean_score"),
        F.avg(F.col("is_repeat").cast("double")).alias("repeat_rate"))
        .select("bin", (F.col("bin") / F.lit(bins)).cast("double").alias("low"),
                ((F.col("bin") + 1) / F.lit(bins)).cast("double").alias("high"),
                "persons", "mean_score", "repeat_rate"))


def feature_importance(spark: SparkSession, trained: TrainedModel) -> DataFrame:
    """Impurity-based importance of each model input (six rows, summing to 1)."""
    forest = trained.model.stages[-1]
    values = forest.featureImportances.toArray().tolist()
    return spark.createDataFrame([(f, float(v)) for f, v in zip(trained.inputs, values)],
                                 "feature string, importance double")


def top_features(importance: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most important inputs, ties broken by name (one row per model input)."""
    order = Window.orderBy(F.desc("importance"), F.asc("feature"))
    ranked = importance.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select(
        F.col("rank").cast("int").alias("rank"), "feature", "importance")


def training_report(spark: SparkSession, trained: TrainedModel, predictions: DataFrame) -> DataFrame:
    """One row: held-out rows, accuracy, majority share and the three most important inputs."""
    top = [r["feature"] for r in top_features(feature_importance(spark, trained)).collect()]
    return holdout_accuracy(predictions).withColumn(
        "top_features", F.array(*[F.lit(f) for f in top]))


def save_model(trained: TrainedModel, path: str) -> str:
    """Store the fitted pipeline; its assembler keeps the ordered input list."""
    trained.model.write().overwrite().save(path)
    return path


def load_model(path: str) -> TrainedModel:
    """Load a stored pipeline and read its input order back from the assembler."""
    model = PipelineModel.load(path)
    assembler = next(s for s in model.stages if isinstance(s, VectorAssembler))
    inputs = [c[len("_in_"):] for c in assembler.getInputCols()]
    return TrainedModel(model, inputs)
