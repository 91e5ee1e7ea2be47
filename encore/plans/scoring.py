"""Scoring customers and publishing the model as a SQL function.

Batch scoring uses the fitted pipeline's ``transform``, which stays in the JVM.

The SQL function ``predict_repeat`` needs a model that Python workers can
evaluate, because an MLlib model lives in the JVM. A forest is therefore
also kept as a node table: one row per node with the input it tests, the
threshold, the children and, at leaves, the share of class 1. A stored
MLlib forest converts to that form; any other forest in that form, such as
a hand-written model, can be scored the same way. Scoring walks
all trees for an Arrow batch at once with NumPy.

The node table reaches the executors as a broadcast. Its size is bounded by
the forest's settings, at most ``trees * (2 ** (depth + 1) - 1)`` nodes, and
is checked against ``MAX_FOREST_NODES`` before broadcasting.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.plans import storage
from encore.plans.model import MODEL_INPUTS, TrainedModel, probability_of_repeat
from encore.session import ship_package

MAX_FOREST_NODES = 5_000_000

NODE_SCHEMA = T.StructType([
    T.StructField("tree_id", T.IntegerType(), False),
    T.StructField("node_id", T.IntegerType(), False),
    T.StructField("feature", T.StringType(), True),
    T.StructField("threshold", T.DoubleType(), True),
    T.StructField("left_id", T.IntegerType(), True),
    T.StructField("right_id", T.IntegerType(), True),
    T.StructField("score", T.DoubleType(), True),
])


def score_customers(trained: TrainedModel, features: DataFrame) -> DataFrame:
    """Every feature row with its ids, state and probability of a repeat purchase."""
    scored = trained.model.transform(features)
    return scored.select("customer_unique_id", "customer_id", "customer_state",
                         probability_of_repeat(scored).alias("repeat_score"))


# ------------------------------------------------------------ node tables

def forest_nodes_from_model(spark: SparkSession, model_path: str, trained: TrainedModel) -> DataFrame:
    """Node table of the forest inside a stored pipeline.

    Reads the forest stage's saved node data (tree id plus node records with
    ``id``, ``impurityStats``, ``leftChild``, ``rightChild`` and ``split``);
    a leaf has no children (``leftChild`` < 0). Its score is the class-1
    share of its class counts.
    """
    forest = trained.model.stages[-1]
    index = len(trained.model.stages) - 1
    data_path = f"{model_path.rstrip('/')}/stages/{index}_{forest.uid}/data"
    if not storage.exists(spark, data_path):
        raise FileNotFoundError(f"no forest node data under {data_path}")
    raw = spark.read.parquet(data_path)
    names = F.array(*[F.lit(n) for n in trained.inputs])
    n = F.col("nodeData")
    stats = n.getField("impurityStats")
    total = F.aggregate(stats, F.lit(0.0), lambda acc, x: acc + x)
    leaf = n.getField("leftChild") < 0
    return raw.select(
        F.col("treeID").cast("int").alias("tree_id"),
        n.getField("id").cast("int").alias("node_id"),
        F.when(~leaf, F.element_at(names, n.getField("split").getField("featureIndex") + 1))
        .alias("feature"),
        F.when(~leaf, n.getField("split").getField("leftCategoriesOrThreshold").getItem(0))
        .alias("threshold"),
        F.when(~leaf, n.getField("leftChild")).cast("int").alias("left_id"),
        F.when(~leaf, n.getField("rightChild")).cast("int").alias("right_id"),
        F.when(leaf & (total > 0), stats.getItem(1) / total).alias("score"),
    )


def save_forest_nodes(nodes: DataFrame, path: str) -> str:
    """Store a node table."""
    nodes.select(*[f.name for f in NODE_SCHEMA.fields]).coalesce(1) \
        .write.mode("overwrite").parquet(path)
    return path


def load_forest_nodes(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored node table."""
    return spark.read.schema(NODE_SCHEMA).parquet(path)


class ForestArrays:
    """A forest as flat NumPy arrays, walked for many rows at once."""

    def __init__(self, nodes: pd.DataFrame, inputs: list[str]):
        self.inputs = list(inputs)
        col_of = {name: i for i, name in enumerate(self.inputs)}
        self.trees = []
        for _, t in nodes.sort_values(["tree_id", "node_id"]).groupby("tree_id", sort=True):
            ids = t["node_id"].to_numpy()
            pos = {int(v): i for i, v in enumerate(ids)}
            is_leaf = t["feature"].isna().to_numpy()
            feat = np.array([-1 if leaf else col_of[f] for f, leaf in zip(t["feature"], is_leaf)],
                            dtype=np.int64)
            thr = t["threshold"].fillna(0.0).to_numpy(dtype=np.float64)
            left = np.array([pos[int(v)] if not leaf else -1
                             for v, leaf in zip(t["left_id"].fillna(-1), is_leaf)], dtype=np.int64)
            right = np.array([pos[int(v)] if not leaf else -1
                              for v, leaf in zip(t["right_id"].fillna(-1), is_leaf)], dtype=np.int64)
            score = t["score"].fillna(0.0).to_numpy(dtype=np.float64)
            children = set(left[left >= 0].tolist()) | set(right[right >= 0].tolist())
            roots = [i for i in range(len(ids)) if i not in children]
            if len(roots) != 1:
                raise ValueError("each tree of a node table needs exactly one root")
            self.trees.append((roots[0], feat, thr, left, right, score))
        if not self.trees:
            raise ValueError("the node table holds no tree")

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Mean class-1 share of the leaves the rows reach (inputs in ``inputs`` order)."""
        n = x.shape[0]
        rows = np.arange(n)
        total = np.zeros(n, dtype=np.float64)
        for root, feat, thr, left, right, score in self.trees:
            pos = np.full(n, root, dtype=np.int64)
            while True:
                f = feat[pos]
                inner = f >= 0
                if not inner.any():
                    break
                value = x[rows, np.where(inner, f, 0)]
                nxt = np.where(value <= thr[pos], left[pos], right[pos])
                pos = np.where(inner, nxt, pos)
            total += score[pos]
        return total / len(self.trees)


def collect_forest(nodes: DataFrame, inputs: list[str]) -> ForestArrays:
    """Bring a node table to the driver after checking its size bound."""
    count = nodes.count()
    if count > MAX_FOREST_NODES:
        raise ValueError(f"forest has {count} nodes, more than {MAX_FOREST_NODES}")
    return ForestArrays(nodes.toPandas(), inputs)


def forest_udf(spark: SparkSession, forest: ForestArrays):
    """A vectorized UDF of the model inputs (in order) returning the repeat probability."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(forest)

    @F.pandas_udf(T.DoubleType())
    def predict(*cols: pd.Series) -> pd.Series:
        x = np.column_stack([c.astype("float64").fillna(0.0).to_numpy() for c in cols])
        return pd.Series(shared.value.predict(x))

    return predict


def register_predict_repeat(spark: SparkSession, nodes: DataFrame,
                            inputs: list[str] | None = None, name: str = "predict_repeat"):
    """Register the SQL function ``name(delivery days, items, spend, mean price, freight, installments)``."""
    forest = collect_forest(nodes, inputs or MODEL_INPUTS)
    udf = forest_udf(spark, forest)
    spark.udf.register(name, udf)
    return udf


def score_with_forest(spark: SparkSession, features: DataFrame, nodes: DataFrame,
                      inputs: list[str] | None = None) -> DataFrame:
    """Every feature row with its ids, state and the node-table forest's score."""
    inputs = inputs or MODEL_INPUTS
    udf = forest_udf(spark, collect_forest(nodes, inputs))
    return features.select("customer_unique_id", "customer_id", "customer_state",
                           udf(*[F.col(c) for c in inputs]).alias("repeat_score"))


def sql_scores(spark: SparkSession, features: DataFrame, function: str = "predict_repeat",
               view: str = "customer_features") -> DataFrame:
    """Score every feature row through the registered SQL function."""
    features.createOrReplaceTempView(view)
    args = ", ".join(MODEL_INPUTS)
    return spark.sql(f"SELECT customer_unique_id, {function}({args}) AS repeat_score FROM {view}")
