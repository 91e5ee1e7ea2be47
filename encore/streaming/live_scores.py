"""Repeat scores, kept current from the changes of the cleaned orders.

A score depends on a person's first delivered order alone. A micro-batch can change it only if it delivers an order before
the first known one, or changes that one. Only those persons are looked at again: their delivered orders are read from a
log that each micro-batch extends, and their score row is replaced or marked as gone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.columns import DELIVERED
from encore.operators.latest import latest_per_key
from encore.plans import storage
from encore.plans.features import features_of, person_first_orders
from encore.plans.scoring import score_with_forest
from encore.streaming.change_consumers import DELIVERED_AT, TS, read_epochs_before, signed_orders

PERSON = "customer_unique_id"
LOG_SCHEMA = (f"{PERSON} string, customer_id string, order_id string, {TS} timestamp, {DELIVERED_AT} timestamp, "
              "sign int")
SCORES_SCHEMA = (f"{PERSON} string, customer_id string, customer_state string, repeat_score double, order_id string, "
                 f"{TS} timestamp, epoch long")


def _delivered_changes(changes: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered orders that the changes add or take back, with their person."""
    orders = signed_orders(changes).where((F.col("is_delivered") == 1) & F.col(TS).isNotNull())
    net = orders.groupBy("customer_id", "order_id", TS, DELIVERED_AT).agg(F.sum("sign").cast("int").alias("sign"))
    people = customers.select("customer_id", PERSON)
    return net.where("sign != 0").join(people, "customer_id").select(
        PERSON, "customer_id", "order_id", TS, DELIVERED_AT, "sign")


def _persons_to_score(added: DataFrame, scores: DataFrame) -> DataFrame:
    """Persons whose first delivered order may differ from the one that was scored."""
    order = F.struct(F.col(TS).alias("at"), F.col("order_id").alias("id"))
    touched = added.groupBy(PERSON).agg(F.min(order).alias("_first"))
    known = latest_per_key(scores.join(touched.select(PERSON), PERSON, "left_semi"), [PERSON], ["epoch"])
    scored = known.where(F.col("order_id").isNotNull()).select(PERSON, order.alias("_scored"))
    return (touched.join(scored, PERSON, "left")
            .where(F.col("_scored").isNull() | (F.col("_first") <= F.col("_scored"))).select(PERSON))


def keep_scores_current(root: str, customers: DataFrame, items: DataFrame, payments: DataFrame,
                        forest: DataFrame) -> Callable[[DataFrame, int], None]:
    """The step that applies a micro-batch of order changes to the scores under ``root``.

    ``forest`` is the node table of a stored model.
    """

    def apply(changes: DataFrame, epoch: int) -> None:
        spark = changes.sparkSession
        log = f"{root}/delivered_orders"
        _delivered_changes(changes, customers).write.mode("overwrite").parquet(f"{log}/epoch={epoch}")
        added = spark.read.schema(LOG_SCHEMA).parquet(f"{log}/epoch={epoch}")
        scores = read_epochs_before(spark, f"{root}/scores", epoch, SCORES_SCHEMA)
        persons_path = f"{root}/persons_to_score/epoch={epoch}"
        _persons_to_score(added, scores).write.mode("overwrite").parquet(persons_path)
        persons = spark.read.schema(f"{PERSON} string").parquet(persons_path)

        rows = read_epochs_before(spark, log, epoch + 1, LOG_SCHEMA).join(persons, PERSON, "left_semi")
        orders = (rows.groupBy("customer_id", "order_id", TS, DELIVERED_AT).agg(F.sum("sign").alias("sign"))
                  .where("sign > 0").withColumn("order_status", F.lit(DELIVERED)))
        first_path = f"{root}/first_orders/epoch={epoch}"
        # A person without a delivered order any more keeps a row without an order, which replaces the old score.
        (persons.join(person_first_orders(customers, orders), PERSON, "left")
         .write.mode("overwrite").parquet(first_path))
        looked_at = spark.read.parquet(first_path)
        first = looked_at.where(F.col("order_id").isNotNull())
        own = first.select("order_id")
        features = features_of(first, items.join(own, "order_id", "left_semi"),
                               payments.join(own, "order_id", "left_semi"))
        scored = score_with_forest(spark, features, forest)
        (looked_at.select(PERSON, "order_id", TS).join(scored, PERSON, "left")
         .withColumn("epoch", F.lit(epoch).cast("long")).write.mode("overwrite").parquet(f"{root}/scores/epoch={epoch}"))

    return apply


def read_live_scores(spark: SparkSession, root: str) -> DataFrame:
    """The score of every person with a delivered order, after the last finished micro-batch."""
    parts = [f"{root}/scores/epoch={n}" for n in storage.epochs(spark, f"{root}/scores")]
    rows = latest_per_key(spark.read.schema(SCORES_SCHEMA).parquet(*parts), [PERSON], ["epoch"])
    return rows.where(F.col("order_id").isNotNull()).select(PERSON, "customer_id", "customer_state", "repeat_score")
