"""The stored incremental order load.

Tables under one warehouse folder:

- ``clean_orders``   cleaned orders, Parquet partitioned by ``order_year`` and
                     ``order_month``; a merge rewrites only touched partitions,
                     and a batch of new orders only is appended to them.
- ``load_log``       one record per run (``batch_id`` partitions), written last.
- ``load_state``     per pipeline: mark and running count of rows read,
                     rebuilt from the log after every run.
- ``order_changes``  inserts and real updates of each run (``batch_id``
                     partitions), for downstream monitoring.
- ``_staging``       per-batch staging, removed after the run commits.

A run is keyed by its batch id. Every write is an overwrite of a folder that
belongs to that batch, a dynamic overwrite of partitions computed from the
batch's staged merge, or an append of new orders. A rerun after a stopped append
merges instead, leaving out what was appended. The log record is the commit point. A run whose record
exists returns it unchanged; a rerun after a stop at any step reuses the
staging it finds committed and finishes the remaining steps, so the tables
and state equal those of an uninterrupted run.

Plain Parquet has no transactions: one writer per pipeline, and a reader may
see a half-applied batch.
"""

from __future__ import annotations

import calendar
import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions.columns import utc_date
from encore.operators.merge import (
    PREVIOUS_COLUMNS,
    VERSION_COLUMNS,
    change_rows,
    clean_export,
    clean_feed,
    merge_orders,
)
from encore.plans import storage
from encore.sources.tables import CLEAN_ORDER_COLUMNS, CLEAN_ORDER_SCHEMA, ORDER_COLUMNS

PIPELINE = "order_pipeline"
TS = "order_purchase_timestamp"
PARTITIONS = ["order_year", "order_month"]

LOG_SCHEMA = T.StructType([
    T.StructField("pipeline_name", T.StringType()),
    T.StructField("run_at", T.TimestampType()),
    T.StructField("high_water_mark", T.TimestampType()),
    T.StructField("rows_read", T.LongType()),
    T.StructField("rows_rejected", T.LongType()),
    T.StructField("rows_inserted", T.LongType()),
    T.StructField("rows_updated", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])
LOG_COLUMNS = ["pipeline_name", "batch_id", "run_at", "high_water_mark", "rows_read",
               "rows_rejected", "rows_inserted", "rows_updated"]

CHANGE_SCHEMA = T.StructType(list(CLEAN_ORDER_SCHEMA.fields) + [
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("change_type", T.StringType()),
    *[T.StructField(name, CLEAN_ORDER_SCHEMA[c].dataType) for name, c in PREVIOUS_COLUMNS.items()],
    T.StructField("batch_id", T.LongType()),
])

VERSIONED_SCHEMA = T.StructType(list(CLEAN_ORDER_SCHEMA.fields) + [
    T.StructField(VERSION_COLUMNS[0], T.TimestampType()),
    T.StructField(VERSION_COLUMNS[1], T.LongType()),
])


# Where an order is stored: its id and the month whose partition holds it.
PLACE_SCHEMA = T.StructType([CLEAN_ORDER_SCHEMA[c] for c in ("order_id", *PARTITIONS)])


@dataclass(frozen=True)
class OrderStore:
    """Locations of the load's tables under one warehouse folder."""

    root: str
    versioned: bool = False

    @property
    def clean_orders(self) -> str:
        return f"{self.root}/clean_orders"

    @property
    def load_log(self) -> str:
        return f"{self.root}/load_log"

    @property
    def load_state(self) -> str:
        return f"{self.root}/load_state"

    @property
    def order_changes(self) -> str:
        return f"{self.root}/order_changes"

    def staging(self, pipeline: str, batch_id: int) -> str:
        return f"{self.root}/_staging/{pipeline}/batch_{batch_id}"

    @property
    def columns(self) -> list[str]:
        return CLEAN_ORDER_COLUMNS + (VERSION_COLUMNS if self.versioned else [])

    @property
    def schema(self) -> T.StructType:
        return VERSIONED_SCHEMA if self.versioned else CLEAN_ORDER_SCHEMA


@dataclass(frozen=True)
class LoadResult:
    """What one run did, as written to the load log."""

    batch_id: int
    rows_read: int
    rows_rejected: int
    rows_inserted: int
    rows_updated: int
    high_water_mark: int | None
    """Mark after the run, in microseconds since the epoch (UTC)."""


def to_micros(value: dt.datetime | dt.date | None) -> int | None:
    """Microseconds since the epoch of a datetime; a naive value is read as UTC."""
    if value is None:
        return None
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time(0, 0))
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return calendar.timegm(value.timetuple()) * 1_000_000 + value.microsecond


def micros_lit(micros: int | None) -> F.Column:
    """A timestamp literal from microseconds since the epoch."""
    if micros is None:
        return F.lit(None).cast("timestamp")
    return F.timestamp_micros(F.lit(micros).cast("long"))


def read_clean_orders(spark: SparkSession, store: OrderStore) -> DataFrame:
    """The stored cleaned orders (data columns first, partitions last on disk)."""
    return spark.read.schema(store.schema).parquet(store.clean_orders).select(*store.columns)


def read_versions(spark: SparkSession, store: OrderStore) -> DataFrame:
    """Per order of a versioned store, the time and id of the change that its row reflects."""
    changed_at, change_id = VERSION_COLUMNS
    return read_clean_orders(spark, store).select(
        "order_id", "order_status", F.col(changed_at).alias("version_at"), F.col(change_id).alias("version_id"))


def read_log(spark: SparkSession, store: OrderStore) -> DataFrame | None:
    """The load log, or None before the first run."""
    if not storage.has_data(spark, store.load_log):
        return None
    return spark.read.schema(LOG_SCHEMA).parquet(store.load_log).select(*LOG_COLUMNS)


def read_changes(spark: SparkSession, store: OrderStore) -> DataFrame | None:
    """Change rows of all committed runs, or None before the first."""
    if not storage.has_data(spark, store.order_changes):
        return None
    cols = CLEAN_ORDER_COLUMNS + ["batch_id", "changed_at", "change_type", "previous_status"]
    return spark.read.schema(CHANGE_SCHEMA).parquet(store.order_changes).select(*cols)


STATE_SCHEMA = T.StructType([
    T.StructField("last_load_timestamp", T.TimestampType()),
    T.StructField("rows_loaded", T.LongType()),
    T.StructField("runs", T.LongType()),
    T.StructField("pipeline_name", T.StringType()),
])


def read_state(spark: SparkSession, store: OrderStore) -> DataFrame | None:
    """The stored load state (one row per pipeline), or None before the first run."""
    if not storage.has_data(spark, store.load_state):
        return None
    return spark.read.schema(STATE_SCHEMA).parquet(store.load_state).select(
        "pipeline_name", "last_load_timestamp", "rows_loaded")


@dataclass(frozen=True)
class PipelineLog:
    """What the log says about one pipeline: number of runs, mark, rows read so far, and one batch's record."""

    runs: int
    mark: int | None
    rows_loaded: int
    done: LoadResult | None


def pipeline_log(spark: SparkSession, store: OrderStore, pipeline: str = PIPELINE,
                 batch_id: int | None = None) -> PipelineLog:
    """Sum up one pipeline's log, and look up the record of ``batch_id``.

    The load state already holds the sums of a new batch's earlier runs, so one small file is read however long the
    history is. The log itself is read only for a batch that has a record, or if a run stopped before it wrote the state.
    """
    runs = storage.children(spark, f"{store.load_log}/pipeline_name={pipeline}")
    if not runs:
        return PipelineLog(0, None, 0, None)
    state_path = f"{store.load_state}/pipeline_name={pipeline}"
    if f"batch_id={batch_id}" not in runs and storage.committed(spark, state_path):
        state = spark.read.schema(STATE_SCHEMA).parquet(state_path).select(
            F.unix_micros("last_load_timestamp"), "rows_loaded", "runs").first()
        if state is not None and state[2] == len(runs):
            return PipelineLog(state[2], state[0], state[1], None)
    mark = F.unix_micros("high_water_mark")
    record = F.struct("batch_id", "rows_read", "rows_rejected", "rows_inserted", "rows_updated", mark.alias("mark"))
    row = read_log(spark, store).where(F.col("pipeline_name") == pipeline).agg(
        F.count(F.lit(1)).alias("runs"), F.max(mark).alias("mark"), F.sum("rows_read").alias("rows"),
        F.max(F.when(F.col("batch_id") == F.lit(batch_id), record)).alias("done")).first()
    done = LoadResult(*row["done"]) if row["done"] is not None else None
    return PipelineLog(row["runs"], row["mark"], int(row["rows"] or 0), done)


def current_mark(spark: SparkSession, store: OrderStore,
                 pipeline: str = PIPELINE) -> tuple[bool, int | None]:
    """(any run logged, mark in microseconds) for a pipeline; no mark before rows were read."""
    state = pipeline_log(spark, store, pipeline)
    return state.runs > 0, state.mark


def partition_filter(parts: list[tuple]) -> F.Column:
    cond = F.lit(False)
    for year, month in parts:
        cond = cond | (F.col("order_year").eqNullSafe(F.lit(year).cast("int"))
                       & F.col("order_month").eqNullSafe(F.lit(month).cast("int")))
    return cond


def run_order_load(spark: SparkSession, store: OrderStore, source: DataFrame, batch_id: int,
                   run_at: dt.datetime, *, rule: str = "feed", use_mark: bool = True,
                   pipeline: str = PIPELINE, lookback: dt.timedelta | None = None,
                   on_step: Callable[[str], None] | None = None, known: DataFrame | None = None) -> LoadResult:
    """One run of the order load: select, stage, clean, merge, log.

    ``source`` holds order rows (``rule="export"``) or change-feed rows
    (``rule="feed"``, with ``update_id`` and ``updated_at``). With
    ``use_mark`` only rows purchased strictly after the stored mark are read;
    the first run of a pipeline reads everything. The new mark is the latest
    purchase time among the rows read, before cleaning. ``lookback`` widens
    the marked read to rows purchased up to that long before the mark, so
    late rows and status changes of recent orders still arrive; merging them
    again changes nothing. ``on_step`` is called with each step name before
    the step runs (progress reporting). ``known`` holds the id and month of
    every stored order that the batch can name; by default the whole store is
    searched for them.
    """
    step = on_step or (lambda name: None)
    history = pipeline_log(spark, store, pipeline, batch_id)
    if history.done is not None:
        finish_committed(spark, store, pipeline, history)
        return history.done

    mark = history.mark
    batch = source
    if use_mark and history.runs and mark is not None:
        since = mark - (int(lookback.total_seconds() * 1_000_000) if lookback else 0)
        batch = batch.where(F.col(TS) > micros_lit(since))
    staging = store.staging(pipeline, batch_id)
    raw_path = f"{staging}/raw"
    if not storage.committed(spark, raw_path):
        step("stage")
        batch.write.mode("overwrite").parquet(raw_path)
    raw = spark.read.schema(batch.schema).parquet(raw_path)

    stats = raw.agg(
        F.count(F.lit(1)).alias("rows"),
        F.unix_micros(F.max(TS)).alias("mark"),
        F.count(F.when(F.col("order_id").isNull() | F.col("customer_id").isNull(), F.lit(1)))
        .alias("rejected"),
    ).first()
    rows_read = int(stats["rows"])
    if rows_read == 0:
        result = LoadResult(batch_id, 0, 0, 0, 0, mark)
        commit_log(spark, store, pipeline, run_at, result, history, step)
        storage.remove(spark, staging)
        return result

    new_mark = stats["mark"] if stats["mark"] is not None else mark
    if mark is not None and new_mark is not None:
        new_mark = max(new_mark, mark)
    merged_path = f"{staging}/merged"
    counts = None
    only_new = False
    if not storage.committed(spark, merged_path):
        winners_path = f"{staging}/winners"
        if not storage.committed(spark, winners_path):
            step("clean")
            if rule == "export":
                winners = clean_export(raw)
                if store.versioned:
                    winners = winners.withColumn(VERSION_COLUMNS[0], F.lit(None).cast("timestamp")) \
                        .withColumn(VERSION_COLUMNS[1], F.lit(None).cast("long"))
            else:
                winners = clean_feed(raw, keep_version=store.versioned)
            winners.write.mode("overwrite").parquet(winners_path)
        winners = spark.read.schema(store.schema).parquet(winners_path)
        step("merge")
        found_path = f"{staging}/found"
        stored = storage.has_data(spark, store.clean_orders)
        # The found orders are staged before any order is written; if they are there, a stopped run may have written some.
        resumed = stored and storage.committed(spark, found_path)
        if not storage.committed(spark, found_path):
            found = (_stored_among(spark, store, winners, known) if stored
                     else winners.select("order_id", *PARTITIONS).limit(0))
            found.write.mode("overwrite").parquet(found_path)
        found = spark.read.schema(PLACE_SCHEMA).parquet(found_path)
        only_new = not resumed and found.isEmpty()
        if not only_new:
            merged, months, counts = _merge_touched(spark, store, winners, found, resumed)
            spread_over_files(merged, months).write.mode("overwrite").parquet(merged_path)
    if only_new:
        nothing = [F.lit(None).cast(CHANGE_SCHEMA[name].dataType).alias(name) for name in PREVIOUS_COLUMNS]
        merged = winners.select(*store.columns, *nothing, F.lit("insert").alias("change_type"))
        months = winners.groupBy(*PARTITIONS).count().collect()
        counts = (sum(r["count"] for r in months), 0)
    else:
        merged = spark.read.parquet(merged_path)
    if counts is None:
        row = merged.agg(
            F.count(F.when(F.col("change_type") == "insert", F.lit(1))).alias("ins"),
            F.count(F.when(F.col("change_type").isin("update", "same"), F.lit(1))).alias("upd"),
        ).first()
        counts = (int(row["ins"]), int(row["upd"]))

    step("overwrite")
    if only_new:
        (spread_over_files(merged.select(*store.columns), len(months))
         .write.mode("append").partitionBy(*PARTITIONS).parquet(store.clean_orders))
    else:
        write_months(merged.select(*store.columns), store)

    step("changes")
    write_changes(merged, store, pipeline, batch_id, run_at)

    result = LoadResult(batch_id, rows_read, int(stats["rejected"]), counts[0], counts[1], new_mark)
    commit_log(spark, store, pipeline, run_at, result, history, step)
    storage.remove(spark, staging)
    return result


def finish_committed(spark: SparkSession, store: OrderStore, pipeline: str, history: PipelineLog) -> None:
    """Bring the state up to the log and drop the staging of a batch whose record exists."""
    _write_state(spark, store, pipeline, history.mark, history.rows_loaded, history.runs)
    storage.remove(spark, store.staging(pipeline, history.done.batch_id))


def write_changes(merged: DataFrame, store: OrderStore, pipeline: str, batch_id: int, run_at: dt.datetime) -> None:
    """Record a batch's change rows, in place of those that a stopped attempt left."""
    changes = change_rows(merged, batch_id, micros_lit(to_micros(run_at))).drop("batch_id")
    changes.write.mode("overwrite").parquet(changes_path(store, pipeline, batch_id))


def changes_path(store: OrderStore, pipeline: str, batch_id: int) -> str:
    """The folder of one batch's change rows."""
    return f"{store.order_changes}/pipeline_name={pipeline}/batch_id={batch_id}"


def write_months(rows: DataFrame, store: OrderStore) -> None:
    """Replace the months of the cleaned orders that ``rows`` holds; other months stay."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*PARTITIONS).parquet(store.clean_orders))


def month_path(store: OrderStore, year: int | None, month: int | None) -> str:
    """The folder of one month of the cleaned orders."""
    values = ["__HIVE_DEFAULT_PARTITION__" if v is None else v for v in (year, month)]
    return "/".join([store.clean_orders, *(f"{c}={v}" for c, v in zip(PARTITIONS, values))])


def spread_over_files(merged: DataFrame, touched: int) -> DataFrame:
    """Shuffle merged rows by partition, each partition split over a few hash salts.

    Every touched month is then written by several tasks in parallel, and
    adaptive execution coalesces the small ones, so small months end as one
    file instead of one file per upstream task.
    """
    parts = max(1, int(merged.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))
    salts = max(1, parts // max(1, touched))
    salt = F.pmod(F.xxhash64("order_id"), F.lit(salts))
    return merged.repartition(*[F.col(c) for c in PARTITIONS], salt)


def _stored_among(spark: SparkSession, store: OrderStore, winners: DataFrame,
                  known: DataFrame | None = None) -> DataFrame:
    """The winners that the store already holds, with the month that holds them; ``known`` narrows the search."""
    places = read_clean_orders(spark, store).select("order_id", *PARTITIONS) if known is None else known
    return places.join(winners.select("order_id"), "order_id")


def _merge_touched(spark: SparkSession, store: OrderStore, winners: DataFrame, found: DataFrame | None = None,
                   resumed: bool = False):
    """Merged rows of every partition the batch touches, how many those are, and (inserts, updates).

    ``found`` holds the winners that were stored before the batch; by default they are searched. With ``resumed``, other
    winners in the store were written by a stopped run of the same batch and count as new.
    """
    found = _stored_among(spark, store, winners) if found is None else found
    new = winners.join(found.select("order_id"), "order_id", "left_anti")
    touched = (found.select(*PARTITIONS, F.lit(0).alias("_new"))
               .unionByName(new.select(*PARTITIONS, F.lit(1).alias("_new")))
               .groupBy(*PARTITIONS).agg(F.count(F.when(F.col("_new") == 0, 1)).alias("upd"),
                                          F.count(F.when(F.col("_new") == 1, 1)).alias("ins"))
               .collect())
    parts = [(r["order_year"], r["order_month"]) for r in touched]
    counts = (sum(int(r["ins"]) for r in touched), sum(int(r["upd"]) for r in touched))
    target = read_clean_orders(spark, store).where(partition_filter(parts))
    if resumed:
        target = target.join(new.select("order_id"), "order_id", "left_anti")
    return merge_orders(target, winners, versioned=store.versioned), len(parts), counts


def commit_log(spark: SparkSession, store: OrderStore, pipeline: str, run_at: dt.datetime,
                result: LoadResult, history: PipelineLog, step: Callable[[str], None]) -> None:
    step("log")
    record = spark.range(1).select(
        micros_lit(to_micros(run_at)).alias("run_at"),
        micros_lit(result.high_water_mark).alias("high_water_mark"),
        F.lit(result.rows_read).cast("long").alias("rows_read"),
        F.lit(result.rows_rejected).cast("long").alias("rows_rejected"),
        F.lit(result.rows_inserted).cast("long").alias("rows_inserted"),
        F.lit(result.rows_updated).cast("long").alias("rows_updated"),
    )
    record.coalesce(1).write.mode("overwrite").parquet(
        f"{store.load_log}/pipeline_name={pipeline}/batch_id={result.batch_id}")
    step("state")
    _write_state(spark, store, pipeline, result.high_water_mark,
                 history.rows_loaded + result.rows_read, history.runs + 1)


def _write_state(spark: SparkSession, store: OrderStore, pipeline: str, mark: int | None,
                 rows_loaded: int, runs: int) -> None:
    state = spark.range(1).select(
        micros_lit(mark).alias("last_load_timestamp"),
        F.lit(rows_loaded).cast("long").alias("rows_loaded"), F.lit(runs).cast("long").alias("runs"))
    state.coalesce(1).write.mode("overwrite").parquet(f"{store.load_state}/pipeline_name={pipeline}")


# ------------------------------------------------------------ scheduled runs

def initial_order_load(spark: SparkSession, store: OrderStore, headers: DataFrame,
                       run_at: dt.datetime, pipeline: str = PIPELINE,
                       on_step: Callable[[str], None] | None = None) -> LoadResult:
    """First run (batch 0): every export row, cleaned into a new order table."""
    return run_order_load(spark, store, headers.select(*ORDER_COLUMNS), 0, run_at,
                          rule="export", use_mark=True, pipeline=pipeline, on_step=on_step)


def landing_days(feed: DataFrame) -> list[dt.date]:
    """UTC dates on which feed rows landed, ascending (one per calendar day)."""
    rows = feed.select(utc_date("landed_at").alias("d")).distinct().orderBy("d").collect()
    return [r["d"] for r in rows if r["d"] is not None]


def daily_order_loads(spark: SparkSession, store: OrderStore, feed: DataFrame,
                      pipeline: str = PIPELINE,
                      on_step: Callable[[str], None] | None = None) -> list[LoadResult]:
    """Replay the daily scheduled load: batch k reads the rows landed on the k-th day.

    Runs go strictly in day order; each keeps the purchase-time mark, so a
    change to an order purchased at or before the mark is never loaded.
    Batch k runs at the midnight after its landing day. The feed is first split
    by landing day, so that each run reads its own day only. The store is
    searched once for the orders that the runs can name, not by every run; the
    orders that a run inserts are added to those found.
    """
    staging = f"{store.root}/_staging/{pipeline}"
    logged = storage.children(spark, f"{store.load_log}/pipeline_name={pipeline}")
    # A stopped run may have left the store half written; then each run searches it once the one before has finished.
    stopped = any(name.startswith("batch_") for name in storage.children(spark, staging))
    search_once = not stopped and storage.has_data(spark, store.clean_orders)
    known_path = f"{staging}/known_orders"
    if search_once:
        _, mark = current_mark(spark, store, pipeline)
        # The mark never falls, so no run reads an order purchased up to it.
        unread = feed if mark is None else feed.where(F.col(TS) > micros_lit(mark))
        _stored_among(spark, store, unread.select("order_id").distinct()).write.mode("overwrite").parquet(known_path)
    days_path = f"{staging}/landing_days"
    (feed.withColumn("landing_day", utc_date("landed_at")).where(F.col("landing_day").isNotNull())
     .repartitionByRange("landed_at").write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("landing_day").parquet(days_path))
    results = []
    for k, day in enumerate(landing_days(feed), start=1):
        run_at = dt.datetime.combine(day, dt.time(0, 0), tzinfo=dt.timezone.utc) + dt.timedelta(days=1)
        source = spark.read.schema(feed.schema).parquet(f"{days_path}/landing_day={day}")
        known = spark.read.schema(PLACE_SCHEMA).parquet(known_path) if search_once else None
        result = run_order_load(spark, store, source, k, run_at, rule="feed", use_mark=True, pipeline=pipeline,
                                on_step=on_step, known=known)
        results.append(result)
        if search_once and result.rows_inserted and f"batch_id={k}" not in logged:
            changes = spark.read.schema(CHANGE_SCHEMA).parquet(changes_path(store, pipeline, k))
            (changes.where(F.col("change_type") == "insert").select("order_id", *PARTITIONS)
             .write.mode("append").parquet(known_path))
    storage.remove(spark, days_path)
    storage.remove(spark, known_path)
    return results
