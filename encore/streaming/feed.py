"""The order change feed as a stream, with an optional heartbeat.

Event-time windows close only when the watermark passes them, and the
watermark advances only with new rows. A heartbeat stream carries clock
rows (only ``updated_at`` and ``landed_at`` set) that are unioned with the
feed before the watermark, so windows also close when the feed goes quiet,
and when a closed historical feed has been read to its end. Clock rows have
no ``update_id``; the monitors count them as no change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.plans import storage
from encore.sources.tables import SCHEMAS

FEED_SCHEMA = SCHEMAS["order_updates"]


def stream_path(path: str) -> str:
    """A glob that matches exactly ``path``.

    The streaming file source lists folders; a glob lets it take a table
    stored as a single Parquet file as well.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the change feed stored at ``path`` (file or folder) as a stream with its schema.

    Files in sub-folders (for example one folder per landing day) are read
    too; folder names are not taken as partition columns.
    """
    reader = spark.readStream.schema(FEED_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    is_file = storage.is_file(spark, path)
    return reader.parquet(stream_path(path) if is_file else path)


def clock_rows(spark: SparkSession, times: list) -> DataFrame:
    """Heartbeat rows for the given instants, in the feed's schema."""
    cols = [F.lit(None).cast(f.dataType).alias(f.name) for f in FEED_SCHEMA.fields
            if f.name not in ("updated_at", "landed_at")]
    base = spark.createDataFrame([(t,) for t in times], "at timestamp")
    return base.select(*cols, F.col("at").alias("updated_at"), F.col("at").alias("landed_at")) \
        .select(*[f.name for f in FEED_SCHEMA.fields])


def wall_clock_heartbeat(spark: SparkSession, rows_per_second: int = 1) -> DataFrame:
    """A live heartbeat: one clock row per tick of the rate source at the current time."""
    ticks = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    cols = [F.lit(None).cast(f.dataType).alias(f.name) for f in FEED_SCHEMA.fields
            if f.name not in ("updated_at", "landed_at")]
    return ticks.select(*cols, F.col("timestamp").alias("updated_at"),
                        F.col("timestamp").alias("landed_at")) \
        .select(*[f.name for f in FEED_SCHEMA.fields])


def with_heartbeat(feed: DataFrame, heartbeat: DataFrame | None) -> DataFrame:
    """The feed and the heartbeat as one stream (the heartbeat may be absent)."""
    return feed if heartbeat is None else feed.unionByName(heartbeat)
