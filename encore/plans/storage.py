"""File-system helpers for the stored tables (existence, commit markers, removal).

They go through Hadoop's FileSystem of the session, so the same code works on
local disk, HDFS or an object store.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a single file (not a folder)."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` completed (its commit marker exists)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def remove(spark: SparkSession, path: str) -> None:
    """Remove a folder this library wrote earlier in the same job (recursive)."""
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def has_data(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists and holds at least one data file or partition."""
    return bool(children(spark, path))


def children(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder, without hidden ones; none if it does not exist."""
    fs, hpath = _fs_and_path(spark, path)
    names = [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []
    return [name for name in names if name[0] not in "._"]


def epochs(spark: SparkSession, path: str, before: float = math.inf) -> list[int]:
    """Numbers below ``before`` of the finished ``epoch=<number>`` folders of a table, ascending."""
    numbers = sorted(int(name[6:]) for name in children(spark, path) if name.startswith("epoch="))
    return [n for n in numbers if n < before and committed(spark, f"{path}/epoch={n}")]
