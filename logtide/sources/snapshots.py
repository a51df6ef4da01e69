"""Versioned Parquet folders for tables that are merged into, such as reply caches.

A merge never rewrites what readers may be reading: it writes the merged
table as a new folder ``version=<n+1>`` next to the earlier ones, and readers
take the highest version whose write committed (Spark's ``_SUCCESS`` marker).
Nothing is deleted, so an interrupted merge leaves the previous version
intact, and two concurrent merges cannot both claim the same version.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^version=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _versions(spark: SparkSession, root: str) -> dict[int, bool]:
    """Version numbers below ``root`` and whether each is committed."""
    hpath, fs = _fs(spark, root)
    if not fs.exists(hpath):
        return {}
    found = [(_VERSION.match(s.getPath().getName()), s) for s in fs.listStatus(hpath) if s.isDirectory()]
    return {int(m.group(1)): bool(fs.exists(s.getPath().suffix("/_SUCCESS"))) for m, s in found if m}


def latest_version(spark: SparkSession, root: str) -> int | None:
    """The highest committed version below ``root``, or None when there is none."""
    return max((n for n, committed in _versions(spark, root).items() if committed), default=None)


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    version = latest_version(spark, root)
    return None if version is None else spark.read.parquet(f"{root}/version={version}")


def write_next(spark: SparkSession, root: str, df: DataFrame) -> DataFrame:
    """Writes ``df`` as the next version below ``root`` and returns it as stored."""
    # What an interrupted merge left behind keeps its number.
    target = f"{root}/version={max(_versions(spark, root), default=-1) + 1}"
    df.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)
