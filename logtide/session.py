"""Where jobs keep intermediate state: the cluster's shared checkpoint folder.

Jobs that cut lineage, keep streaming checkpoints or write scratch tables
put them under ``spark.checkpoint.dir``, which a cluster points at shared
storage. Where it is not set, the warehouse folder serves, which is shared too.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, or one in its warehouse; reliable checkpoints go there too."""
    root = spark.conf.get("spark.checkpoint.dir", None) or os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, below the checkpoint folder.

    The name carries the application id and a random part, so concurrent
    and repeated runs never share or overwrite each other's files.
    """
    app = spark.sparkContext.applicationId
    return os.path.join(checkpoint_root(spark), "logtide", app, f"{name}-{uuid.uuid4().hex[:12]}")


def app_folder(spark: SparkSession, name: str) -> str:
    """A folder shared by all jobs of this application, below the checkpoint folder."""
    app = spark.sparkContext.applicationId
    return os.path.join(checkpoint_root(spark), "logtide", app, name)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its Hadoop file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder on its Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def path_version(spark: SparkSession, path: str) -> str:
    """A short name for a file or folder as it is now: it changes when the content does."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    state = f"{fs.makeQualified(hpath)} {fs.getFileStatus(hpath).getModificationTime()} {fs.getContentSummary(hpath).getLength()}"
    return hashlib.md5(state.encode()).hexdigest()[:16]
