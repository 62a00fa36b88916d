"""Session helpers: the shared work folder that jobs use for checkpoints,
stream state and intermediate tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark import SparkContext
from pyspark.sql import SparkSession


def hadoop_path(path: str):
    """``path`` and its file system, resolved as Spark resolves them."""
    context = SparkContext.getOrCreate()
    found = context._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(context._jsc.hadoopConfiguration())


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system (HDFS, S3, ...), because
    checkpoints and stream state have to survive the loss of an executor.
    Only a local-mode session without the setting gets a private folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running logloom jobs")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="logloom-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the work folder for one run of job ``name``."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
