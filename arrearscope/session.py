"""Spark session and scratch-space helpers.

Jobs never create their own session: they take one. `build_session` is the
configuration the command line and the tests use; on a cluster the platform's
session (with its own `spark.checkpoint.dir`) is passed in instead.
"""

from __future__ import annotations

import os
import uuid
import zlib

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "arrearscope",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session tuned for these jobs: AQE on, UTC wall clock, no UI.

    Without `master` or `shuffle_partitions` the launcher's settings hold, so
    that `spark-submit` decides where a job runs and how wide it shuffles.
    """
    builder = (
        SparkSession.builder
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if memory := os.environ.get("ARREARSCOPE_DRIVER_MEMORY"):
        builder = builder.config("spark.driver.memory", memory)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    Where that is unset, scratch data goes below the warehouse, which every
    executor of a session shares as well.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/scratch"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run's outputs."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def output_folder(spark: SparkSession, base_dir: str) -> str:
    """Where the jobs publish what they make from the exports below `base_dir`.

    The same folder on every run, so that a rerun replaces its day or month:
    below `spark.arrearscope.output.dir`, by default `arrearscope` in the
    warehouse, one folder for each folder of exports.
    """
    root = spark.conf.get("spark.arrearscope.output.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/arrearscope"
    exports = base_dir.rstrip("/")
    return f"{root.rstrip('/')}/{exports.rsplit('/', 1)[-1]}-{zlib.crc32(exports.encode()):08x}"
