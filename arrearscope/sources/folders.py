"""Finding the committed parts of a table that is a folder of numbered folders."""

from __future__ import annotations

from pyspark.sql import SparkSession


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds `path`, and the path as it takes it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def numbered_folders(spark: SparkSession, path: str, name: str) -> dict[int, str]:
    """The folders `<name>=<number>` below `path` by number, in ascending order."""
    fs, root = file_system(spark, path)
    if not fs.exists(root):
        return {}
    found = {}
    for status in fs.listStatus(root):
        label, _, number = status.getPath().getName().partition("=")
        if status.isDirectory() and label == name:
            found[int(number)] = f"{path.rstrip('/')}/{name}={number}"
    return dict(sorted(found.items()))


def is_committed(spark: SparkSession, path: str) -> bool:
    """Whether a write to `path` has finished: Spark then leaves `_SUCCESS`."""
    fs, marker = file_system(spark, f"{path}/_SUCCESS")
    return fs.exists(marker)
