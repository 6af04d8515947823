"""Keyed merge of contact-log exports into the conformed activity table.

The table is cut into ranges of its key. Each load writes a new version of only
the ranges that its export has rows for, `<table>/version=<n>/key_range=<k>`:
rows of the export replace rows with the same key, new keys are inserted, other
rows of these ranges are carried over. The content of a range is its newest
committed version. Spark commits a version only when every task has finished,
so a load that fails or is killed leaves the table as it was, and rerunning a
load produces the same rows. Replaced versions stay until they are cleared away.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrearscope.sources.folders import is_committed, numbered_folders

#: Row numbers follow the order of an export, so a task's rows fall into few ranges.
KEYS_PER_RANGE = 5_000_000


def committed_versions(spark: SparkSession, table_path: str) -> dict[int, str]:
    """Folders of the table's versions whose write committed, oldest first."""
    return {version: folder for version, folder in numbered_folders(spark, table_path, "version").items()
            if is_committed(spark, folder)}


def current_ranges(spark: SparkSession, table_path: str) -> dict[int, str]:
    """The folder with the current rows of each key range."""
    ranges: dict[int, str] = {}
    for folder in committed_versions(spark, table_path).values():
        ranges |= numbered_folders(spark, folder, "key_range")
    return ranges


def read_current(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The current content of the table, or None before the first load."""
    versions = list(committed_versions(spark, table_path).values())
    if not versions:
        return None
    # A table that has only seen empty exports has no ranges, but its columns.
    return spark.read.parquet(*(current_ranges(spark, table_path).values() or versions[-1:]))


def merge_load(spark: SparkSession, table_path: str, incoming: DataFrame, key: str,
               keys_per_range: int = KEYS_PER_RANGE) -> int:
    """Merge one export into the table; returns the version written.

    An export lists a key once. The first load writes its rows where they are,
    without a shuffle. A later one joins only the ranges that it has rows for,
    and moves only their carried rows.
    """
    key_range = F.floor(F.col(key) / keys_per_range).alias("key_range")
    rows = incoming.select("*", key_range)
    ranges = current_ranges(spark, table_path)
    if ranges:
        touched = [ranges[r[0]] for r in incoming.select(key_range).distinct().collect() if r[0] in ranges]
        if touched:
            carried = spark.read.parquet(*touched).join(incoming.select(key), key, "left_anti")
            # Together by range, so that a range is not scattered over small files; large ranges are split.
            rows = rows.unionByName(carried.select("*", key_range).hint("rebalance", "key_range"))
    # Number past every version folder, committed or not, so that a load that
    # died mid-write never blocks the next one.
    version = max(numbered_folders(spark, table_path, "version"), default=0) + 1
    folder = f"{table_path.rstrip('/')}/version={version}"
    rows.write.partitionBy("key_range").parquet(folder)
    if not ranges and not numbered_folders(spark, folder, "key_range"):
        incoming.limit(0).write.mode("append").parquet(folder)
    return version


def load_exports(spark: SparkSession, table_path: str, exports: list[DataFrame], key: str) -> DataFrame:
    """Merge conformed exports into the table in order and return its current
    content. Loading an export again (a rerun or a restart) leaves the content
    unchanged."""
    for export in exports:
        merge_load(spark, table_path, export, key)
    return read_current(spark, table_path)
