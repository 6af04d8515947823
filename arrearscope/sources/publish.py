"""Writing conformed tables, the report pack and the worklists.

Every dataset is partitioned by its date or month and written with dynamic
partition overwrite: a rerun replaces exactly the partitions it produces and
leaves every other day or month in place. Spark's commit protocol makes each
write all-or-nothing, so a job that loses executors and retries tasks never
leaves half a partition behind.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from arrearscope.operators.presentation import EXTRACT_LABELS, display_labels, plain_text

# Delimited files that give every value back unaltered.
CSV_OPTIONS = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}


def write_partition(df: DataFrame, path: str, partition_col: str, value, fmt: str = "parquet",
                    options: dict | None = None) -> None:
    """Replace the partition `partition_col` = `value` of `path` by `df`, keep the others.

    The old rows stay until the new ones are committed. A result without rows
    commits no partition, so it is then written as one empty file, which also
    tells readers the columns.
    """
    seen = Observation()
    df.withColumn(partition_col, F.lit(value)).observe(seen, F.count(F.lit(1)).alias("rows")).write.mode(
        "overwrite").option("partitionOverwriteMode", "dynamic").options(**(options or {})).partitionBy(
        partition_col).format(fmt).save(path)
    if not seen.get.get("rows"):
        empty = df.sparkSession.createDataFrame([], df.drop(partition_col).schema)
        empty.write.mode("overwrite").options(**(options or {})).format(fmt).save(
            f"{path.rstrip('/')}/{partition_col}={value}")


def write_partitions(df: DataFrame, path: str, partition_col: str, values: list) -> None:
    """Replace the partitions of `path` that `values` name by the rows of `df`,
    keep the others. `df` holds `partition_col` and no other values of it."""
    seen = Observation()
    df.observe(seen, F.collect_set(partition_col).alias("written")).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(path)
    # A value without rows commits no partition; an empty file replaces what it had.
    empty = df.sparkSession.createDataFrame([], df.drop(partition_col).schema)
    for value in set(values) - set(seen.get.get("written") or []):
        empty.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{partition_col}={value}")


def write_conformed_snapshot(snapshot: DataFrame, path: str, as_of) -> None:
    """The conformed account snapshot of one date, replacing that date on rerun."""
    write_partition(snapshot, path, "snapshot_date", as_of)


def write_account_table(account_table: DataFrame, path: str, run_date) -> None:
    """The account table of one run date, replacing that date on rerun."""
    write_partition(account_table, path, "run_date", run_date)


def read_partition(spark, path: str, partition_col: str, value, keep_column: bool = False) -> DataFrame:
    """One partition of a partitioned dataset (the filter prunes the other
    partitions), by default without the partition column."""
    df = spark.read.parquet(path).where(F.col(partition_col) == F.lit(value))
    return df if keep_column else df.drop(partition_col)


def publish_report_pack(pack: dict[str, DataFrame], root: str, report_month: str,
                        parallel_writes: int = 4) -> dict[str, str]:
    """Write each report as its own dataset under `root`, stamped with the
    report month; a rerun in the same month replaces that month only.

    The reports are independent jobs, so they are submitted from a few threads
    at once and share the cluster instead of queueing behind each other.
    """
    paths = {name: f"{root.rstrip('/')}/{name}" for name in pack}

    def write(name: str) -> None:
        write_partition(pack[name], paths[name], "report_month", report_month)

    with ThreadPoolExecutor(max_workers=max(1, parallel_writes)) as pool:
        for future in [pool.submit(write, name) for name in pack]:
            future.result()
    return paths


def publish_extract(worklist: DataFrame, root: str, name: str, report_month: str, delimiter: str = ",") -> str:
    """A worklist as delimited text with a header of display labels and '-' for
    every null, stamped by month."""
    path = f"{root.rstrip('/')}/{name}"
    write_partition(display_labels(plain_text(worklist), EXTRACT_LABELS), path, "report_month", report_month,
                    fmt="csv", options=CSV_OPTIONS | {"sep": delimiter})
    return path
