"""The daily job end to end: conform, build, publish.

Intermediate results that several outputs share are written to the output
folder and read back, which both cuts lineage (a lost executor recomputes from
the written table, not from the raw exports) and lets every report reuse one
materialised account table.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrearscope.plans.coverage import CoverageInputs
from arrearscope.plans.pack import report_pack
from arrearscope.sources import publish


def publish_pack(run: CoverageInputs, root: str) -> dict[str, str]:
    """Write the month's report pack (eight reports and the account table)."""
    month = run.as_of.strftime("%Y-%m")
    return publish.publish_report_pack(report_pack(run), f"{root.rstrip('/')}/reports", month)


def publish_extracts(run: CoverageInputs, root: str) -> dict[str, str]:
    """Write the low-call and low-visit worklists as delimited files."""
    month = run.as_of.strftime("%Y-%m")
    base = f"{root.rstrip('/')}/extracts"
    return {
        "low_call_extract": publish.publish_extract(run.low_call, base, "low_call_extract", month),
        "low_visit_extract": publish.publish_extract(run.low_visit, base, "low_visit_extract", month),
    }


def manifest(spark: SparkSession, datasets: dict[str, tuple[str, str]], month: str) -> DataFrame:
    """Rows published per dataset for the month, read back from storage."""
    out = None
    for name, (path, fmt) in datasets.items():
        reader = spark.read.format(fmt)
        if fmt == "csv":
            reader = reader.options(multiLine="true", **publish.CSV_OPTIONS)
        df = reader.load(path).where(F.col("report_month") == month)
        counted = df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("dataset"), F.lit(month).alias("report_month"), F.lit(path).alias("path"), "rows")
        out = counted if out is None else out.unionByName(counted)
    return out


def _concurrently(*steps):
    """Run independent Spark jobs from threads so they share the cluster."""
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        return [f.result() for f in [pool.submit(step) for step in steps]]


def daily_coverage_run(spark: SparkSession, base_dir: str, output_root: str,
                       as_of: dt.date | str | None = None) -> DataFrame:
    """Read the six exports, build the account table and pool, and publish the
    report pack and the two worklists for the month. Returns the manifest of
    what was written.

    Two waves of independent jobs: the conformed snapshot and the account
    table are written side by side; then, from the account table as written,
    the report pack and the worklists.
    """
    run = CoverageInputs(spark, base_dir, as_of)
    root = output_root.rstrip("/")
    month = run.as_of.strftime("%Y-%m")

    _concurrently(
        lambda: publish.write_conformed_snapshot(run.snapshot, f"{root}/conformed/loan_snapshot", run.as_of),
        lambda: publish.write_account_table(run.account_table, f"{root}/account_table", run.as_of),
    )
    run.persist_account_table(publish.read_partition(spark, f"{root}/account_table", "run_date", run.as_of))

    pack, extracts = _concurrently(lambda: publish_pack(run, root), lambda: publish_extracts(run, root))
    written = {name: (path, "parquet") for name, path in pack.items()}
    written.update({name: (path, "csv") for name, path in extracts.items()})
    return manifest(spark, written, month)
