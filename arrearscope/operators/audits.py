"""Data-quality audits of the daily exports.

Each audit aggregates first and joins after, so the large contact log is
reduced to one row per account (or per account and day) before any join; the
aggregates combine map-side, which keeps a hot account to one row per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrearscope.functions.timeparse import time_of_day_seconds


def duplicate_allocation_audit(officer_allocation: DataFrame) -> DataFrame:
    """Accounts listed two or more times in the allocation sheet: how many rows,
    how many distinct officers, and the officer kept (first row) and the last
    one listed."""
    return (
        officer_allocation.groupBy("application_no")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("officer_emp_id").alias("officers"),
            F.min_by("officer_emp_id", "row_no").alias("first_officer_emp_id"),
            F.max_by("officer_emp_id", "row_no").alias("last_officer_emp_id"),
        )
        .where(F.col("rows") >= 2)
    )


def orphan_contact_audit(contact_log: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Contacted account ids that the run date's snapshot does not hold, with
    their contact rows and first and last call dates."""
    per_account = contact_log.groupBy("application_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("call_date").alias("first_call_date"),
        F.max("call_date").alias("last_call_date"),
    )
    known = snapshot.select(F.col("application_no").alias("application_id"))
    return per_account.join(known, "application_id", "left_anti")


def unknown_officer_audit(first_alloc: DataFrame, staff_roster: DataFrame) -> DataFrame:
    """Allocated officer ids missing from the headcount file, with the number of
    accounts allocated to each."""
    allocated = first_alloc.where(F.col("officer_emp_id").isNotNull()).groupBy("officer_emp_id").agg(
        F.count(F.lit(1)).alias("accounts"))
    staff_ids = staff_roster.select(F.col("employee_id").alias("officer_emp_id"))
    return allocated.join(staff_ids, "officer_emp_id", "left_anti")


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, nulls and distinct non-null values of every column of one table.

    The columns are unpivoted into (column, value-as-text) pairs and counted
    per pair, so each distinct value is shuffled once however often it repeats,
    and long texts travel as their digest. An empty table has a row of zeros per
    column.
    """
    cols = df.columns
    pairs = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                            for c in cols])).alias("p")
    ).select("p.column_name", F.when(F.length("p.value") > 64, F.sha2("p.value", 256)).otherwise(
        F.col("p.value")).alias("value"))
    per_value = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    counted = per_value.groupBy("column_name").agg(
        F.sum("n").cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("nulls"),
        F.count("value").cast("long").alias("distinct_values"),
    )
    listed = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return listed.join(counted, "column_name", "left").na.fill(0).select(
        F.lit(table_name).alias("table_name"), "column_name", "rows", "nulls", "distinct_values")


def input_null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """`null_profile` of several tables, stacked."""
    out = None
    for name, df in tables.items():
        prof = null_profile(df, name)
        out = prof if out is None else out.unionByName(prof)
    return out


def duplicate_contact_audit(contact_log: DataFrame) -> DataFrame:
    """Contacts logged more than once: rows equal in every column but row_no
    (nulls equal to nulls), one row per group with its first row_no.

    Remarks and other long texts travel as one digest per row.
    """
    key = ["application_id", "call_date", "call_time"]
    content = F.to_json(F.array(*[F.col(c).cast("string") for c in contact_log.columns if c not in (*key, "row_no")]))
    return (
        contact_log.groupBy(*key, F.unhex(F.sha2(content, 256)).alias("_content"))
        .agg(F.min("row_no").alias("first_row_no"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("first_row_no", "application_id", "call_date", "call_time", "copies")
    )


def excess_daily_calls(contact_log: DataFrame, max_calls: int = 3) -> DataFrame:
    """(account, day) pairs with more calls than `max_calls`."""
    return (
        contact_log.where((F.col("feedback_type") == "Call") & F.col("call_date").isNotNull())
        .groupBy("application_id", "call_date")
        .agg(F.count(F.lit(1)).alias("calls"))
        .where(F.col("calls") > max_calls)
    )


def off_hours_contacts(contact_log: DataFrame, start: str = "08:00:00", end: str = "19:00:00") -> DataFrame:
    """Per day and channel: contacts with a readable time, and those outside the
    permitted hours [start, end)."""
    def seconds(hms: str) -> int:
        h, m, s = (int(x) for x in hms.split(":"))
        return h * 3600 + m * 60 + s

    secs = time_of_day_seconds(F.col("call_time"))
    timed = contact_log.select("call_date", "feedback_type", secs.alias("secs")).where(
        F.col("secs").isNotNull() & F.col("call_date").isNotNull())
    outside = (F.col("secs") < seconds(start)) | (F.col("secs") >= seconds(end))
    return timed.groupBy("call_date", "feedback_type").agg(
        F.count_if(outside).alias("off_hours"), F.count(F.lit(1)).alias("timed_rows"))


def status_override_audit(snapshot: DataFrame, status: DataFrame) -> DataFrame:
    """Per snapshot zone: accounts unpaid in the snapshot, and how many of them
    the delinquency file turned to paid."""
    unpaid = F.col("snapshot_status") == "Unpaid"
    return (
        snapshot.select("application_no", "zone").join(status, "application_no", "left")
        .groupBy("zone")
        .agg(F.count_if(unpaid).alias("unpaid_in_snapshot"),
             F.count_if(unpaid & (F.col("status") == "Paid")).alias("overridden_to_paid"))
    )


def snapshot_change_audit(loan_accounts: DataFrame, old_date: dt.date, new_date: dt.date) -> DataFrame:
    """Accounts new in, dropped from, or changed (paid count or bucket) between
    two snapshots; null equals null."""
    def day(d: dt.date, prefix: str) -> DataFrame:
        return (
            loan_accounts.where(F.col("snapshot_date") == F.lit(d))
            .select("application_no",
                    F.col("paid_emi_in_current_month").alias(f"{prefix}_paid_emi_count"),
                    F.col("dpd_bucket").alias(f"{prefix}_bucket"),
                    F.lit(True).alias(f"_in_{prefix}"))
            .dropDuplicates(["application_no"])
        )

    both = day(old_date, "old").join(day(new_date, "new"), "application_no", "full_outer")
    change = (
        F.when(F.col("_in_old").isNull(), F.lit("new"))
        .when(F.col("_in_new").isNull(), F.lit("dropped"))
        .when(~F.col("old_paid_emi_count").eqNullSafe(F.col("new_paid_emi_count"))
              | ~F.col("old_bucket").eqNullSafe(F.col("new_bucket")), F.lit("changed"))
    )
    return both.select("application_no", change.alias("change"), "old_paid_emi_count", "new_paid_emi_count",
                       "old_bucket", "new_bucket").where(F.col("change").isNotNull())


def top_contacted_accounts(contact_log: DataFrame, n: int = 100) -> DataFrame:
    """The `n` accounts with the most contact rows, ties by account id.

    `orderBy().limit()` runs as a distributed top-k: each task keeps its own
    best `n`, and only those are merged.
    """
    counts = contact_log.groupBy("application_id").agg(F.count(F.lit(1)).alias("contacts"))
    top = counts.orderBy(F.col("contacts").desc(), F.col("application_id").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("contacts").desc(), F.col("application_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "application_id", "contacts")


def allocation_gap_audit(status: DataFrame, snapshot: DataFrame, officer_allocation: DataFrame) -> DataFrame:
    """Unpaid accounts without any row in the allocation sheet, per zone and
    bucket; null zones and buckets are groups of their own."""
    unpaid = status.where(F.col("status") == "Unpaid").select("application_no")
    gaps = snapshot.join(unpaid, "application_no", "left_semi").join(
        officer_allocation.select("application_no"), "application_no", "left_anti")
    return gaps.groupBy("zone", "opening_bucket").agg(F.count(F.lit(1)).alias("accounts"))


def reallocation_worklist(pool: DataFrame, staff_roster: DataFrame) -> DataFrame:
    """Pool accounts that no serving officer holds, with the reason.

    An officer listed more than once has left only if every listing says so.
    """
    officers = staff_roster.groupBy(F.col("employee_id").alias("officer_emp_id")).agg(
        F.min(F.coalesce(F.col("employment_status") == "Resigned", F.lit(False))).alias("left"))
    reason = (F.when(F.col("officer_emp_id").isNull(), "no officer id")
              .when(F.col("left").isNull(), "not on roster").when(F.col("left"), "resigned"))
    return pool.join(officers, "officer_emp_id", "left").withColumn("reason", reason).where(
        F.col("reason").isNotNull()).select("application_no", "officer_emp_id", "officer_name", "zone",
                                            "opening_bucket", "opening_pos", "reason")
