"""Zone coverage for every day that has an export, from one pass over the log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrearscope.functions.classify import payment_status
from arrearscope.functions.numeric import percent
from arrearscope.operators.accounts import account_allocation_class, zero_emi_accounts
from arrearscope.sources.ingest import is_channel

BACKFILL_COLUMNS = ("run_date", "zone", "accounts", "call_coverage", "visit_coverage", "total_coverage",
                    "total_coverage_pct", "total_ftd_calls", "ftd_visits")


def pool_by_date(loan_accounts: DataFrame, first_alloc: DataFrame, staff: DataFrame,
                 delinquency_base: DataFrame) -> DataFrame:
    """The unpaid field pool of every export day: (application_no, run_date,
    zone). The allocation, staff and delinquency files have no history and
    serve every day as they are."""
    field = account_allocation_class(loan_accounts.select("application_no").distinct(), first_alloc, staff).where(
        F.col("field_allocation") == "Yes").select("application_no")
    return (
        loan_accounts.where(payment_status(F.col("paid_emi_in_current_month")) == "Unpaid")
        .select("application_no", F.col("snapshot_date").alias("run_date"), "zone")
        .dropDuplicates(["application_no", "run_date"])
        .join(zero_emi_accounts(delinquency_base), "application_no", "left_anti")
        .join(field, "application_no", "left_semi")
    )


def contacts_by_day(contact_log: DataFrame) -> DataFrame:
    """Calls and visits per account and day; rows without a date count nowhere."""
    return (
        contact_log.where(F.col("call_date").isNotNull() & F.col("feedback_type").isin("Call", "Visit"))
        .groupBy(F.col("application_id").alias("application_no"), F.col("call_date").alias("run_date"))
        .agg(F.count_if(is_channel(F.col("feedback_type"), "Call")).alias("calls"),
             F.count_if(is_channel(F.col("feedback_type"), "Visit")).alias("visits"))
    )


def coverage_by_date(pool: DataFrame, contacts: DataFrame) -> DataFrame:
    """One row per run date and zone of the pool.

    A run date counts the contacts up to and including it, and yesterday's
    apart. Running totals over each account's days give every run date its
    counts at once; an account has at most two rows per day there, however
    often it was contacted.
    """
    timeline = pool.withColumn("_in_pool", F.lit(True)).unionByName(contacts, allowMissingColumns=True)
    by_day = Window.partitionBy("application_no").orderBy(F.unix_date("run_date"))
    so_far, yesterday = by_day.rangeBetween(Window.unboundedPreceding, 0), by_day.rangeBetween(-1, -1)

    def total(column: str, over) -> Column:
        return F.coalesce(F.sum(column).over(over), F.lit(0))

    runs = timeline.select(
        "run_date", "zone", "_in_pool", total("calls", so_far).alias("calls"), total("visits", so_far).alias("visits"),
        total("calls", yesterday).alias("ftd_calls"), total("visits", yesterday).alias("ftd_visits"),
    ).where("_in_pool")
    covered = F.count_if((F.col("calls") > 0) | (F.col("visits") > 0))
    return runs.groupBy("run_date", "zone").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_if(F.col("calls") > 0).alias("call_coverage"),
        F.count_if(F.col("visits") > 0).alias("visit_coverage"),
        covered.alias("total_coverage"),
        percent(covered, F.count(F.lit(1))).alias("total_coverage_pct"),
        F.sum("ftd_calls").alias("total_ftd_calls"),
        F.sum("ftd_visits").alias("ftd_visits"),
    ).select(*BACKFILL_COLUMNS)
