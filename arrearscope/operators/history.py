"""The daily account exports as one history of unchanged periods.

A period is a longest run of successive export days on which an account is
listed with the same values. Every export row is a period of one day to begin
with, so building a history and carrying an existing one on by further exports
are the same step: join periods that follow each other unchanged.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HISTORY_VALUES = ("nbfc", "opening_bucket", "opening_pos", "paid_emi_count", "city", "state", "zone")


def export_rows(loan_accounts: DataFrame) -> DataFrame:
    """Every export row as a period of one day."""
    return loan_accounts.select(
        "application_no", F.col("snapshot_date").alias("valid_from"), F.col("snapshot_date").alias("valid_to"),
        "nbfc", F.col("dpd_bucket").alias("opening_bucket"), "opening_pos",
        F.col("paid_emi_in_current_month").alias("paid_emi_count"), "city", "state", "zone")


def _join_periods(periods: DataFrame, days: DataFrame) -> DataFrame:
    """Periods that follow each other unchanged become one.

    `days` lists the export days that can join two periods, one row per day. A
    day between them without an export separates nothing; an export that does
    not list the account does. One shuffle by account serves all steps, and an
    account has at most a few rows per export day.
    """
    number = F.row_number().over(Window.orderBy("day"))
    latest = F.row_number().over(Window.orderBy(F.desc("day"))) == 1
    first = days.select(F.col("day").alias("valid_from"), number.alias("_first"))
    last = days.select(F.col("day").alias("valid_to"), number.alias("_last"), latest.alias("_latest"))
    placed = periods.join(F.broadcast(first), "valid_from", "left").join(F.broadcast(last), "valid_to", "left")

    in_order = Window.partitionBy("application_no").orderBy("valid_from", "valid_to")
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lag(c).over(in_order)) for c in HISTORY_VALUES])
    # 0 days on: the same export row again.
    follows = F.coalesce((F.col("_first") - F.lag("_last").over(in_order)).isin(0, 1), F.lit(False))
    starts = placed.withColumn("_starts", F.when(same & follows, 0).otherwise(1))
    return (
        starts.withColumn("_period", F.sum("_starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("application_no", "_period", *HISTORY_VALUES)
        .agg(F.min("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to"),
             F.coalesce(F.max("_latest"), F.lit(False)).alias("is_current"))
        .select("application_no", "valid_from", "valid_to", "is_current", *HISTORY_VALUES)
    )


def account_history(loan_accounts: DataFrame) -> DataFrame:
    """One row per account and unchanged period over all exports; `is_current`
    marks periods that reach the latest export."""
    return _join_periods(export_rows(loan_accounts),
                         loan_accounts.select(F.col("snapshot_date").alias("day")).distinct())


def extend_history(history: DataFrame, loan_accounts: DataFrame) -> DataFrame:
    """`history` carried on by the exports after its last day; the exports
    before are not needed. Exports it already covers change nothing."""
    covered = history.agg(F.max("valid_to").alias("_covered"))
    later = loan_accounts.join(
        F.broadcast(covered), F.col("_covered").isNull() | (F.col("snapshot_date") > F.col("_covered")))
    # Only periods that reach the history's last day can go on.
    days = later.select(F.col("snapshot_date").alias("day")).union(covered.where("_covered is not null")).distinct()
    return _join_periods(history.drop("is_current").unionByName(export_rows(later)), days)


def accounts_on(history: DataFrame, day) -> DataFrame:
    """The accounts and values of one export day, looked up in the history."""
    return history.where(F.lit(day).between(F.col("valid_from"), F.col("valid_to"))).select(
        "application_no", *HISTORY_VALUES)
