"""Conforming the raw exports into the tables the jobs work on.

Each function takes the raw export as a DataFrame, checks its column contract,
and returns canonical names and types. Lookups that may list a key twice keep
the first listing (smallest `row_no`); that choice is made with a grouped
`min_by`, which Spark combines map-side, so a key listed millions of times
still costs one row per task in the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrearscope.functions.timeparse import activity_timestamp
from arrearscope.sources.schemas import validate

SNAPSHOT_COLUMNS = ("application_no", "snapshot_date", "nbfc", "opening_bucket", "opening_pos",
                    "paid_emi_count", "city", "state", "zone")
ACTIVITY_COLUMNS = ("row_no", "application_no", "name", "activity_ts", "feedback_type",
                    "disposition", "ptp_raw")
ALLOCATION_COLUMNS = ("application_no", "row_no", "officer_name", "officer_mobile", "officer_emp_id",
                      "cluster", "allocation_logic", "allocation_status")


def first_per_key(df: DataFrame, key: str | list[str], order: str = "row_no",
                  columns: list[str] | None = None) -> DataFrame:
    """One row per key: the row with the smallest `order` value.

    A grouped `min_by` instead of a `row_number` window: the aggregate has a
    partial (map-side) step, so a hot key never lands whole in one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    columns = columns or [c for c in df.columns if c not in keys]
    picked = F.min_by(F.struct(*[F.col(c) for c in columns]), F.col(order)).alias("_first")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_first.{c}").alias(c) for c in columns])


def conform_loan_snapshot(loan_accounts: DataFrame, as_of: dt.date) -> DataFrame:
    """The run date's account snapshot, one row per account.

    Only rows whose `snapshot_date` is the run date are read (the filter reaches
    the Parquet scan, and prunes partitions of a date-partitioned table).
    Verbatim repeats collapse; values pass through untrimmed.
    """
    df = validate(loan_accounts, "loan_accounts")
    day = df.where(F.col("snapshot_date") == F.lit(as_of)).select(
        "application_no", "snapshot_date", "nbfc",
        F.col("dpd_bucket").alias("opening_bucket"), "opening_pos",
        F.col("paid_emi_in_current_month").alias("paid_emi_count"), "city", "state", "zone",
    )
    return day.dropDuplicates(["application_no"])


def conform_contact_log(contact_log: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The conformed activity table: every contact row, with one timestamp.

    `activity_ts` is the call date at the time of day in `call_time`
    (midnight when the time is missing or unreadable). Text is unchanged; no
    row is dropped or merged. `keep` names raw columns to carry along (the
    account table keeps `call_date`, so day-level counts need no time parse).
    """
    df = validate(contact_log, "contact_log")
    return df.select(*keep,
        "row_no",
        F.col("application_id").alias("application_no"),
        "name",
        activity_timestamp(F.col("call_date"), F.col("call_time")).alias("activity_ts"),
        "feedback_type",
        "disposition",
        F.col("ptp_date").alias("ptp_raw"),
    )


def first_allocation(officer_allocation: DataFrame) -> DataFrame:
    """The allocation sheet's first listing of each account; later
    reallocations are ignored."""
    df = validate(officer_allocation, "officer_allocation")
    return first_per_key(df.select(*ALLOCATION_COLUMNS), "application_no",
                         columns=list(ALLOCATION_COLUMNS[1:]))


def first_staff_listing(staff_roster: DataFrame) -> DataFrame:
    """One row per employee id (a rehired employee's first listing), as the
    officer -> designation and manager lookup."""
    df = validate(staff_roster, "staff_roster").select(
        "employee_id", "row_no", F.col("job_role").alias("designation"),
        F.col("reports_to").alias("manager_name"),
    )
    return first_per_key(df, "employee_id", columns=["row_no", "designation", "manager_name"])


def first_risk_prediction(risk_predictions: DataFrame) -> DataFrame:
    """One prediction per account: the first row of each `loanaccno`."""
    df = validate(risk_predictions, "risk_predictions").select(
        F.col("loanaccno").alias("application_no"), "row_no", "prediction", "probability",
    )
    return first_per_key(df, "application_no", columns=["row_no", "prediction", "probability"])


def is_channel(feedback_type: Column, channel: str) -> Column:
    """Exact channel test; 'call', 'Visit ' and null are not channels."""
    return F.coalesce(feedback_type == F.lit(channel), F.lit(False))
