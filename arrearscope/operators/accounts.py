"""The account table: one row per snapshot account, with its allocation, risk,
payment status, latest outcome, promise and contact counts.

All lookups are reduced to one row per account *before* they are joined, so
every join is a key-to-key left join that can neither add nor drop account
rows. The contact log is read once (`contact_summary`). Each per-account
lookup is hash-partitioned on `application_no`, so the chain of joins reuses one
partitioning instead of reshuffling between joins; the staff roster, keyed by
employee, is joined to the allocation sheet first and is small enough for the
planner's size-checked broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrearscope.functions.classify import (
    allocation_status,
    field_allocation,
    normalize_allocation_logic,
    payment_status,
    ptp_type,
    risk_band,
    risk_code,
)
from arrearscope.functions.text import title_case
from arrearscope.functions.timeparse import parse_mixed_timestamp
from arrearscope.operators.activity import activity_metrics, contact_summary

# Column order of the account table.
ACCOUNT_TABLE_COLUMNS = (
    "application_no", "nbfc", "customer_name", "opening_bucket", "officer_name", "officer_mobile",
    "officer_emp_id", "opening_pos", "status", "city", "state", "zone", "cluster", "risk_segment_1",
    "risk_segment_2", "allocation_logic", "allocation_status", "field_allocation", "call_coverage",
    "visit_coverage", "total_coverage", "disposition", "call_intensity", "visit_intensity",
    "total_intensity", "manager_name", "ptp_date", "ptp_type", "dialer_coverage", "dialer_contact",
    "dialer_intensity", "click_to_ftd_calls", "total_ftd_calls", "ftd_visits",
)


def zero_emi_accounts(delinquency_base: DataFrame) -> DataFrame:
    """Accounts with any delinquency row showing nothing pending, marked 'Paid'.
    A null count is not zero."""
    return (
        delinquency_base.where(F.col("pending_emi_count") == 0)
        .select("application_no").distinct()
        .withColumn("status", F.lit("Paid"))
    )


def final_status(snapshot: DataFrame, delinquency_base: DataFrame) -> DataFrame:
    """Paid or unpaid this month; the delinquency file can only turn an
    account to 'Paid'."""
    override = zero_emi_accounts(delinquency_base).select(
        "application_no", F.col("status").alias("_override"))
    return (
        snapshot.select("application_no", "paid_emi_count")
        .join(override, "application_no", "left")
        .select(
            "application_no",
            payment_status(F.col("paid_emi_count")).alias("snapshot_status"),
            F.coalesce(F.col("_override"), payment_status(F.col("paid_emi_count"))).alias("status"),
        )
    )


def allocation_with_staff(first_alloc: DataFrame, staff: DataFrame) -> DataFrame:
    """First allocation of each account with the officer's designation and
    manager (the staff row whose employee id is the officer's)."""
    staff_lookup = staff.select(
        F.col("employee_id").alias("officer_emp_id"), "designation", "manager_name")
    return first_alloc.join(staff_lookup, "officer_emp_id", "left")


def allocation_class_columns() -> list:
    logic = normalize_allocation_logic(F.col("allocation_logic"))
    status = allocation_status(logic, F.col("allocation_status"), F.col("designation"))
    return [
        "officer_name", "officer_mobile", "officer_emp_id", "cluster", "designation", "manager_name",
        logic.alias("allocation_logic"), status.alias("allocation_status"),
        field_allocation(status).alias("field_allocation"),
    ]


def account_allocation_class(snapshot: DataFrame, first_alloc: DataFrame, staff: DataFrame) -> DataFrame:
    """Per snapshot account: officer, manager, normalised allocation logic and
    status, and whether it is allocated to the field."""
    alloc = allocation_with_staff(first_alloc, staff)
    return snapshot.select("application_no").join(alloc, "application_no", "left").select(
        "application_no", *allocation_class_columns())


def account_risk_segment(snapshot: DataFrame, first_risk: DataFrame) -> DataFrame:
    """Per snapshot account: the prediction text, its band and its code."""
    return snapshot.select("application_no").join(
        first_risk.select("application_no", "prediction"), "application_no", "left"
    ).select(
        "application_no", "prediction",
        risk_band(F.col("prediction")).alias("risk_segment_1"),
        risk_code(F.col("prediction")).alias("risk_segment_2"),
    )


def account_activity_metrics(snapshot: DataFrame, activity: DataFrame, as_of: dt.date) -> DataFrame:
    """Per snapshot account: the twelve contact counts and flags, 0 without
    contacts. Contacts of accounts outside the snapshot are ignored."""
    summary = contact_summary(activity, as_of - dt.timedelta(days=1))
    return snapshot.select("application_no").join(summary, "application_no", "left").select(
        "application_no", *[c.alias(n) for n, c in activity_metrics().items()])


def latest_disposition(snapshot: DataFrame, activity: DataFrame, as_of: dt.date) -> DataFrame:
    """Per snapshot account: the latest agent outcome (dialer outcomes
    skipped), or 'No Feedback'."""
    summary = contact_summary(activity, as_of - dt.timedelta(days=1))
    return snapshot.select("application_no").join(summary, "application_no", "left").select(
        "application_no",
        F.coalesce(F.col("latest_agent.disposition"), F.lit("No Feedback")).alias("disposition"),
    )


def account_ptp_status(snapshot: DataFrame, activity: DataFrame, as_of: dt.date) -> DataFrame:
    """Per snapshot account: the promise text of the latest contact, the parsed
    promise date, and whether it is future, due today or broken."""
    summary = contact_summary(activity, as_of - dt.timedelta(days=1))
    snapshot_status = payment_status(F.col("paid_emi_count"))
    ptp_date = parse_mixed_timestamp(F.col("latest.ptp_raw"))
    return (
        snapshot.select("application_no", "paid_emi_count")
        .join(summary, "application_no", "left")
        .select(
            "application_no",
            F.col("latest.ptp_raw").alias("ptp_raw"),
            ptp_date.alias("ptp_date"),
            snapshot_status.alias("snapshot_status"),
            ptp_type(snapshot_status, ptp_date, as_of).alias("ptp_type"),
        )
    )


def account_table(snapshot: DataFrame, activity: DataFrame, first_alloc: DataFrame, staff: DataFrame,
                  first_risk: DataFrame, delinquency_base: DataFrame, as_of: dt.date) -> DataFrame:
    """The 34-column account table of the run date.

    One row per snapshot account. `ptp_type` is judged on the snapshot's
    status, before the delinquency override, so an account the override marks
    'Paid' can still show a broken promise.
    """
    summary = contact_summary(activity, as_of - dt.timedelta(days=1))
    override = zero_emi_accounts(delinquency_base).select(
        "application_no", F.col("status").alias("_override"))
    alloc = allocation_with_staff(first_alloc, staff)
    risk = first_risk.select("application_no", "prediction")

    joined = (
        snapshot.join(summary, "application_no", "left")
        .join(alloc, "application_no", "left")
        .join(risk, "application_no", "left")
        .join(override, "application_no", "left")
    )
    snapshot_status = payment_status(F.col("paid_emi_count"))
    ptp_date = parse_mixed_timestamp(F.col("latest.ptp_raw"))
    logic = normalize_allocation_logic(F.col("allocation_logic"))
    status = allocation_status(logic, F.col("allocation_status"), F.col("designation"))
    columns = {
        "application_no": F.col("application_no"),
        "nbfc": F.col("nbfc"),
        "customer_name": title_case(F.col("latest.name")),
        "opening_bucket": F.col("opening_bucket"),
        "officer_name": F.col("officer_name"),
        "officer_mobile": F.col("officer_mobile"),
        "officer_emp_id": F.col("officer_emp_id"),
        "opening_pos": F.col("opening_pos"),
        "status": F.coalesce(F.col("_override"), snapshot_status),
        "city": F.col("city"),
        "state": F.col("state"),
        "zone": F.col("zone"),
        "cluster": F.col("cluster"),
        "risk_segment_1": risk_band(F.col("prediction")),
        "risk_segment_2": risk_code(F.col("prediction")),
        "allocation_logic": logic,
        "allocation_status": status,
        "field_allocation": field_allocation(status),
        "disposition": F.coalesce(F.col("latest_agent.disposition"), F.lit("No Feedback")),
        "manager_name": F.col("manager_name"),
        "ptp_date": ptp_date,
        "ptp_type": ptp_type(snapshot_status, ptp_date, as_of),
    }
    columns.update(activity_metrics())
    return joined.select(*[columns[name].alias(name) for name in ACCOUNT_TABLE_COLUMNS])


def unpaid_field_pool(account_table_df: DataFrame) -> DataFrame:
    """The population of the coverage reports: unpaid after the override and
    allocated to the field. Accounts with a null zone or bucket stay in."""
    return account_table_df.where((F.col("status") == "Unpaid") & (F.col("field_allocation") == "Yes"))


def low_intensity_extract(pool: DataFrame, intensity: str) -> DataFrame:
    """Worklist of pool accounts contacted zero times or once on a channel
    (`call_intensity` or `visit_intensity`)."""
    return pool.where(F.col(intensity).isin(0, 1))
