"""Payments seen in the daily exports, and the contacts and promises behind them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrearscope.functions.numeric import percent
from arrearscope.functions.timeparse import parse_mixed_timestamp
from arrearscope.operators.activity import recency_key


def new_payments(loan_accounts: DataFrame) -> DataFrame:
    """One row per rise of an account's paid count from one export that states
    it to the next. An account's first export shows no payment, and a repeated
    row shows no second one."""
    in_order = Window.partitionBy("application_no").orderBy("snapshot_date")
    paid = F.col("paid_emi_in_current_month")
    return (
        loan_accounts.where(paid.isNotNull())
        .select("application_no", F.col("snapshot_date").alias("paid_date"),
                (paid - F.lag(paid).over(in_order)).alias("instalments"))
        .where(F.col("instalments") > 0)
    )


def latest_before(events: DataFrame, facts: DataFrame, key: str, event_day: str, fact_day: str,
                  fact: str, same_day: bool = False) -> DataFrame:
    """As-of join: each event with the `fact` of its key's latest day before it
    (with `same_day`: up to it), or null.

    `facts` holds at most one row per key and day, so one key's rows are
    bounded by days however often it recurs in the data behind them. Events and
    facts are laid out in one sequence per key, and each event takes the last
    fact it has passed: no event meets all facts of its key.
    """
    timeline = events.select("*", F.col(event_day).alias("_day"), F.lit(0).alias("_kind")).unionByName(
        facts.select(key, fact, F.col(fact_day).alias("_day"), F.lit(-1 if same_day else 1).alias("_kind")),
        allowMissingColumns=True)
    # On one day events come first, unless that day's fact counts for them.
    so_far = Window.partitionBy(key).orderBy("_day", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    return (
        timeline.withColumn(fact, F.last(fact, ignorenulls=True).over(so_far))
        .where(F.col("_kind") == 0).drop("_day", "_kind")
    )


def credit_payments(payments: DataFrame, activity: DataFrame,
                    channels: tuple[str, ...] = ("Call", "Visit")) -> DataFrame:
    """Each payment with the account's latest contact on an earlier day.

    `activity` is the conformed log with `call_date`. It is first reduced to the
    latest contact per account and day, which combines before the shuffle.
    Payments without an earlier contact stay, with nulls.
    """
    per_day = (
        activity.where(F.col("call_date").isNotNull() & F.col("feedback_type").isin(*channels))
        .groupBy("application_no", "call_date")
        .agg(F.max_by(F.struct("row_no", "activity_ts", "feedback_type", "disposition", "call_date"),
                      recency_key(F.col("activity_ts"), F.col("row_no"))).alias("contact"))
    )
    credited = latest_before(payments, per_day, "application_no", "paid_date", "call_date", "contact")
    return credited.select(
        "application_no", "paid_date", "instalments",
        F.col("contact.row_no").alias("contact_row_no"),
        F.col("contact.activity_ts").alias("contact_ts"),
        "contact.feedback_type", "contact.disposition",
        F.date_diff("paid_date", "contact.call_date").alias("days_before"),
    )


def contacts_after_payment(snapshot_rows: DataFrame, status: DataFrame, per_day: DataFrame,
                           as_of: dt.date) -> DataFrame:
    """Accounts paid this month that were called or visited on a later day.

    `snapshot_rows` are the run date's export rows with `last_payment_date`,
    `per_day` the calls and visits per account and day. The log can't tell what
    came first on the day of payment itself, so that day does not count.
    """
    paid = (
        snapshot_rows.where(F.col("last_payment_date").between(F.lit(as_of.replace(day=1)), F.lit(as_of)))
        .select("application_no", "last_payment_date").dropDuplicates(["application_no"])
        .join(status.where("status = 'Paid'").select("application_no"), "application_no", "left_semi")
    )
    late = per_day.where(F.col("run_date") <= F.lit(as_of)).join(paid, "application_no").where(
        F.col("run_date") > F.col("last_payment_date"))
    return late.groupBy("application_no", "last_payment_date").agg(
        F.sum("calls").alias("calls"), F.sum("visits").alias("visits"), F.max("run_date").alias("last_contact_date"))


def due_promises(contact_log: DataFrame, as_of: dt.date) -> DataFrame:
    """Accounts that promised, in any contact, to pay on a day of the run
    date's month before the run date. Payment status covers only that month,
    and a promise for today can still be kept."""
    day = F.to_date(parse_mixed_timestamp(F.col("ptp_date")))
    return (
        contact_log.where(F.col("ptp_date").isNotNull())
        .where((day >= F.lit(as_of.replace(day=1))) & (day < F.lit(as_of)))
        .select(F.col("application_id").alias("application_no")).distinct()
    )


def promises_kept(promised: DataFrame, status: DataFrame, first_alloc: DataFrame) -> DataFrame:
    """Per allocated officer (null a group): accounts whose promise fell due,
    and how many of them have paid. `status` limits them to the snapshot."""
    officers = first_alloc.select("application_no", "officer_emp_id")
    accounts, kept = F.count(F.lit(1)), F.count_if(F.col("status") == "Paid")
    return (
        status.join(promised, "application_no", "left_semi").join(officers, "application_no", "left")
        .groupBy("officer_emp_id")
        .agg(accounts.alias("promised_accounts"), kept.alias("kept_accounts"),
             (accounts - kept).alias("broken_accounts"), percent(kept, accounts).alias("kept_pct"))
    )
