"""Operational views over the account table, the pool and the contact log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrearscope.functions.classify import BROKEN_PTP, TODAYS_PTP
from arrearscope.functions.numeric import percent, round_half_even


def coverage_by(pool: DataFrame, key: str) -> DataFrame:
    """Coverage per value of one key (null a group of its own): accounts,
    covered accounts and their share, mean call and visit attempts, and
    dialer connections. No total row."""
    return pool.groupBy(key).agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum("total_coverage").cast("long").alias("total_coverage"),
        F.avg("call_intensity").alias("_ci"),
        F.avg("visit_intensity").alias("_vi"),
        F.sum("dialer_contact").cast("long").alias("dialer_contact"),
    ).select(
        key, "accounts", "total_coverage",
        percent(F.col("total_coverage"), F.col("accounts"), "round1").alias("total_coverage_pct"),
        round_half_even(F.col("_ci"), 1).alias("call_intensity"),
        round_half_even(F.col("_vi"), 1).alias("visit_intensity"),
        "dialer_contact",
    )


def ptp_status_summary(account_table: DataFrame) -> DataFrame:
    """Accounts per zone and promise standing."""
    return account_table.groupBy("zone", "ptp_type").agg(F.count(F.lit(1)).alias("accounts"))


def daily_contact_trend(contact_log: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Contacts, distinct accounts and connections per day, zone and channel.

    Contacts are first counted per (day, account, channel), so the join to the
    snapshot's zones moves at most one row per account, day and channel.
    """
    per_account = contact_log.groupBy("call_date", "application_id", "feedback_type").agg(
        F.count(F.lit(1)).alias("contacts"),
        F.count_if(F.col("disposition") == "Connected").alias("connected"),
    )
    zones = snapshot.select(F.col("application_no").alias("application_id"), "zone")
    return (
        per_account.join(zones, "application_id", "left")
        .groupBy("call_date", "zone", "feedback_type")
        .agg(F.sum("contacts").cast("long").alias("contacts"),
             F.count(F.lit(1)).alias("accounts"),
             F.sum("connected").cast("long").alias("connected"))
    )


def officer_daily_contacts(contact_log: DataFrame, first_alloc: DataFrame) -> DataFrame:
    """Calls, visits and accounts touched per officer and day, crediting each
    contact to its account's (first-listed) officer."""
    per_account_day = contact_log.groupBy("application_id", "call_date").agg(
        F.count_if(F.col("feedback_type") == "Call").alias("calls"),
        F.count_if(F.col("feedback_type") == "Visit").alias("visits"),
    )
    officers = first_alloc.where(F.col("officer_emp_id").isNotNull()).select(
        F.col("application_no").alias("application_id"), "officer_emp_id")
    return (
        per_account_day.join(officers, "application_id", "inner")
        .groupBy("officer_emp_id", "call_date")
        .agg(F.sum("calls").cast("long").alias("calls"), F.sum("visits").cast("long").alias("visits"),
             F.count(F.lit(1)).alias("accounts"))
    )


def dialer_connect_rate_by_zone(pool: DataFrame) -> DataFrame:
    """Dialer attempts, connections, connect rate and dialer reach per zone."""
    agg = pool.groupBy("zone").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum("dialer_intensity").cast("long").alias("dialer_intensity"),
        F.sum("dialer_contact").cast("long").alias("dialer_contact"),
        F.sum("dialer_coverage").cast("long").alias("_covered"),
    )
    return agg.select(
        "zone", "accounts", "dialer_intensity", "dialer_contact",
        percent(F.col("dialer_contact"), F.col("dialer_intensity"), "round1").alias("connect_rate_pct"),
        percent(F.col("_covered"), F.col("accounts"), "round1").alias("dialer_coverage_pct"),
    )


def days_since_last_contact(pool: DataFrame, activity: DataFrame, as_of: dt.date) -> DataFrame:
    """Per pool account: the day of its latest contact and the days since."""
    last = activity.groupBy("application_no").agg(F.to_date(F.max("activity_ts")).alias("last_contact_date"))
    return pool.select("application_no", "officer_emp_id", "zone").join(last, "application_no", "left").select(
        "application_no", "officer_emp_id", "zone", "last_contact_date",
        F.datediff(F.lit(as_of), F.col("last_contact_date")).cast("int").alias("days_since_contact"),
    )


def uncontacted_accounts_by_officer(pool: DataFrame) -> DataFrame:
    """Per officer id: pool accounts, those never called or visited, and
    their share."""
    agg = pool.groupBy("officer_emp_id").agg(
        F.min("officer_name").alias("officer_name"),
        F.count(F.lit(1)).alias("pool_accounts"),
        F.count_if(F.col("total_intensity") == 0).alias("uncontacted"),
    )
    return agg.select("officer_emp_id", "officer_name", "pool_accounts", "uncontacted",
                      percent(F.col("uncontacted"), F.col("pool_accounts"), "round1").alias("uncontacted_pct"))


def risk_segment_payment_rate(risk_segment: DataFrame, status: DataFrame) -> DataFrame:
    """Per risk band: accounts, paid accounts and the paid share."""
    agg = risk_segment.join(status, "application_no", "left").groupBy("risk_segment_1").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_if(F.col("status") == "Paid").alias("paid_accounts"),
    )
    return agg.select("risk_segment_1", "accounts", "paid_accounts",
                      percent(F.col("paid_accounts"), F.col("accounts"), "round1").alias("paid_pct"))


def approx_distinct_contacted_by_zone(contact_log: DataFrame, snapshot: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct accounts called, and contacted at all, per snapshot
    zone (contacts of accounts outside the snapshot form the null zone).

    The log is first reduced to one row per account (partial aggregation
    absorbs hot accounts), joined to the zones, and counted with HyperLogLog++
    sketches, which merge map-side into one small sketch per zone.
    """
    per_account = contact_log.groupBy("application_id").agg(
        F.max(F.col("feedback_type") == "Call").alias("called"))
    zones = snapshot.select(F.col("application_no").alias("application_id"), "zone")
    return (
        per_account.join(zones, "application_id", "left")
        .groupBy("zone")
        .agg(F.approx_count_distinct(F.when(F.col("called"), F.col("application_id")), rsd)
             .cast("double").alias("called_accounts"),
             F.approx_count_distinct("application_id", rsd).cast("double").alias("contacted_accounts"))
    )


def approx_intensity_quantiles_by_zone(pool: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of contact attempts per
    pool account, by zone. Each value occurs in its zone; its rank is within
    1/accuracy of the exact rank."""
    q = F.percentile_approx("total_intensity", [0.5, 0.9, 0.99], accuracy)
    return pool.groupBy("zone").agg(q.alias("_q")).select(
        "zone", F.col("_q")[0].cast("long").alias("p50"), F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"))


def officer_ptp_due_load(pool: DataFrame) -> DataFrame:
    """Per officer id (null a group): pool accounts, promises due today,
    promises broken, and the share of the officer's pool needing a
    promise follow-up."""
    agg = pool.groupBy("officer_emp_id").agg(
        F.min("officer_name").alias("officer_name"),
        F.count(F.lit(1)).alias("pool_accounts"),
        F.count_if(F.col("ptp_type") == TODAYS_PTP).alias("ptp_due_today"),
        F.count_if(F.col("ptp_type") == BROKEN_PTP).alias("ptp_broken"),
    )
    return agg.select("officer_emp_id", "officer_name", "pool_accounts", "ptp_due_today", "ptp_broken",
                      percent(F.col("ptp_due_today") + F.col("ptp_broken"), F.col("pool_accounts"), "round1")
                      .alias("followup_pct"))


def ptp_followup_worklist(pool: DataFrame, as_of: dt.date) -> DataFrame:
    """Pool accounts whose promise is due today or broken, with the days since
    the promised date (0 for today)."""
    due = pool.where(F.col("ptp_type").isin(TODAYS_PTP, BROKEN_PTP))
    return due.select(
        "application_no", "officer_emp_id", "officer_name", "zone", "ptp_date", "ptp_type",
        F.datediff(F.lit(as_of), F.to_date("ptp_date")).cast("int").alias("days_past_promise"))
