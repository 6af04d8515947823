"""Per-account views of the contact log.

The contact log is the largest input and is skewed: a dialer retry storm can
put a large share of all rows on one account. Every per-account result here is
therefore a grouped aggregate (counts, `max_by`), which Spark pre-aggregates
map-side, rather than a window over contact rows, which would send all of a hot
account's rows to one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrearscope.functions.text import title_case
from arrearscope.sources.ingest import conform_contact_log, is_channel

DIALER_OUTCOMES = ("Connected", "Missed")


def _is(col: Column, *values: str) -> Column:
    """Exact text test that is false (not null) for null input."""
    return F.coalesce(col.isin(*values), F.lit(False))


def recency_key(activity_ts: Column, row_no: Column) -> Column:
    """Orders contacts newest first: later timestamp wins, a null timestamp
    loses to any timestamp, and among equals the smallest row_no wins."""
    return F.struct(
        activity_ts.isNotNull().alias("has_ts"),
        F.coalesce(activity_ts, F.lit("0001-01-01 00:00:00").cast("timestamp_ntz")).alias("ts"),
        (-row_no).alias("neg_row_no"),
    )


def latest_contact(activity: DataFrame) -> DataFrame:
    """Each account's latest contact: newest timestamp (nulls last), then the
    smallest row_no, over all channels and dates. `customer_name` is that
    row's name in title case."""
    latest = F.max_by(
        F.struct("row_no", "activity_ts", "name", "feedback_type", "disposition", "ptp_raw"),
        recency_key(F.col("activity_ts"), F.col("row_no")),
    ).alias("c")
    return activity.groupBy("application_no").agg(latest).select(
        "application_no",
        F.col("c.row_no").alias("row_no"),
        F.col("c.activity_ts").alias("activity_ts"),
        title_case(F.col("c.name")).alias("customer_name"),
        F.col("c.feedback_type").alias("feedback_type"),
        F.col("c.disposition").alias("disposition"),
        F.col("c.ptp_raw").alias("ptp_raw"),
    )


def contact_summary(activity: DataFrame, yesterday: dt.date) -> DataFrame:
    """One pass over the contact log, one row per contacted account.

    Holds every count the account table needs, plus the latest contact and the
    latest non-dialer outcome. Channel and outcome text match exactly.
    """
    call = is_channel(F.col("feedback_type"), "Call")
    visit = is_channel(F.col("feedback_type"), "Visit")
    disp = F.col("disposition")
    dialer = _is(disp, *DIALER_OUTCOMES)
    connected = _is(disp, "Connected")
    # The calendar day of a contact is its call date; reading it directly lets
    # queries that need no timestamps skip parsing the time of day.
    day = F.col("call_date") if "call_date" in activity.columns else F.to_date("activity_ts")
    on_yesterday = F.coalesce(day == F.lit(yesterday), F.lit(False))
    key = recency_key(F.col("activity_ts"), F.col("row_no"))
    # Rows whose outcome is a dialer result get no ordering key, so max_by skips them.
    agent_key = F.when(disp.isNull() | ~dialer, key)
    return activity.groupBy("application_no").agg(
        F.count_if(call).alias("call_intensity"),
        F.count_if(visit).alias("visit_intensity"),
        F.count_if(connected).alias("dialer_contact"),
        F.count_if(dialer).alias("dialer_intensity"),
        F.count_if(call & on_yesterday).alias("total_ftd_calls"),
        F.count_if(call & on_yesterday & dialer).alias("click_to_ftd_calls"),
        F.count_if(visit & on_yesterday).alias("ftd_visits"),
        F.max_by(F.struct("name", "ptp_raw", "activity_ts"), key).alias("latest"),
        F.max_by(F.struct(disp.alias("disposition")), agent_key).alias("latest_agent"),
    )


ACTIVITY_METRICS = ("call_intensity", "visit_intensity", "total_intensity", "call_coverage",
                    "visit_coverage", "total_coverage", "dialer_contact", "dialer_intensity",
                    "dialer_coverage", "total_ftd_calls", "click_to_ftd_calls", "ftd_visits")
_COUNTS = ("call_intensity", "visit_intensity", "dialer_contact", "dialer_intensity",
           "total_ftd_calls", "click_to_ftd_calls", "ftd_visits")


def _flag(x: Column) -> Column:
    return (x > 0).cast("int")


def activity_metrics() -> dict[str, Column]:
    """The twelve count and flag columns, by name, from a frame that carries
    `contact_summary`'s counts (null for accounts without contacts)."""
    c = {name: F.coalesce(F.col(name), F.lit(0)).cast("long") for name in _COUNTS}
    total = c["call_intensity"] + c["visit_intensity"]
    return {
        "call_intensity": c["call_intensity"],
        "visit_intensity": c["visit_intensity"],
        "total_intensity": total,
        "call_coverage": _flag(c["call_intensity"]),
        "visit_coverage": _flag(c["visit_intensity"]),
        "total_coverage": _flag(total),
        "dialer_contact": c["dialer_contact"],
        "dialer_intensity": c["dialer_intensity"],
        "dialer_coverage": _flag(c["dialer_intensity"]),
        "total_ftd_calls": c["total_ftd_calls"],
        "click_to_ftd_calls": c["click_to_ftd_calls"],
        "ftd_visits": c["ftd_visits"],
    }


def channel_contacted_accounts(contact_log: DataFrame, channels: tuple[str, ...] = ("Call", "Visit")) -> DataFrame:
    """(account, channel) pairs for accounts reached at least once on the
    channel, over the whole log; exact channel text only."""
    return (
        contact_log.where(F.col("feedback_type").isin(*channels))
        .select(F.col("application_id").alias("application_no"), F.col("feedback_type").alias("channel"))
        .distinct()
    )


def previous_day_contacts(contact_log: DataFrame, as_of: dt.date,
                          channels: tuple[str, ...] = ("Call", "Visit")) -> DataFrame:
    """Conformed calls and visits dated the day before the run date.

    The date and channel tests run on the raw columns, so they are pushed into
    the Parquet scan; conforming happens after.
    """
    day = as_of - dt.timedelta(days=1)
    raw = contact_log.where((F.col("call_date") == F.lit(day)) & F.col("feedback_type").isin(*channels))
    return conform_contact_log(raw)
