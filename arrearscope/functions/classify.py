"""Business rules that classify accounts. Text matches exactly: no trimming
and no case folding, so `Field` without its trailing space is not `Field `."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

OFFICER_ALLOCATION = "Officer allocation"
MANAGERS_ALLOCATION = "Managers Allocation"
# Allocation-logic values that mean "allocated to a field officer".
FIELD_LOGIC_VALUES = ("Field ", "Bucket Allocation")
# The promise due on the run date; note the right single quotation mark.
TODAYS_PTP = "Today’s PTP"
FUTURE_PTP = "Future PTP"
BROKEN_PTP = "Broken PTP"
NO_SEGMENT = "No Segment Found"


def payment_status(paid_emi_count: Column) -> Column:
    """'Unpaid' when no instalment was paid this month (exactly 0), else 'Paid';
    an unknown count is 'Paid'."""
    return F.when(paid_emi_count == 0, F.lit("Unpaid")).otherwise(F.lit("Paid"))


def risk_band(prediction: Column) -> Column:
    """Band from the segment text, tested in order and case-sensitively:
    'L' is Low, then 'M' Medium, then 'H' High, else 'No Segment Found'.
    So 'H1-L2' is Low."""
    return (
        F.when(prediction.contains("L"), F.lit("Low"))
        .when(prediction.contains("M"), F.lit("Medium"))
        .when(prediction.contains("H"), F.lit("High"))
        .otherwise(F.lit(NO_SEGMENT))
    )


def risk_code(prediction: Column) -> Column:
    """Leftmost 'L', 'H' or 'M' followed by an ASCII digit, else null."""
    return F.regexp_substr(prediction, F.lit("[LHM][0-9]"))


def normalize_allocation_logic(logic: Column) -> Column:
    """'Field ' and 'Bucket Allocation' mean officer allocation; null is '-'."""
    return (
        F.when(logic.isin(*FIELD_LOGIC_VALUES), F.lit(OFFICER_ALLOCATION))
        .when(logic.isNull(), F.lit("-"))
        .otherwise(logic)
    )


def allocation_status(normalized_logic: Column, raw_status: Column, designation: Column) -> Column:
    """Officer-allocation logic forces that status; an officer or manager
    allocation held by someone whose role contains 'Manager' becomes
    'Managers Allocation'. Anything else, null included, passes through."""
    status = F.when(normalized_logic == OFFICER_ALLOCATION, F.lit(OFFICER_ALLOCATION)).otherwise(raw_status)
    return F.when(
        status.isin(OFFICER_ALLOCATION, MANAGERS_ALLOCATION) & designation.contains("Manager"),
        F.lit(MANAGERS_ALLOCATION),
    ).otherwise(status)


def field_allocation(status: Column) -> Column:
    """'Yes' for officer or manager allocations, else 'No' (null included)."""
    return F.when(status.isin(OFFICER_ALLOCATION, MANAGERS_ALLOCATION), F.lit("Yes")).otherwise(F.lit("No"))


def ptp_type(snapshot_status: Column, ptp_date: Column, as_of: dt.date) -> Column:
    """Where the account's promise to pay stands on the run date.

    'NA' for a paid account, a missing promise or the epoch sentinel; otherwise
    by calendar day: later is future, equal is due today, earlier is broken.
    """
    day = F.to_date(ptp_date)
    run_day = F.lit(as_of)
    return (
        F.when(
            (snapshot_status == "Paid") | ptp_date.isNull()
            | (ptp_date == F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")),
            F.lit("NA"),
        )
        .when(day > run_day, F.lit(FUTURE_PTP))
        .when(day == run_day, F.lit(TODAYS_PTP))
        .otherwise(F.lit(BROKEN_PTP))
    )
