"""Giving accounts to other officers, and what the accounts got from it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrearscope.operators.backfill import contacts_by_day
from arrearscope.operators.payments import latest_before
from arrearscope.sources.ingest import first_per_key

#: Accounts of a zone are numbered in this many parts, so that no task holds a whole zone.
PARTS = 256


def _numbered(accounts: DataFrame) -> DataFrame:
    """Accounts with `slot`, numbered from 0 within each zone, alike on every run."""
    part = F.pmod(F.xxhash64("application_no"), F.lit(PARTS)).alias("_part")
    dealt = accounts.select("*", part)
    before = Window.partitionBy("zone").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("zone", "_part").agg(F.count(F.lit(1)).alias("_n")).select(
        F.col("zone").alias("_zone"), F.col("_part").alias("_at"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy("zone", "_part").orderBy("application_no")) - 1
    return dealt.withColumn("_within", within).join(
        starts, F.col("zone").eqNullSafe(F.col("_zone")) & (F.col("_part") == F.col("_at"))).select(
        *accounts.columns, (F.col("_start") + F.col("_within")).alias("slot"))


def _shares(loads: DataFrame, waiting: DataFrame) -> DataFrame:
    """How many of a zone's waiting accounts each of its officers gets.

    The least loaded are raised to the next one's load as long as accounts
    last; the rest is spread evenly over those raised so far.
    """
    by_load = Window.partitionBy("zone").orderBy("load", "officer_emp_id")
    rank, so_far = F.row_number().over(by_load), F.sum("load").over(by_load.rowsBetween(Window.unboundedPreceding, 0))
    ranked = loads.join(waiting.withColumnRenamed("zone", "_zone"), F.col("zone").eqNullSafe(F.col("_zone"))).select(
        "zone", "officer_emp_id", "load", "waiting", rank.alias("rank"), (rank * F.col("load") - so_far).alias("needed"))
    raised = ranked.where("needed <= waiting")
    zone = Window.partitionBy("zone")
    count, level = F.max("rank").over(zone), F.max("load").over(zone)
    left = F.col("waiting") - F.max("needed").over(zone)
    return raised.select("zone", "officer_emp_id", "rank", (
        level - F.col("load") + F.floor(left / count) + F.when(F.col("rank") <= left % count, 1).otherwise(0)).alias("share"))


def reallocation_plan(pool: DataFrame, worklist: DataFrame) -> DataFrame:
    """A serving officer of its zone for each worklist account, loads kept even.

    Candidates are the officers of a zone's other pool accounts. In each zone an
    officer who is given any account ends at most one above every other
    candidate. A null zone is a zone; one without candidates gets nulls.
    """
    listed = worklist.select("application_no")
    loads = pool.join(listed, "application_no", "left_anti").where("officer_emp_id is not null").groupBy(
        "zone", "officer_emp_id").agg(F.count(F.lit(1)).alias("load"))
    waiting = worklist.groupBy("zone").agg(F.count(F.lit(1)).alias("waiting"))
    shares = _shares(loads, waiting).where("share > 0")
    before = Window.partitionBy("zone").orderBy("rank").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("share").over(before), F.lit(0))
    slots = shares.select(F.col("zone").alias("_zone"), F.col("officer_emp_id").alias("to_officer_emp_id"), "share",
                          start.alias("_start")).select("_zone", "to_officer_emp_id", F.explode(
                              F.sequence("_start", F.col("_start") + F.col("share") - 1)).alias("_slot"))
    return _numbered(worklist.select("application_no", "zone", "officer_emp_id")).join(
        slots, F.col("zone").eqNullSafe(F.col("_zone")) & (F.col("slot") == F.col("_slot")), "left").select(
        "application_no", "zone", F.col("officer_emp_id").alias("from_officer_emp_id"), "to_officer_emp_id")


def reallocation_response(register: DataFrame, contact_log: DataFrame, as_of: dt.date) -> DataFrame:
    """Calls and visits each account got from the day it was allocated, within
    the run date's month, until it moved on.

    Of several entries of an account on one day the first listed counts. Every
    contact day goes to the account's latest allocation up to it.
    """
    entries = first_per_key(
        register.where(F.col("allocated_on").between(F.lit(as_of.replace(day=1)), F.lit(as_of)))
        .select("application_no", "allocated_on", "row_no", "officer_emp_id"), ["application_no", "allocated_on"])
    following = F.lead("allocated_on").over(Window.partitionBy("application_no").orderBy("allocated_on"))
    held = entries.select("application_no", "allocated_on", F.date_sub(following, 1).alias("held_to"), "officer_emp_id")
    days = contacts_by_day(contact_log.where(F.col("call_date") <= F.lit(as_of))).withColumnRenamed("run_date", "day")
    answered = latest_before(
        days, entries.select("application_no", "allocated_on", F.col("allocated_on").alias("_since")),
        "application_no", "day", "_since", "allocated_on", same_day=True)
    contacts = answered.where("allocated_on is not null").groupBy("application_no", "allocated_on").agg(
        F.sum("calls").alias("calls"), F.sum("visits").alias("visits"), F.min("day").alias("first_contact_date"))
    return held.join(contacts, ["application_no", "allocated_on"], "left").select(
        "application_no", "allocated_on", "held_to", "officer_emp_id",
        F.coalesce("calls", F.lit(0)).alias("calls"), F.coalesce("visits", F.lit(0)).alias("visits"),
        "first_contact_date", F.date_diff("first_contact_date", "allocated_on").alias("days_to_first_contact"))
