"""Every job of the library as a function of (spark, base_dir).

`base_dir` is the folder holding the six exports as `<table>.parquet`. Each
function reads only what it needs and returns a lazy DataFrame; the caller
decides when to run it. The run date defaults to the exports' run date and can
be passed as `as_of`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrearscope.operators import accounts as acc
from arrearscope.operators import activity as act
from arrearscope.operators import analytics, audits, backfill, history, payments, presentation, propensity, reallocation
from arrearscope.operators.crosstab import disposition_zone_counts as _disposition_zone_counts
from arrearscope.plans import daily
from arrearscope.plans.coverage import CoverageInputs
from arrearscope.session import checkpoint_root, output_folder, run_folder
from arrearscope.sources import ingest, merge, publish
from arrearscope.sources.schemas import INPUT_TABLES
from arrearscope.sources.tables import table_path
from arrearscope.streaming import contact_stream


def _run(spark: SparkSession, base_dir: str, as_of=None) -> CoverageInputs:
    return CoverageInputs(spark, base_dir, as_of)


# Conformed inputs -----------------------------------------------------------

def ingest_loan_snapshot(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """The run date's account snapshot, one row per account."""
    return _run(spark, base_dir, as_of).snapshot


def ingest_contact_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The conformed activity table: every contact row with one timestamp."""
    return _run(spark, base_dir).activity


def ingest_officer_allocation(spark: SparkSession, base_dir: str) -> DataFrame:
    """First allocation listing of each account."""
    return _run(spark, base_dir).first_allocation


def ingest_staff_roster(spark: SparkSession, base_dir: str) -> DataFrame:
    """One staff row per employee id (first listing)."""
    return _run(spark, base_dir).staff


def ingest_risk_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """One risk prediction per account (first listing)."""
    return _run(spark, base_dir).first_risk


# Per-account building blocks ---------------------------------------------------

def latest_contact_per_account(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest contact of every contacted account, with the name in title case."""
    return act.latest_contact(_run(spark, base_dir).activity)


def zero_emi_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts the delinquency file shows with nothing pending."""
    return acc.zero_emi_accounts(_run(spark, base_dir).delinquency)


def channel_contacted_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts reached at least once by call, and by visit."""
    return act.channel_contacted_accounts(_run(spark, base_dir).exports.contact_log)


def latest_disposition(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Latest agent outcome of each snapshot account, or No Feedback."""
    run = _run(spark, base_dir, as_of)
    return acc.latest_disposition(run.snapshot, run.activity, run.as_of)


def account_activity_metrics(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Contact counts and coverage flags of each snapshot account."""
    run = _run(spark, base_dir, as_of)
    return acc.account_activity_metrics(run.snapshot, run.activity_with_day, run.as_of)


def account_allocation_class(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Officer, manager and allocation class of each snapshot account."""
    run = _run(spark, base_dir, as_of)
    return acc.account_allocation_class(run.snapshot, run.first_allocation, run.staff)


def account_risk_segment(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Risk band and code of each snapshot account."""
    run = _run(spark, base_dir, as_of)
    return acc.account_risk_segment(run.snapshot, run.first_risk)


def account_ptp_status(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Promise-to-pay date and standing of each snapshot account."""
    run = _run(spark, base_dir, as_of)
    return acc.account_ptp_status(run.snapshot, run.activity, run.as_of)


def account_final_status(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Paid or unpaid, with the delinquency override."""
    run = _run(spark, base_dir, as_of)
    return acc.final_status(run.snapshot, run.delinquency)


def account_coverage_table(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """The 34-column account table of the run date."""
    return _run(spark, base_dir, as_of).account_table


def unpaid_field_pool(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Unpaid accounts allocated to the field."""
    return _run(spark, base_dir, as_of).pool


def low_call_extract(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Pool accounts called zero times or once."""
    return _run(spark, base_dir, as_of).low_call


def low_visit_extract(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Pool accounts visited zero times or once."""
    return _run(spark, base_dir, as_of).low_visit


def previous_day_contacts(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Calls and visits dated the day before the run date."""
    run = _run(spark, base_dir, as_of)
    return act.previous_day_contacts(run.exports.contact_log, run.as_of)


def disposition_zone_counts(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Pool accounts by latest outcome and report zone."""
    return _disposition_zone_counts(_run(spark, base_dir, as_of).pool)


# Report pack ------------------------------------------------------------------


# Audits -----------------------------------------------------------------------

def duplicate_allocation_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts listed more than once in the allocation sheet."""
    return audits.duplicate_allocation_audit(_run(spark, base_dir).exports.officer_allocation)


def orphan_contact_audit(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Contacts logged against accounts missing from the run date's snapshot."""
    run = _run(spark, base_dir, as_of)
    return audits.orphan_contact_audit(run.exports.contact_log, run.snapshot)


def unknown_officer_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allocated officer ids absent from the headcount file."""
    run = _run(spark, base_dir)
    return audits.unknown_officer_audit(run.first_allocation, run.exports.staff_roster)


def input_null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, nulls and distinct values of every column of the six exports."""
    exports = _run(spark, base_dir).exports
    return audits.input_null_profile({name: exports.table(name) for name in INPUT_TABLES})


def duplicate_contact_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contacts logged twice or more under different row numbers."""
    return audits.duplicate_contact_audit(_run(spark, base_dir).exports.contact_log)


def excess_daily_calls(spark: SparkSession, base_dir: str, max_calls: int = 3) -> DataFrame:
    """Accounts called more than `max_calls` times in one day."""
    return audits.excess_daily_calls(_run(spark, base_dir).exports.contact_log, max_calls)


def off_hours_contacts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contacts outside 08:00-19:00, per day and channel."""
    return audits.off_hours_contacts(_run(spark, base_dir).exports.contact_log)


def status_override_audit(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Per zone, unpaid accounts the delinquency file turned to paid."""
    run = _run(spark, base_dir, as_of)
    return audits.status_override_audit(run.snapshot, acc.final_status(run.snapshot, run.delinquency))


def snapshot_change_audit(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Accounts new, dropped or changed between the last two daily snapshots."""
    run = _run(spark, base_dir, as_of)
    return audits.snapshot_change_audit(run.exports.loan_accounts, run.yesterday, run.as_of)


def top_contacted_accounts(spark: SparkSession, base_dir: str, n: int = 100) -> DataFrame:
    """The accounts with the most logged contacts."""
    return audits.top_contacted_accounts(_run(spark, base_dir).exports.contact_log, n)


# Operational views --------------------------------------------------------------

def coverage_by_manager(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Pool coverage per reporting manager."""
    return analytics.coverage_by(_run(spark, base_dir, as_of).pool, "manager_name")


def coverage_by_cluster(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Pool coverage per allocation cluster."""
    return analytics.coverage_by(_run(spark, base_dir, as_of).pool, "cluster")


def coverage_by_lender(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Pool coverage per lender."""
    return analytics.coverage_by(_run(spark, base_dir, as_of).pool, "nbfc")


def coverage_by_risk_segment(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Pool coverage per risk band."""
    return analytics.coverage_by(_run(spark, base_dir, as_of).pool, "risk_segment_1")


def ptp_status_summary(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Accounts per zone and promise standing."""
    return analytics.ptp_status_summary(_run(spark, base_dir, as_of).account_table)


def daily_contact_trend(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Contacts per day, zone and channel over the whole log."""
    run = _run(spark, base_dir, as_of)
    return analytics.daily_contact_trend(run.exports.contact_log, run.snapshot)


def officer_daily_contacts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily calls and visits on each officer's allocated accounts."""
    run = _run(spark, base_dir)
    return analytics.officer_daily_contacts(run.exports.contact_log, run.first_allocation)


def dialer_connect_rate_by_zone(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Dialer attempts, connections and rates per zone."""
    return analytics.dialer_connect_rate_by_zone(_run(spark, base_dir, as_of).pool)


def days_since_last_contact(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Latest contact day of each pool account and the days since."""
    run = _run(spark, base_dir, as_of)
    return analytics.days_since_last_contact(run.pool, run.activity, run.as_of)


def uncontacted_accounts_by_officer(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Per officer, pool accounts never called or visited."""
    return analytics.uncontacted_accounts_by_officer(_run(spark, base_dir, as_of).pool)


def risk_segment_payment_rate(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Paid share per predicted risk band."""
    run = _run(spark, base_dir, as_of)
    return analytics.risk_segment_payment_rate(
        acc.account_risk_segment(run.snapshot, run.first_risk), acc.final_status(run.snapshot, run.delinquency))


def approx_distinct_contacted_by_zone(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Approximate distinct accounts called and contacted, per zone."""
    run = _run(spark, base_dir, as_of)
    return analytics.approx_distinct_contacted_by_zone(run.exports.contact_log, run.snapshot)


def approx_intensity_quantiles_by_zone(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Approximate quantiles of contact attempts per pool account, by zone."""
    return analytics.approx_intensity_quantiles_by_zone(_run(spark, base_dir, as_of).pool)


def ptp_followup_worklist(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Pool accounts whose promise to pay is due today or broken."""
    run = _run(spark, base_dir, as_of)
    return analytics.ptp_followup_worklist(run.pool, run.as_of)


def officer_ptp_due_load(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Open promise follow-ups per officer."""
    return analytics.officer_ptp_due_load(_run(spark, base_dir, as_of).pool)


def payment_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each new payment with the call or visit that came last before it."""
    run = _run(spark, base_dir)
    return payments.credit_payments(payments.new_payments(run.exports.loan_accounts), run.activity_with_day)


def promise_kept_rate_by_officer(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Per officer, customers whose promise fell due this month, and those who paid."""
    run = _run(spark, base_dir, as_of)
    return payments.promises_kept(
        payments.due_promises(run.exports.contact_log, run.as_of), acc.final_status(run.snapshot, run.delinquency),
        run.first_allocation)


def contacts_after_payment(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Accounts still called or visited after they had paid this month."""
    run = _run(spark, base_dir, as_of)
    exports = run.exports.loan_accounts.where(F.col("snapshot_date") == F.lit(run.as_of))
    return payments.contacts_after_payment(exports, acc.final_status(run.snapshot, run.delinquency),
                                           backfill.contacts_by_day(run.exports.contact_log), run.as_of)


def reallocation_plan(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """A serving officer for each account whose officer has left, is unknown or was never named."""
    run = _run(spark, base_dir, as_of)
    run.materialize_account_table()
    return reallocation.reallocation_plan(
        run.pool, audits.reallocation_worklist(run.pool, run.exports.staff_roster))


def reallocation_response(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """How soon and how often newly allocated accounts were called or visited."""
    run = _run(spark, base_dir, as_of)
    return reallocation.reallocation_response(
        spark.read.parquet(table_path(base_dir, "allocation_register")), run.exports.contact_log, run.as_of)


def account_snapshot_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per account and period in which its export values did not change."""
    return history.account_history(_run(spark, base_dir).exports.loan_accounts)


def coverage_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zone coverage of the unpaid field pool for every day that has an export."""
    run = _run(spark, base_dir)
    pool = backfill.pool_by_date(run.exports.loan_accounts, run.first_allocation, run.staff, run.delinquency)
    return backfill.coverage_by_date(pool, backfill.contacts_by_day(run.exports.contact_log))


# Presentation -------------------------------------------------------------------


def account_heat_scale(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Median-centred colour scores of the account table's call and visit counts."""
    run = _run(spark, base_dir, as_of)
    checkpoint_root(spark)
    counts = acc.account_activity_metrics(run.snapshot, run.activity_with_day, run.as_of)
    return presentation.heat_scale_accounts(
        counts.select("application_no", *presentation.ACCOUNT_SCORED).checkpoint())


def worklist_column_widths(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Display width of every column of the two published worklists."""
    run = _run(spark, base_dir, as_of)
    run.materialize_account_table()
    return presentation.worklist_widths(run.low_call, "low_call").unionByName(
        presentation.worklist_widths(run.low_visit, "low_visit"))


def allocation_gap_audit(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Unpaid accounts that the allocation sheet does not list, per zone and bucket."""
    run = _run(spark, base_dir, as_of)
    return audits.allocation_gap_audit(acc.final_status(run.snapshot, run.delinquency), run.snapshot,
                                       run.exports.officer_allocation)


def reallocation_worklist(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Unpaid field accounts whose officer has left, is unknown or was never named."""
    run = _run(spark, base_dir, as_of)
    return audits.reallocation_worklist(run.pool, run.exports.staff_roster)


# Writes, streams and models ---------------------------------------------------------

def ingest_and_write_loan_snapshot(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Conform the run date's snapshot, write it partitioned by snapshot date
    (replacing that date on rerun) and return it as written."""
    run = _run(spark, base_dir, as_of)
    path = f"{output_folder(spark, base_dir)}/loan_snapshot"
    publish.write_conformed_snapshot(run.snapshot, path, run.as_of)
    return publish.read_partition(spark, path, "snapshot_date", run.as_of, keep_column=True).select(
        *ingest.SNAPSHOT_COLUMNS)


def ingest_and_write_contact_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conform the contact log, write the activity table and return it as written."""
    path = f"{run_folder(spark, 'activity')}/activity"
    merge.merge_load(spark, path, _run(spark, base_dir).activity, "row_no")
    return merge.read_current(spark, path)


def build_and_write_account_table(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Build the account table, write it for the run date (replacing that date
    on rerun) and return it as written."""
    run = _run(spark, base_dir, as_of)
    path = f"{output_folder(spark, base_dir)}/account_table"
    publish.write_account_table(run.account_table, path, run.as_of)
    return publish.read_partition(spark, path, "run_date", run.as_of)


def build_and_write_account_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the history of all exports, write it in place of the former one and
    return it as written."""
    path = f"{output_folder(spark, base_dir)}/account_history"
    account_snapshot_history(spark, base_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def backfill_and_write_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write each export day's zone coverage, replacing that day on rerun, and
    return the exports' days as written."""
    path = f"{output_folder(spark, base_dir)}/zone_coverage"
    exports = _run(spark, base_dir).exports.loan_accounts
    days = [r.snapshot_date for r in exports.select("snapshot_date").distinct().collect()]
    publish.write_partitions(coverage_backfill(spark, base_dir), path, "run_date", days)
    return spark.read.parquet(path).where(F.col("run_date").isin(days)).select(*backfill.BACKFILL_COLUMNS)


def publish_report_pack(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Write the month's report pack; returns the rows written per dataset."""
    run = _run(spark, base_dir, as_of)
    run.materialize_account_table()
    paths = daily.publish_pack(run, output_folder(spark, base_dir))
    return daily.manifest(spark, {n: (p, "parquet") for n, p in paths.items()}, run.as_of.strftime("%Y-%m"))


def publish_low_contact_extracts(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Write the two worklists as delimited files; returns the rows written."""
    run = _run(spark, base_dir, as_of)
    run.materialize_account_table()
    paths = daily.publish_extracts(run, output_folder(spark, base_dir))
    return daily.manifest(spark, {n: (p, "csv") for n, p in paths.items()}, run.as_of.strftime("%Y-%m"))


def daily_coverage_run(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """The whole daily job into the exports' output folder; returns its manifest."""
    return daily.daily_coverage_run(spark, base_dir, output_folder(spark, base_dir), as_of)


def streaming_account_contact_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-account contact counters kept by a streaming job over the log."""
    folder = run_folder(spark, "stream_account_counts")
    run = contact_stream.StreamRun(checkpoint=f"{folder}/checkpoint", table=f"{folder}/table")
    contact_stream.run_account_contact_counts(spark, table_path(base_dir, "contact_log"), run)
    return contact_stream.read_keyed_table(spark, run.table, contact_stream.ACCOUNT_COUNTER_KEYS)


def streaming_daily_channel_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-day, per-channel contact counts kept by a streaming job."""
    folder = run_folder(spark, "stream_daily_channel")
    run = contact_stream.StreamRun(checkpoint=f"{folder}/checkpoint", table=f"{folder}/table")
    contact_stream.run_daily_channel_counts(spark, table_path(base_dir, "contact_log"), run)
    return contact_stream.read_keyed_table(spark, run.table, contact_stream.DAILY_CHANNEL_KEYS)


def streaming_zone_coverage(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Coverage of the (fixed) pool by zone, as contacts stream in."""
    folder = run_folder(spark, "stream_zone_coverage")
    pool_path = f"{folder}/pool"
    _run(spark, base_dir, as_of).pool.select("application_no", "zone").write.parquet(pool_path)
    pool_keys = spark.read.parquet(pool_path)
    run = contact_stream.StreamRun(checkpoint=f"{folder}/checkpoint", table=f"{folder}/table")
    contact_stream.run_pool_channel_firsts(spark, table_path(base_dir, "contact_log"), pool_keys, run)
    reached = contact_stream.read_keyed_table(spark, run.table, contact_stream.POOL_CONTACT_KEYS)
    return contact_stream.zone_coverage(pool_keys, reached)


def payment_propensity_model(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Chance of paying this month for each pool account."""
    run = _run(spark, base_dir, as_of)
    run.materialize_account_table()
    return propensity.payment_propensity(run.account_table, run.pool)


def bucket_roll_forecast(spark: SparkSession, base_dir: str, as_of=None, threshold: float = 0.5) -> DataFrame:
    """Per zone and bucket, unpaid accounts and how many are unlikely to pay."""
    run = _run(spark, base_dir, as_of)
    run.materialize_account_table()
    return propensity.roll_forecast(run.snapshot, propensity.payment_scores(run.account_table), threshold)
