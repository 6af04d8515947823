"""Plan checks: the jobs stay inside the JVM, never window over contact rows,
and push the run-date filter into the snapshot scan."""

import pyspark.sql.functions as F

from arrearscope.plans import queries as q
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_account_table_has_no_python_and_no_window(spark):
    plan = _plan(q.account_coverage_table(spark, data_dir("sf0.01")))
    assert "Python" not in plan
    assert "Window" not in plan


def test_run_date_filter_reaches_the_scan(spark):
    df = q.ingest_loan_snapshot(spark, data_dir("sf0.01"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(snapshot_date), EqualTo(snapshot_date,2025-11-28)]" in plan


def test_previous_day_filter_reaches_the_scan(spark):
    plan = _plan(q.previous_day_contacts(spark, data_dir("sf0.01")))
    assert "EqualTo(call_date,2025-11-27)" in plan


def test_only_needed_columns_are_read(spark):
    plan = _plan(q.zero_emi_accounts(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<application_no:bigint,pending_emi_count:int>" in plan


def test_account_table_laws(spark):
    t = q.account_coverage_table(spark, data_dir("odd"))
    bad = t.where(
        (F.col("total_intensity") != F.col("call_intensity") + F.col("visit_intensity"))
        | ((F.col("total_coverage") == 1) != (F.col("total_intensity") > 0))
        | (F.col("dialer_contact") > F.col("dialer_intensity"))
        | ((F.col("status") == "Unpaid") & (F.col("field_allocation").isNull())))
    assert bad.count() == 0
    assert t.count() == q.ingest_loan_snapshot(spark, data_dir("odd")).count()
