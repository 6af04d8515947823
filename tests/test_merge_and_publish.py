"""Keyed merge, publishing and the daily job: exact round trips and reruns."""

import datetime as dt

import pyspark.sql.functions as F

from arrearscope.operators import audits, presentation
from arrearscope.plans import daily, queries as q
from arrearscope.plans.coverage import CoverageInputs
from arrearscope.sources import merge, publish
from arrearscope.sources.ingest import conform_contact_log
from tests.builders import D, write_exports
from tests.conftest import data_dir


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(str(v) for v in r))


def test_keyed_merge_replaces_inserts_and_is_idempotent(spark, tmp_path):
    raw = spark.read.parquet(f"{data_dir('odd')}/contact_log.parquet")
    full = conform_contact_log(raw)
    first = conform_contact_log(raw.where(F.col("call_date") <= F.lit(dt.date(2025, 11, 20))))
    # A changed row under an existing key must replace the old one.
    edited = first.withColumn("disposition", F.lit("edited"))
    table = str(tmp_path / "activity")
    merge.load_exports(spark, table, [edited, full], "row_no")
    once = _rows(merge.read_current(spark, table))
    merge.load_exports(spark, table, [full], "row_no")
    assert _rows(merge.read_current(spark, table)) == once == _rows(full)


def test_merge_rewrites_only_touched_ranges(spark, tmp_path):
    table = str(tmp_path / "t")

    def load(keys, text):
        rows = spark.createDataFrame([(k, text) for k in keys], "row_no long, disposition string")
        return merge.merge_load(spark, table, rows, "row_no", keys_per_range=10)

    assert load(range(30), "first") == 1
    before = merge.current_ranges(spark, table)
    for _ in range(2):  # the second load is a rerun
        load([12, 35], "second")
        after = merge.current_ranges(spark, table)
        assert {k for k in after if after[k] != before.get(k)} == {1, 3}
        content = {r.row_no: r.disposition for r in merge.read_current(spark, table).collect()}
        assert content == {k: "second" if k in (12, 35) else "first" for k in [*range(30), 35]}
        assert merge.read_current(spark, table).count() == 31
    # A load that died leaves the table as it was and does not block the next.
    spark.range(1).withColumn("key_range", F.lit(0)).write.partitionBy("key_range").parquet(f"{table}/version=4")
    (tmp_path / "t/version=4/_SUCCESS").unlink()
    assert merge.current_ranges(spark, table) == after
    assert load([1], "third") == 5


def test_first_load_does_not_shuffle(spark, tmp_path):
    log = conform_contact_log(spark.read.parquet(f"{data_dir('odd')}/contact_log.parquet"))
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("first-load", "first load")
    merge.merge_load(spark, str(tmp_path / "t"), log, "row_no")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    stages = [tracker.getJobInfo(job).stageIds for job in tracker.getJobIdsForGroup("first-load")]
    assert stages and all(len(ids) == 1 for ids in stages)


def test_empty_first_export_has_columns(spark, tmp_path):
    empty = spark.createDataFrame([], "row_no long, name string")
    merge.merge_load(spark, str(tmp_path / "t"), empty, "row_no")
    assert merge.read_current(spark, str(tmp_path / "t")).columns == ["row_no", "name"]
    merge.merge_load(spark, str(tmp_path / "t"), spark.createDataFrame([(1, "a")], empty.schema), "row_no")
    merge.merge_load(spark, str(tmp_path / "t"), empty, "row_no")
    assert _rows(merge.read_current(spark, str(tmp_path / "t"))) == [(1, "a")]


def test_reruns_of_the_writers_leave_one_copy(spark, tmp_path):
    spark.conf.set("spark.arrearscope.output.dir", str(tmp_path / "out"))
    base, day = str(tmp_path / "in"), D(2025, 11, 28)
    try:
        for accounts in (3, 1):
            write_exports(spark, base, {
                "loan_accounts": [(n, day, "NB", 0, 100.0, 0, "C", "S", "East") for n in range(accounts)],
                "officer_allocation": [(n, n, "Ann", None, 5, "K", "Field ", None) for n in range(accounts)]})
            assert q.ingest_and_write_loan_snapshot(spark, base).count() == accounts
            assert q.build_and_write_account_table(spark, base).count() == accounts
            written = {r.dataset: r for r in q.publish_report_pack(spark, base).collect()}
            assert written["account_table"].rows == accounts
            assert spark.read.parquet(written["account_table"].path).count() == accounts
    finally:
        spark.conf.unset("spark.arrearscope.output.dir")


def test_extracts_are_labelled_with_dashes(spark, tmp_path):
    run = CoverageInputs(spark, data_dir("odd"))
    paths = daily.publish_extracts(run, str(tmp_path))
    back = spark.read.options(multiLine="true", **publish.CSV_OPTIONS).csv(paths["low_call_extract"])
    assert set(back.columns) == {presentation.EXTRACT_LABELS[c] for c in run.low_call.columns} | {"report_month"}
    assert back.count() == run.low_call.count()
    assert back.where(F.col("Ptp Date").isNull()).count() == 0
    assert back.where(F.col("Ptp Date") == "-").count() == run.low_call.where(F.col("ptp_date").isNull()).count()


def test_daily_run_manifest(spark, tmp_path):
    manifest = {r.dataset: r.rows for r in daily.daily_coverage_run(spark, data_dir("sf0.01"), str(tmp_path)).collect()}
    run = CoverageInputs(spark, data_dir("sf0.01"))
    assert manifest["account_table"] == run.account_table.count()
    assert manifest["low_visit_extract"] == run.low_visit.count()
    assert len(manifest) == 11


def test_worklist_text_survives_publishing(spark, tmp_path):
    # Made-up values that careless delimited writers alter.
    rows = [("  Asha ", 12345678.5), ('say "hi", now', 10000000.0), ("two\nlines", 0.5), ("back\\slash", None)]
    path = publish.publish_extract(spark.createDataFrame(rows, "customer_name string, opening_pos double"),
                                   str(tmp_path), "worklist", "2025-11")
    back = spark.read.options(multiLine="true", **publish.CSV_OPTIONS).csv(path)
    assert {tuple(r)[:2] for r in back.select("Customer Name", "OpeningPos").collect()} == {
        ("  Asha ", "12345678.5"), ('say "hi", now', "10000000.0"), ("two\nlines", "0.5"), ("back\\slash", "-")}


def test_empty_rerun_replaces_its_partition_only(spark, tmp_path):
    path, rows = str(tmp_path / "report"), spark.createDataFrame([(1,), (2,)], "n int")
    for month in ("2025-10", "2025-11"):
        publish.write_partition(rows, path, "report_month", month)
    publish.write_partition(rows.where("n > 5"), path, "report_month", "2025-11")
    assert publish.read_partition(spark, path, "report_month", "2025-11").count() == 0
    assert publish.read_partition(spark, path, "report_month", "2025-10").count() == 2


def test_all_paid_portfolio_publishes_a_full_manifest(spark, tmp_path):
    day = D(2025, 11, 28)
    base = write_exports(spark, str(tmp_path / "in"), {
        "loan_accounts": [(1, day, "NB", 0, 100.0, 1, "C", "S", "East")],
        "officer_allocation": [(1, 1, "Ann", None, 5, "K", "Field", None)]})
    manifest = {r.dataset: r.rows for r in daily.daily_coverage_run(spark, base, str(tmp_path / "out")).collect()}
    assert len(manifest) == 11 and manifest["account_table"] == 1
    assert manifest["low_call_extract"] == manifest["low_visit_extract"] == 0


def test_allocation_gaps_and_lost_officers(spark):
    snapshot = spark.createDataFrame([(1, "East", 0), (2, None, 30), (3, "East", 0), (4, "East", 0)],
                                     "application_no long, zone string, opening_bucket int")
    status = spark.createDataFrame([(1, "Unpaid"), (2, "Unpaid"), (3, "Paid"), (4, "Unpaid")],
                                   "application_no long, status string")
    sheet = spark.createDataFrame([(4,)], "application_no long")
    assert _rows(audits.allocation_gap_audit(status, snapshot, sheet)) == [("East", 0, 1), (None, 30, 1)]
    pool = snapshot.selectExpr("application_no", "case when application_no < 4 then application_no end officer_emp_id",
                               "'Ann' officer_name", "zone", "opening_bucket", "1.0D opening_pos")
    staff = spark.createDataFrame([(1, "Resigned"), (1, None), (2, "Resigned")],
                                  "employee_id long, employment_status string")
    found = {r.application_no: r.reason for r in audits.reallocation_worklist(pool, staff).collect()}
    assert found == {2: "resigned", 3: "not on roster", 4: "no officer id"}


def test_empty_table_has_a_profile(spark):
    empty = spark.createDataFrame([], "a int, b string")
    assert _rows(audits.null_profile(empty, "t")) == [("t", "a", 0, 0, 0), ("t", "b", 0, 0, 0)]
