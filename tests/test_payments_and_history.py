"""Payments, promises, account history, coverage by day and payment scores on
small exports. All accounts, names and dates are made up for the tests."""

import datetime as dt
import random
from collections import Counter

import pyspark.sql.functions as F
import pytest

from arrearscope.operators import history, propensity, reallocation
from arrearscope.plans import queries as q
from arrearscope.sources import publish
from tests.builders import D, write_exports
from tests.conftest import data_dir

NOV = [D(2025, 11, day) for day in range(1, 31)]


def account(no, day, paid=0, bucket=0, zone="East", pos=100.0):
    return (no, NOV[day - 1], "NB", bucket, pos, paid, "C", "S", zone)


def contact(row, no, day, time="10:00:00", kind="Call", disposition="PTP", ptp=None):
    return (row, no, "ann", NOV[day - 1] if day else None, time, kind, disposition, ptp, 0, None)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture
def output(spark, tmp_path):
    spark.conf.set("spark.arrearscope.output.dir", str(tmp_path / "published"))
    yield
    spark.conf.unset("spark.arrearscope.output.dir")


def test_payments_are_credited_to_the_last_earlier_contact(spark, tmp_path):
    base = write_exports(spark, str(tmp_path), {
        "loan_accounts": [
            # Two payments, a repeated row, and a null count between.
            account(1, 20, 0), account(1, 21, 1), account(1, 21, 1), account(1, 22, None), account(1, 25, 3),
            # Paid in its first export: no payment seen. A falling count: none either.
            account(2, 20, 2), account(2, 21, 1),
            # Never contacted before it paid.
            account(3, 20, 0), account(3, 21, 1)],
        "contact_log": [
            contact(9, 1, 19, "11:00:00"), contact(4, 1, 19, "11:00:00", "Visit", None),  # same second
            contact(5, 1, 20, "23:00:00", "SMS"), contact(6, 1, None), contact(7, 1, 21, "09:00:00"),
            contact(8, 3, 21), contact(10, 3, None)]})
    at = dt.datetime
    assert rows(q.payment_attribution(spark, base)) == [
        (1, NOV[20], 1, 4, at(2025, 11, 19, 11), "Visit", None, 2),
        (1, NOV[24], 2, 7, at(2025, 11, 21, 9), "Call", "PTP", 4),
        (3, NOV[20], 1, None, None, None, None, None)]


def test_attribution_never_moves_all_contacts_of_an_account(spark):
    plan = q.payment_attribution(spark, data_dir("odd"))._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "partial_max_by" in plan


def test_history_periods(spark, tmp_path):
    base = write_exports(spark, str(tmp_path), {"loan_accounts": [
        # Days 23 and 24 have no export; day 22 does not list account 2.
        account(1, 21), account(1, 22), account(1, 22), account(1, 25), account(1, 26, zone=None),
        account(2, 21), account(2, 25), account(2, 26),
        account(3, 21, pos=1.0), account(3, 22, pos=2.0), account(3, 25, pos=1.0)]})
    got = [(r.application_no, r.valid_from.day, r.valid_to.day, r.is_current, r.zone)
           for r in q.account_snapshot_history(spark, base).orderBy("application_no", "valid_from").collect()]
    assert got == [(1, 21, 25, False, "East"), (1, 26, 26, True, None), (2, 21, 21, False, "East"),
                   (2, 25, 26, True, "East"), (3, 21, 21, False, "East"), (3, 22, 22, False, "East"),
                   (3, 25, 25, False, "East")]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_gives_every_export_day_back_and_can_be_extended(spark, folder):
    exports = spark.read.parquet(f"{data_dir(folder)}/loan_accounts.parquet")
    whole = history.account_history(exports).cache()
    days = sorted(r[0] for r in exports.select("snapshot_date").distinct().collect())
    for day in days:
        listed = history.export_rows(exports.where(F.col("snapshot_date") == day)).drop("valid_from", "valid_to")
        assert rows(history.accounts_on(whole, day)) == rows(listed.distinct())
    grown = history.account_history(exports.where(F.col("snapshot_date") == days[0]))
    for day in days[1:]:
        grown = history.extend_history(grown, exports.where(F.col("snapshot_date") <= day)).checkpoint()
    assert rows(grown) == rows(whole)
    assert rows(history.extend_history(grown, exports)) == rows(whole)
    whole.unpersist()


def test_written_history_is_replaced(spark, tmp_path, output):
    base = str(tmp_path / "in")
    for accounts in (5, 2):
        write_exports(spark, base, {"loan_accounts": [account(n, 21) for n in range(accounts)]})
        assert q.build_and_write_account_history(spark, base).count() == accounts


def test_backfill_replaces_its_days_and_keeps_the_others(spark, tmp_path, output):
    base = str(tmp_path / "in")
    exports = {
        "loan_accounts": [account(1, 26), account(2, 26, zone=None), account(1, 27), account(1, 27), account(3, 27, 1)],
        "officer_allocation": [(n, n, "Ann", None, 5, "K", "Field ", None) for n in (1, 2, 3)],
        "contact_log": [contact(1, 1, 25), contact(2, 1, 27, kind="Visit"), contact(3, 1, None), contact(4, 2, 27),
                        contact(5, 1, 26), contact(6, 1, 26, kind="call")]}
    first = rows(q.backfill_and_write_coverage(spark, write_exports(spark, base, exports)))
    assert first == [(NOV[25], "East", 1, 1, 0, 1, 100.0, 1, 0), (NOV[25], None, 1, 0, 0, 0, 0.0, 0, 0),
                     (NOV[26], "East", 1, 1, 1, 1, 100.0, 1, 0)]
    exports["loan_accounts"].append(account(1, 28))
    exports["contact_log"].append(contact(7, 1, 28))
    again = rows(q.backfill_and_write_coverage(spark, write_exports(spark, base, exports)))
    assert again == first + [(NOV[27], "East", 1, 1, 1, 1, 100.0, 0, 1)]
    # All of day 27 is paid by now: its rows go, the others stay.
    exports["delinquency_base"] = []
    exports["loan_accounts"] = [r if r[1] != NOV[26] else r[:5] + (1,) + r[6:] for r in exports["loan_accounts"]]
    last = rows(q.backfill_and_write_coverage(spark, write_exports(spark, base, exports)))
    assert last == [r for r in again if r[0] != NOV[26]]


def test_promises_count_each_account_once(spark, tmp_path):
    base = write_exports(spark, str(tmp_path), {
        "loan_accounts": [account(1, 28, 1), account(2, 28, 0), account(3, 28, 0), account(4, 28, 1)],
        "officer_allocation": [(1, 1, "Ann", None, 5, "K", "Field", None), (2, 2, "Ann", None, 5, "K", "Field", None)],
        "contact_log": [contact(1, 1, 3, ptp="2025-11-05"), contact(2, 1, 9, ptp="11/12/2025"),
                        contact(3, 2, 9, ptp="27-Nov-2025"), contact(4, 3, 9, ptp="2025-11-28"),  # due today
                        contact(5, 3, 9, ptp="2025-10-31"), contact(6, 4, None, kind="SMS", ptp="2025-11-01"),
                        contact(7, 99, 9, ptp="2025-11-02")]})
    assert rows(q.promise_kept_rate_by_officer(spark, base)) == [(5, 2, 1, 1, 50.0), (None, 1, 1, 0, 100.0)]


def test_own_payment_never_reaches_the_score(spark):
    table = q.account_coverage_table(spark, data_dir("sf0.01")).checkpoint()
    subject = table.where("status = 'Unpaid'").orderBy("application_no").first().application_no
    turned = table.withColumn("status", F.when(F.col("application_no") == subject, "Paid").otherwise(F.col("status")))
    before, after = (propensity.payment_scores(t).where(F.col("application_no") == subject).first().paid_probability
                     for t in (table, turned.checkpoint()))
    assert abs(before - after) < 1e-9


def test_roll_forecast_laws(spark):
    snapshot = q.ingest_loan_snapshot(spark, data_dir("odd"))
    scores = propensity.payment_scores(q.account_coverage_table(spark, data_dir("odd")).checkpoint()).checkpoint()
    assert scores.count() == scores.distinct().count() == snapshot.count()
    found = {t: {(r.zone, r.opening_bucket): (r.unpaid_accounts, r.roll_accounts)
                 for r in propensity.roll_forecast(snapshot, scores, t).collect()} for t in (0.3, 0.5, 1.1)}
    assert sum(n for n, _ in found[0.5].values()) == snapshot.where("paid_emi_count = 0").count()
    for group, (accounts, rolled) in found[0.5].items():
        assert 0 <= found[0.3][group][1] <= rolled <= found[1.1][group][1] == accounts


def test_scoring_works_after_an_observed_write(spark, tmp_path):
    publish.write_partition(spark.range(3), str(tmp_path / "t"), "day", "a")
    accounts = q.account_coverage_table(spark, data_dir("sf0.001")).checkpoint()
    assert propensity.payment_scores(accounts).where("paid_probability between 0 and 1").count() == accounts.count()


def test_scores_without_contrast(spark):
    schema = ("application_no long, status string, opening_bucket int, opening_pos double, call_intensity long, "
              "visit_intensity long, dialer_contact long, dialer_intensity long, risk_segment_1 string, disposition string")
    alike = [(n, "Unpaid", 0, None, 0, 0, 0, 0, None, None) for n in range(9)]
    assert propensity.payment_scores(spark.createDataFrame([], schema)).count() == 0
    assert {r.paid_probability for r in propensity.payment_scores(spark.createDataFrame(alike[:1], schema)).collect()} == {0.5}
    assert all(0 < r.paid_probability < 0.5 for r in propensity.payment_scores(spark.createDataFrame(alike, schema)).collect())


def test_empty_partition_values_are_replaced(spark, tmp_path):
    path = str(tmp_path / "t")
    table = spark.createDataFrame([(1, "a"), (2, "b")], "n int, day string")
    publish.write_partitions(table, path, "day", ["a", "b"])
    publish.write_partitions(table.where("n > 5"), path, "day", ["b"])
    assert rows(spark.read.parquet(path)) == [(1, "a")]


def test_reallocation_keeps_loads_even(spark):
    pick = random.Random(3)
    zones = {"East": (9, 40), "West": (3, 0), None: (4, 7), "Lonely": (0, 5), "Flat": (5, 2)}
    pool, worklist = [], []
    for zone, (officers, waiting) in zones.items():
        for officer in range(officers):
            pool += [(zone, 100 + officer)] * pick.randint(1, 12)
        worklist += [(zone, pick.choice([None, 7]))] * waiting
    columns = "application_no long, zone string, officer_emp_id long"
    held = [(n, *row) for n, row in enumerate(pool)]
    lost = [(1000 + n, *row) for n, row in enumerate(worklist)]
    plans = []
    for order in (held + lost, (held + lost)[::-1]):
        frame = spark.createDataFrame(order, columns).repartition(3)
        plans.append(rows(reallocation.reallocation_plan(frame, frame.where("application_no >= 1000"))))
    assert plans[0] == plans[1]
    assert sorted((a, z, o) for a, z, o, _ in plans[0]) == sorted(lost)
    for zone, (officers, _) in zones.items():
        given = Counter(to for _, z, _, to in plans[0] if z == zone)
        loads = Counter(o for _, z, o in held if z == zone)
        assert set(given) <= set(loads) if officers else set(given) == {None}
        total = loads + given
        for officer in given if officers else ():
            assert total[officer] <= min(total.values()) + 1


def test_registered_plan_covers_the_worklist(spark):
    base = data_dir("sf0.01")
    plan = q.reallocation_plan(spark, base)
    assert rows(plan.select("application_no")) == rows(q.reallocation_worklist(spark, base).select("application_no"))
    assert plan.where("to_officer_emp_id is null and zone is not null").count() == 0
