"""Seven accounts worked by hand: every rule of the account table and the
bucket-and-zone report on rows small enough to check with a pencil."""

import datetime as dt

import pytest

from arrearscope.plans import queries as q
from tests.builders import D, write_exports

AS_OF = dt.date(2024, 1, 30)


@pytest.fixture(scope="module")
def exports(spark, tmp_path_factory):
    snap = D(2024, 1, 30)
    accounts = [
        (1, snap, "NB", 0, 100.0, 0, "C", "S1", "East"),
        (2, snap, "NB", 0, 100.0, 0, "C", "S1", "East"),
        (3, snap, "NB", 0, 100.0, 0, "C", "S2", "South"),
        (4, snap, "NB", 30, 100.0, 0, "C", "S1", "East"),
        (5, snap, "NB", 30, 100.0, 0, "C", "S1", None),
        (6, snap, "NB", 0, 100.0, None, "C", "S2", "South"),
        (7, snap, "NB", 0, 100.0, 0, "C", "S1", "East"),
        (7, snap, "NB", 0, 100.0, 0, "C", "S1", "East"),  # a verbatim repeat
        (8, D(2024, 1, 29), "NB", 0, 100.0, 0, "C", "S1", "East"),  # older snapshot only
    ]
    log = [
        (1, 1, "sam o'neil", D(2024, 1, 29), "10:00:00", "Call", "Connected", "2024-01-30", 30, None),
        (2, 1, "SAM O'NEIL", D(2024, 1, 29), "9:00:00", "Call", "PTP", "2024-01-20", 10, None),
        (3, 1, "sam", D(2024, 1, 10), "12:00:00", "Visit", "Refused", None, 0, None),
        (4, 2, "r.k. rao-iyer", D(2024, 1, 29), "11:00:00", "Visit", None, "1970-01-01", 0, None),
        (5, 2, "rk", D(2024, 1, 5), "08:00:00", "Call", "Refused", None, 0, None),
        (6, 4, "anna lee", D(2024, 1, 20), "08:00:00", "SMS", "Missed", "02/05/2024", 0, None),
        (7, 5, "x", D(2024, 1, 30), "08:00:00", "Call", "Missed", None, 0, None),
        (8, 7, "y", D(2024, 1, 15), "08:00:00", "Call", "PTP", "15-Jan-2024", 0, None),
        (9, 99, "z", D(2024, 1, 29), "25:00:00", "call", "PTP", "NA", 0, None),  # unknown account
    ]
    alloc = [(i, i, f"Officer {i % 2}", "+91 900", 100 + i % 2, "K1", "Field ", None) for i in range(1, 9)]
    delinquency = [(7, "Y", 0, 10.0), (2, "X", 3, 10.0), (2, "X", None, 10.0)]
    folder = str(tmp_path_factory.mktemp("hand_worked"))
    return write_exports(spark, folder, {
        "loan_accounts": accounts, "contact_log": log, "officer_allocation": alloc,
        "delinquency_base": delinquency})


COLS = ["application_no", "status", "call_intensity", "visit_intensity", "dialer_contact", "dialer_intensity",
        "click_to_ftd_calls", "total_ftd_calls", "ftd_visits", "disposition", "ptp_type"]
EXPECTED = [
    (1, "Unpaid", 2, 1, 1, 1, 1, 2, 0, "PTP", "Today’s PTP"),
    (2, "Unpaid", 1, 1, 0, 0, 0, 0, 1, "No Feedback", "NA"),
    (3, "Unpaid", 0, 0, 0, 0, 0, 0, 0, "No Feedback", "NA"),
    (4, "Unpaid", 0, 0, 0, 1, 0, 0, 0, "No Feedback", "Future PTP"),
    (5, "Unpaid", 1, 0, 0, 1, 0, 0, 0, "No Feedback", "NA"),
    (6, "Paid", 0, 0, 0, 0, 0, 0, 0, "No Feedback", "NA"),
    (7, "Paid", 1, 0, 0, 0, 0, 0, 0, "PTP", "Broken PTP"),
]


def test_account_table(spark, exports):
    table = q.account_coverage_table(spark, exports, as_of=AS_OF)
    rows = sorted(tuple(r) for r in table.select(*COLS).collect())
    assert rows == EXPECTED
    names = {r.application_no: r.customer_name for r in table.collect()}
    assert names[1] == "Sam O'Neil" and names[2] == "R.K. Rao-Iyer" and names[3] is None
    assert {r.allocation_logic for r in table.collect()} == {"Officer allocation"}
    assert {r.risk_segment_1 for r in table.collect()} == {"No Segment Found"}


def test_account_rows_are_the_snapshot(spark, exports):
    table = q.account_coverage_table(spark, exports, as_of=AS_OF)
    assert table.count() == 7
    assert table.select("application_no").distinct().count() == 7


def test_orphans_and_latest_contact(spark, exports):
    orphans = {r.application_id: r.rows for r in q.orphan_contact_audit(spark, exports, as_of=AS_OF).collect()}
    assert orphans == {99: 1}
    latest = {r.application_no: r for r in q.latest_contact_per_account(spark, exports).collect()}
    assert latest[1].row_no == 1 and latest[2].row_no == 4 and latest[99].activity_ts == dt.datetime(2024, 1, 29)
