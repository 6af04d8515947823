"""Column rules on small rows built here, odd values included."""

import datetime as dt

import pyspark.sql.functions as F

from arrearscope.functions import (
    activity_timestamp,
    allocation_status,
    field_allocation,
    normalize_allocation_logic,
    parse_mixed_timestamp,
    percent,
    ptp_type,
    risk_band,
    risk_code,
    round_half_even,
    title_case,
)


def _one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_title_case(spark):
    got = _one(spark, [("sam o'neil",), ("R.K. RAO-IYER",), ("  anna   lee ",), ("josé ñuñez",), (None,), ("",),
                       ("3rd st",)], "s string", title_case(F.col("s")))
    assert got == ["Sam O'Neil", "R.K. Rao-Iyer", "  Anna   Lee ", "José Ñuñez", None, "", "3Rd St"]


def test_activity_timestamp(spark):
    d = dt.date(2025, 11, 27)
    rows = [(d, "9:05:07"), (d, "23:59:59"), (d, "24:00:00"), (d, None), (d, " 10:00:00"), (None, "10:00:00"),
            (d, "7:5:00")]
    got = _one(spark, rows, "d date, t string", activity_timestamp(F.col("d"), F.col("t")))
    midnight = dt.datetime(2025, 11, 27)
    assert got == [dt.datetime(2025, 11, 27, 9, 5, 7), dt.datetime(2025, 11, 27, 23, 59, 59), midnight, midnight,
                   midnight, None, midnight]


def test_parse_mixed_timestamp(spark):
    rows = [("2024-01-30",), ("02/05/2024",), ("25/01/2024",), ("15-Jan-2024",), ("2024-01-30 14:30:00",),
            ("call later",), ("NA",), ("",), (None,), ("1970-01-01",), ("00-00-0000",), (" 2024-01-30",)]
    got = _one(spark, rows, "s string", parse_mixed_timestamp(F.col("s")))
    assert got == [dt.datetime(2024, 1, 30), dt.datetime(2024, 2, 5), dt.datetime(2024, 1, 25),
                   dt.datetime(2024, 1, 15), dt.datetime(2024, 1, 30, 14, 30), None, None, None, None,
                   dt.datetime(1970, 1, 1), None, None]


def test_ptp_type(spark):
    as_of = dt.date(2024, 1, 30)
    rows = [("Unpaid", dt.datetime(2024, 1, 31)), ("Unpaid", dt.datetime(2024, 1, 30, 18)),
            ("Unpaid", dt.datetime(2024, 1, 29)), ("Paid", dt.datetime(2024, 1, 29)),
            ("Unpaid", dt.datetime(1970, 1, 1)), ("Unpaid", None)]
    df = spark.createDataFrame(rows, "s string, p timestamp_ntz")
    got = [r[0] for r in df.select(ptp_type(F.col("s"), F.col("p"), as_of)).collect()]
    assert got == ["Future PTP", "Today’s PTP", "Broken PTP", "NA", "NA", "NA"]


def test_risk_rules(spark):
    rows = [("L1",), ("M2",), ("H3",), ("H1-L2",), ("High",), ("Low",), ("l1",), ("NA",), ("",), (None,)]
    df = spark.createDataFrame(rows, "p string")
    got = [tuple(r) for r in df.select(risk_band(F.col("p")), risk_code(F.col("p"))).collect()]
    assert got == [("Low", "L1"), ("Medium", "M2"), ("High", "H3"), ("Low", "H1"), ("High", None), ("Low", None),
                   ("No Segment Found", None), ("No Segment Found", None), ("No Segment Found", None),
                   ("No Segment Found", None)]


def test_allocation_rules(spark):
    rows = [("Field ", None, None), ("Field", "Officer allocation", "Area Manager"),
            ("Bucket Allocation", "Tele Calling", "Area Collection Manager"),
            ("Tele", "Managers Allocation", "assistant manager"), (None, None, None),
            ("Officer allocation", "Agency", "Collection Officer")]
    df = spark.createDataFrame(rows, "logic string, status string, role string")
    logic = normalize_allocation_logic(F.col("logic"))
    status = allocation_status(logic, F.col("status"), F.col("role"))
    got = [tuple(r) for r in df.select(logic, status, field_allocation(status)).collect()]
    assert got == [("Officer allocation", "Officer allocation", "Yes"),
                   ("Field", "Managers Allocation", "Yes"),
                   ("Officer allocation", "Managers Allocation", "Yes"),
                   ("Tele", "Managers Allocation", "Yes"),
                   ("-", None, "No"),
                   ("Officer allocation", "Officer allocation", "Yes")]


def test_rounding_and_percent_modes(spark):
    df = spark.createDataFrame([(7, 100), (29, 100), (1, 3), (2, 3), (1, 8), (0, 0)], "a long, b long")
    got = [tuple(r) for r in df.select(percent(F.col("a"), F.col("b"), "ceil"), percent(F.col("a"), F.col("b"), "trunc"),
                                       percent(F.col("a"), F.col("b"), "round1"),
                                       percent(F.col("a"), F.col("b"), "round0")).collect()]
    assert got[0][0] == 8.0 and got[1][1] == 28.0
    assert got[2] == (34.0, 33.0, 33.3, 33.0) and got[3][2] == 66.7
    assert got[4][2] == 12.5 and got[4][3] == 12.0
    assert got[5] == (None, None, None, None)
    # Scaled first, then ties to even: 0.25 -> 2.5 -> 2, 0.35 -> 3.5 -> 4, 0.45 -> 4.5 -> 4.
    tenths = _one(spark, [(0.25,), (0.35,), (0.45,)], "x double", round_half_even(F.col("x"), 1))
    assert tenths == [0.2, 0.4, 0.4]
    wholes = _one(spark, [(0.5,), (1.5,), (2.5,), (-0.5,)], "x double", round_half_even(F.col("x"), 0))
    assert wholes == [0.0, 2.0, 2.0, -0.0]
