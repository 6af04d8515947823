"""Queries without a SQL statement, checked against brute-force Python over
the collected inputs, exact counts, or held-out accuracy."""

import math
import random

import pandas as pd
import pyarrow.parquet as pq
import pyspark.sql.functions as F

from arrearscope.operators import audits, propensity
from arrearscope.plans import queries as q
from arrearscope.sources.schemas import INPUT_TABLES
from tests.conftest import data_dir


def _python_round_half_even(x, digits):
    scale = 10 ** digits
    return float(round(x * scale)) / scale if digits else float(round(x))


def test_input_null_profile_matches_pandas(spark):
    base = data_dir("odd")
    got = {(r.table_name, r.column_name): (r.rows, r.nulls, r.distinct_values)
           for r in q.input_null_profile(spark, base).collect()}
    for table in INPUT_TABLES:
        frame = pq.read_table(f"{base}/{table}.parquet").to_pandas()
        spark_text = spark.read.parquet(f"{base}/{table}.parquet")
        for col in frame.columns:
            nulls = int(frame[col].isna().sum())
            distinct = spark_text.select(F.col(col).cast("string")).where(F.col(col).isNotNull()).distinct().count()
            assert got[(table, col)] == (len(frame), nulls, distinct), (table, col)
            if frame[col].dtype == object:
                assert distinct == frame[col].dropna().nunique(), (table, col)


def _blend(score, stops):
    rgb = [tuple(int(s[i:i + 2], 16) for i in (1, 3, 5)) for s in stops]
    lo, hi, t = (rgb[0], rgb[1], score / 0.5) if score <= 0.5 else (rgb[1], rgb[2], (score - 0.5) / 0.5)
    return "#" + "".join(f"{int(round(a + (b - a) * t)):02x}" for a, b in zip(lo, hi))


def test_approx_distinct_within_five_percent(spark):
    base = data_dir("sf0.01")
    approx = {r.zone: (r.called_accounts, r.contacted_accounts)
              for r in q.approx_distinct_contacted_by_zone(spark, base).collect()}
    log = spark.read.parquet(f"{base}/contact_log.parquet")
    zones = q.ingest_loan_snapshot(spark, base).select(F.col("application_no").alias("application_id"), "zone")
    exact = {r.zone: (r.c, r.a) for r in log.join(zones, "application_id", "left").groupBy("zone").agg(
        F.count_distinct(F.when(F.col("feedback_type") == "Call", F.col("application_id"))).alias("c"),
        F.count_distinct("application_id").alias("a")).collect()}
    assert set(approx) == set(exact)
    for zone, (c, a) in exact.items():
        assert abs(approx[zone][0] - c) <= 0.05 * c and abs(approx[zone][1] - a) <= 0.05 * a


def test_quantiles_are_values_near_the_exact_rank(spark):
    base = data_dir("sf0.01")
    pool = q.unpaid_field_pool(spark, base).select("zone", "total_intensity").toPandas()
    got = {r.zone: (r.p50, r.p90, r.p99) for r in q.approx_intensity_quantiles_by_zone(spark, base).collect()}
    for zone, values in pool.groupby("zone", dropna=False)["total_intensity"]:
        key = None if not isinstance(zone, str) else zone
        vs = sorted(values)
        n = len(vs)
        for qv, v in zip((0.5, 0.9, 0.99), got[key]):
            assert v in vs
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert min(abs(r - qv * n) for r in ranks) <= max(1, 0.01 * n) + 1


def test_top_contacted_accounts_brute_force(spark):
    base = data_dir("odd")
    frame = pq.read_table(f"{base}/contact_log.parquet", columns=["application_id"]).to_pandas()
    counts = frame.groupby("application_id").size().reset_index(name="contacts")
    counts = counts.sort_values(["contacts", "application_id"], ascending=[False, True]).head(100)
    expected = [(i + 1, int(a), int(c)) for i, (a, c) in enumerate(zip(counts.application_id, counts.contacts))]
    got = [tuple(r) for r in q.top_contacted_accounts(spark, base).orderBy("rank").collect()]
    assert got == expected


def test_propensity_model_held_out_accuracy(spark):
    # Made-up accounts whose payment depends on bucket and contact outcome.
    rng = random.Random(7)
    rows = []
    for i in range(4000):
        bucket = rng.choice([0, 30, 60, 90])
        calls = rng.randint(0, 10)
        disp = rng.choice(["PTP", "Paid", "Refused To Pay", "No Feedback"])
        logit = 1.5 - bucket / 30.0 + (1.5 if disp in ("PTP", "Paid") else -1.0) + 0.1 * calls
        paid = rng.random() < 1 / (1 + math.exp(-logit))
        rows.append((i, bucket, float(rng.randint(1000, 90000)), calls, rng.randint(0, 3), rng.randint(0, 2),
                     rng.randint(0, 5), rng.choice(["Low", "High", "No Segment Found"]), disp,
                     "Paid" if paid else "Unpaid"))
    df = spark.createDataFrame(rows, "application_no long, opening_bucket int, opening_pos double, "
                                     "call_intensity long, visit_intensity long, dialer_contact long, "
                                     "dialer_intensity long, risk_segment_1 string, disposition string, status string")
    train, test = df.where(F.col("application_no") % 5 != 0), df.where(F.col("application_no") % 5 == 0)
    model = propensity.fit_propensity(train)
    scored = propensity.score(model, test).join(test.select("application_no", "status"), "application_no")
    frame = scored.toPandas()
    pos = frame[frame.status == "Paid"].paid_probability.tolist()
    neg = frame[frame.status == "Unpaid"].paid_probability.tolist()
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    auc = wins / (len(pos) * len(neg))
    assert auc > 0.75, auc
    assert pd.Series(frame.paid_probability).between(0, 1).all()


def test_repeated_contacts_differ_by_null_and_by_where_a_text_ends(spark):
    # Made-up contacts: only the first two agree in every column.
    schema = "row_no long, application_id long, call_date date, call_time string, disposition string, remarks string"
    rows = [(4, 1, None, None, "ab", None), (2, 1, None, None, "ab", None), (3, 1, None, None, "ab", ""),
            (5, 1, None, None, "a", "b"), (6, 1, None, None, None, "ab"), (7, None, None, None, "ab", None)]
    found = audits.duplicate_contact_audit(spark.createDataFrame(rows, schema)).collect()
    assert [tuple(r) for r in found] == [(2, 1, None, None, 2)]
