"""Streaming counters equal the batch answer after all files arrive, across
several micro-batches and a restart from the checkpoint."""

import os

import pyarrow.parquet as pq
import pyspark.sql.functions as F

from arrearscope.plans import queries as q
from arrearscope.sources.ingest import conform_contact_log
from arrearscope.streaming import contact_stream as cs
from tests.conftest import data_dir


def _split_log(spark, folder, parts=3):
    """The log cut into `parts` export files by row number."""
    source = f"{data_dir('sf0.01')}/contact_log.parquet"
    table = pq.read_table(source)
    os.makedirs(f"{folder}/src")
    for i in range(parts):
        mask = (table["row_no"].to_numpy() % parts) == i
        pq.write_table(table.filter(mask), f"{folder}/src/part-{i}.parquet")
    return spark.read.parquet(source)


def _rows(df, keys):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(str(v) for v in r))


def test_account_counters_survive_restart(spark, tmp_path):
    folder = str(tmp_path)
    raw = _split_log(spark, folder)
    run = cs.StreamRun(checkpoint=f"{folder}/ckpt", table=f"{folder}/table")
    # Only the first two files are present at first; one file per micro-batch.
    src = f"{folder}/src"
    import shutil
    held = f"{folder}/held"
    shutil.move(f"{src}/part-2.parquet", held)
    cs.run_account_contact_counts(spark, src, run, max_files_per_trigger=1)
    shutil.move(held, f"{src}/part-2.parquet")
    cs.run_account_contact_counts(spark, src, run, max_files_per_trigger=1)  # restart, new file only
    cs.run_account_contact_counts(spark, src, run, max_files_per_trigger=1)  # restart, nothing new
    got = cs.read_keyed_table(spark, run.table, cs.ACCOUNT_COUNTER_KEYS)
    act = conform_contact_log(raw)
    expected = act.groupBy(F.col("application_no").alias("application_id")).agg(
        F.count(F.lit(1)).alias("contacts"),
        F.count_if(F.col("feedback_type") == "Call").alias("calls"),
        F.count_if(F.col("feedback_type") == "Visit").alias("visits"),
        F.count_if(F.col("disposition") == "Connected").alias("connected"),
        F.count_if(F.col("disposition") == "Missed").alias("missed"),
        F.max("activity_ts").alias("last_activity_ts"))
    assert _rows(got.select(*expected.columns), None) == _rows(expected, None)


def test_output_is_compacted_and_survives_a_crash_in_it(spark, tmp_path, monkeypatch):
    folder = str(tmp_path)
    raw = _split_log(spark, folder, parts=7)
    run = cs.StreamRun(checkpoint=f"{folder}/ckpt", table=f"{folder}/table", compact_every=2)
    start, crashes = cs._start_log, []

    def crash_once(content, table, first):
        # The first compaction of batch 4 dies after writing some rows, all of them wrong.
        if first == 4 and not crashes:
            crashes.append(first)
            start(content.withColumn("contacts", F.lit(-1).cast("long")), table, first)
            os.remove(f"{table}/from=4/batch_id=3/_SUCCESS")
            raise OSError("executor lost")
        return start(content, table, first)

    monkeypatch.setattr(cs, "_start_log", crash_once)
    try:
        cs.run_daily_channel_counts(spark, f"{folder}/src", run, max_files_per_trigger=1)
    except Exception as error:
        assert "executor lost" in str(error)
    assert crashes
    # Readers keep to the log before, complete up to batch 3.
    seen = cs.read_keyed_table(spark, run.table, cs.DAILY_CHANNEL_KEYS).agg(F.sum("contacts")).first()[0]
    assert 0 < seen < raw.count()
    cs.run_daily_channel_counts(spark, f"{folder}/src", run, max_files_per_trigger=1)
    got = cs.read_keyed_table(spark, run.table, cs.DAILY_CHANNEL_KEYS)
    expected = raw.groupBy("call_date", "feedback_type").agg(
        F.count(F.lit(1)).alias("contacts"), F.count_if(F.col("disposition") == "Connected").alias("connected"))
    assert _rows(got.select(*expected.columns), None) == _rows(expected, None)
    # A read covers the compacted content and at most two batches.
    assert {int(f.split("/batch_id=")[1].split("/")[0]) for f in got.inputFiles()} == {5, 6}


def test_daily_channel_counts_match_batch(spark):
    base = data_dir("sf0.01")
    got = q.streaming_daily_channel_counts(spark, base)
    raw = spark.read.parquet(f"{base}/contact_log.parquet")
    expected = raw.groupBy("call_date", "feedback_type").agg(
        F.count(F.lit(1)).alias("contacts"), F.count_if(F.col("disposition") == "Connected").alias("connected"))
    assert _rows(got.select(*expected.columns), None) == _rows(expected, None)


def test_zone_coverage_matches_pool(spark):
    base = data_dir("sf0.01")
    got = {r.zone: (r.pool_accounts, r.called_accounts, r.visited_accounts)
           for r in q.streaming_zone_coverage(spark, base).collect()}
    pool = q.unpaid_field_pool(spark, base)
    expected = {r.zone: (r.n, r.c, r.v) for r in pool.groupBy("zone").agg(
        F.count(F.lit(1)).alias("n"), F.sum("call_coverage").alias("c"), F.sum("visit_coverage").alias("v")).collect()}
    assert got == expected
