"""Intraday views of the contact log, kept current as export files arrive.

Each job reads the contact log as a file stream, keeps its running state in
Spark's checkpointed state store, and hands every micro-batch to
`foreachBatch`, which writes the batch's changed rows into a keyed output
table. Writes are keyed by batch id and replace that batch's folder, so a
batch replayed after a crash or restart writes the same rows again instead of
adding them twice; together with the checkpoint this gives exactly-once
results. No watermark is set by default: every late row still counts, and the
state is bounded by accounts (or days x channels), not by rows.

The keyed output table is a change log, `<table>/from=<first>/batch_id=<n>`;
its current content is the newest row per key (`read_keyed_table`). Every few
batches the log is compacted: the content so far, one row per key, opens a new
`from` folder, and readers turn to it once it is committed. So a read covers
the table once and a few batches, however long the stream has run. Older
folders stay until they are cleared away.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from arrearscope.sources.folders import file_system, is_committed, numbered_folders
from arrearscope.sources.ingest import conform_contact_log
from arrearscope.sources.schemas import validate


def contact_log_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw contact log as a stream of the Parquet files under `source`.

    `source` is a folder, a glob, or a single export file. The schema is taken
    from the files present and checked against the contact-log contract.
    """
    schema = validate(spark.read.parquet(source), "contact_log").schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_stream_path(spark, source))


def _stream_path(spark: SparkSession, source: str) -> str:
    """File streams watch folders; a single file is watched through a glob
    that matches only itself."""
    fs, path = file_system(spark, source)
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        return source[:-1] + f"[{source[-1]}]"
    return source


def _open_log(spark: SparkSession, table_path: str) -> tuple[int, str] | None:
    """First batch and folder of the newest log whose opening content is committed."""
    logs = numbered_folders(spark, table_path, "from")
    for first, folder in reversed(logs.items()):
        if is_committed(spark, f"{folder}/batch_id={first - 1}"):
            return first, folder
    return None


def _start_log(content: DataFrame, table_path: str, first: int) -> str:
    """Open a log with `content`, as if the batch before `first` had written it."""
    folder = f"{table_path}/from={first}"
    content.write.mode("overwrite").parquet(f"{folder}/batch_id={first - 1}")
    return folder


def _upsert_batches(table_path: str, keys: list[str], compact_every: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        first, folder = _open_log(spark, table_path)
        if batch_id - first >= compact_every:
            folder = _start_log(read_keyed_table(spark, table_path, keys), table_path, batch_id)
        batch.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")
    return write


def read_keyed_table(spark: SparkSession, table_path: str, keys: list[str]) -> DataFrame:
    """Current content of a keyed change-log table: the newest row per key."""
    log = spark.read.parquet(_open_log(spark, table_path)[1])
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    if not values:
        return log.select(*keys).distinct()
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


@dataclass
class StreamRun:
    """Where one streaming job keeps its state and its output, and after how
    many batches it compacts the output."""

    checkpoint: str
    table: str
    compact_every: int = 20


def _run(stream_df: DataFrame, keys: list[str], mode: str, run: StreamRun, once: bool) -> StreamingQuery:
    spark = stream_df.sparkSession
    if _open_log(spark, run.table) is None:
        # Readers find the columns before any contact has arrived.
        _start_log(spark.createDataFrame([], stream_df.schema), run.table, 0)
    writer = (stream_df.writeStream.outputMode(mode)
              .foreachBatch(_upsert_batches(run.table, keys, run.compact_every))
              .option("checkpointLocation", run.checkpoint))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def _is(col: Column, value: str) -> Column:
    return F.coalesce(col == F.lit(value), F.lit(False))


ACCOUNT_COUNTER_KEYS = ["application_id"]


def account_contact_counts(stream: DataFrame) -> DataFrame:
    """Per-account running counters over a (raw) contact-log stream."""
    conformed = conform_contact_log(stream).withColumnRenamed("application_no", "application_id")
    return conformed.groupBy("application_id").agg(
        F.count(F.lit(1)).alias("contacts"),
        F.count_if(_is(F.col("feedback_type"), "Call")).alias("calls"),
        F.count_if(_is(F.col("feedback_type"), "Visit")).alias("visits"),
        F.count_if(_is(F.col("disposition"), "Connected")).alias("connected"),
        F.count_if(_is(F.col("disposition"), "Missed")).alias("missed"),
        F.max("activity_ts").alias("last_activity_ts"),
    )


def run_account_contact_counts(spark: SparkSession, source: str, run: StreamRun, once: bool = True,
                               max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep per-account counters current in the keyed table `run.table`."""
    stream = contact_log_stream(spark, source, max_files_per_trigger)
    return _run(account_contact_counts(stream), ACCOUNT_COUNTER_KEYS, "update", run, once)


DAILY_CHANNEL_KEYS = ["call_date", "feedback_type"]


def daily_channel_counts(stream: DataFrame, watermark: str | None = None) -> DataFrame:
    """Running contacts and connections per day and channel. Late rows count
    in their own day; a `watermark` (e.g. '60 days') bounds the state if set."""
    rows = stream
    if watermark:
        rows = rows.withColumn("_event_ts", F.col("call_date").cast("timestamp")).withWatermark(
            "_event_ts", watermark)
    return rows.groupBy("call_date", "feedback_type").agg(
        F.count(F.lit(1)).alias("contacts"),
        F.count_if(_is(F.col("disposition"), "Connected")).alias("connected"),
    )


def run_daily_channel_counts(spark: SparkSession, source: str, run: StreamRun, once: bool = True,
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    stream = contact_log_stream(spark, source, max_files_per_trigger)
    return _run(daily_channel_counts(stream), DAILY_CHANNEL_KEYS, "update", run, once)


POOL_CONTACT_KEYS = ["application_no", "channel"]


def pool_channel_firsts(stream: DataFrame, pool_keys: DataFrame) -> DataFrame:
    """First call and first visit of each pool account, as they stream in.

    A stream-static join keeps only pool accounts, and a count per (account,
    channel) is combined before the shuffle, so an account called over and over
    sends one row per task. The state is bounded by the pool.
    """
    reached = stream.where(F.col("feedback_type").isin("Call", "Visit")).select(
        F.col("application_id").alias("application_no"), F.col("feedback_type").alias("channel"))
    return reached.join(pool_keys.select("application_no"), "application_no", "inner").groupBy(
        *POOL_CONTACT_KEYS).agg(F.count(F.lit(1)).alias("contacts"))


def run_pool_channel_firsts(spark: SparkSession, source: str, pool_keys: DataFrame, run: StreamRun,
                            once: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    stream = contact_log_stream(spark, source, max_files_per_trigger)
    return _run(pool_channel_firsts(stream, pool_keys), POOL_CONTACT_KEYS, "update", run, once)


def zone_coverage(pool_keys: DataFrame, reached: DataFrame) -> DataFrame:
    """Per pool zone (null a group): pool accounts, and those called and
    visited so far."""
    flags = reached.groupBy("application_no").agg(
        F.max(F.col("channel") == "Call").alias("called"), F.max(F.col("channel") == "Visit").alias("visited"))
    return pool_keys.join(flags, "application_no", "left").groupBy("zone").agg(
        F.count(F.lit(1)).alias("pool_accounts"),
        F.count_if(F.coalesce(F.col("called"), F.lit(False))).alias("called_accounts"),
        F.count_if(F.coalesce(F.col("visited"), F.lit(False))).alias("visited_accounts"),
    )
