"""Written intermediate tables and joins that survive hot keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arrearscope.session import run_folder

# White space that separates words: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACE = "[\\x20\\x09-\\x0D]"
#: Rows of keys that are sent to all executors; with more, the rows they are joined to are moved.
FEW = 2_000_000


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` to the session's shared folder and read it back.

    Cuts lineage: when an executor is lost, later steps read the files again
    instead of repeating the work before them.
    """
    path = run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sent_if_few(keys: DataFrame, purpose: str) -> DataFrame:
    """`keys` (a few short columns), written, and sent to the rows they are joined to unless they are many.

    A join then leaves whole texts and sets where they are. Spark's own limit for
    that is in bytes and low, so it would move all texts for a list of row numbers.
    """
    keys = written(keys, purpose)
    return F.broadcast(keys) if keys.count() <= FEW else keys


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The corpus below `base_dir`: doc_id, text, lang, source and what else it has."""
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def join_salted(rows: DataFrame, groups: DataFrame, key: str, spread: Column, salts: int = 32) -> DataFrame:
    """Left join of `rows` to `groups` (one row per key) that splits hot keys.

    Rows of one key are dealt over `salts` tasks by `spread`, any column that
    varies within the key; each group row is repeated once per salt.
    """
    dealt = rows.withColumn("_salt", F.pmod(F.xxhash64(spread), F.lit(salts)).cast("int"))
    copies = groups.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return dealt.join(copies, [key, "_salt"], "left").drop("_salt")


def _is_scan(docs: DataFrame) -> bool:
    """Whether `docs` is a file table, or some of its columns or rows, so that no row is repeated."""
    plan = docs._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.children().head()
    return plan.getClass().getSimpleName() == "LogicalRelation"


def numbered_rows(docs: DataFrame) -> DataFrame:
    """`docs` with _number, a number of its own for each row, the same whenever it is read.

    It is the row's place in the files, so texts that lie in files are not
    written again; other tables are written first.
    """
    columns = docs.columns
    if not _is_scan(docs):
        docs = written(docs, "numbered-rows")
    placed = docs.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_at"))
    files = written(placed.select("_file").distinct().select(
        "_file", F.row_number().over(Window.orderBy("_file")).cast("long").alias("_part")), "numbered-files")
    return placed.join(F.broadcast(files), "_file").select(
        *columns, (F.shiftleft("_part", 40) + F.col("_at")).alias("_number"))
