"""Exact deduplication by progressive refinement.

Texts that are equal but for white space must agree in length, then in the hash
of a short prefix, then in the hash of the whole. Each level looks only at the
documents whose group at the level before held two or more.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrearscope.llm.storage import documents, join_salted, written

WHITE = b" \t\n\x0b\f\r"
PREFIX = 256
#: Cells of the fixed-size filter that tells a level which groups survived. A
#: full filter lets single documents through to the next level; it loses none.
CELLS = 1 << 22


def _cell(key: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(key, digest_size=8).digest(), "little") % CELLS


def _size_key(body: bytes) -> bytes:
    return len(body).to_bytes(8, "little")


def _prefix_key(body: bytes) -> bytes:
    return _size_key(body) + body[:PREFIX]


def _survivors(texts: DataFrame, key: Callable[[bytes], bytes], before: list) -> np.ndarray:
    """Filter of the groups that have two or more documents, as packed bits."""
    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, int] = {}
        for batch in batches:
            for text in batch.column(0):
                body = (text.as_py() or "").encode().translate(None, WHITE)
                if all(seen.value[(c := _cell(f(body))) >> 3] >> (c & 7) & 1 for f, seen in before):
                    cell = _cell(key(body))
                    found[cell] = min(2, found.get(cell, 0) + 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(found), pa.int32()), pa.array(list(found.values()), pa.int32())], ["cell", "n"])

    shared = texts.mapInArrow(cells, "cell int, n int").groupBy("cell").agg(F.sum("n").alias("n"))
    bits = np.zeros(CELLS, np.uint8)
    bits[shared.where("n > 1").select("cell").toPandas()["cell"].to_numpy()] = 1
    return np.packbits(bits, bitorder="little")


def mark_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """All rows of `docs`, text replaced by: keep_id, group_size, kept, text_sha256.

    Texts are equal when identical without white space; null counts as empty.
    Of equal texts the row with the longest original text stays, then the one
    with the smallest id (null last); of rows equal in both, one stays.
    text_sha256 is the digest of the text without white space.
    """
    spark = docs.sparkSession
    others = [c for c in docs.columns if c not in (text, "keep_id", "group_size", "kept", "text_sha256")]
    texts = docs.select(text)
    levels: list = []
    for key in (_size_key, _prefix_key):
        levels.append((key, spark.sparkContext.broadcast(_survivors(texts, key, levels).tobytes())))

    @F.pandas_udf("chars int, sha string, shared boolean")
    def digest(column):
        import pandas as pd

        chars, shas, shared = [], [], []
        for value in column:
            value = value or ""
            body = value.encode().translate(None, WHITE)
            chars.append(len(value))
            shas.append(hashlib.sha256(body).hexdigest())
            shared.append(all(seen.value[(c := _cell(f(body))) >> 3] >> (c & 7) & 1 for f, seen in levels))
        return pd.DataFrame({"chars": chars, "sha": shas, "shared": shared})

    # The other columns travel in a struct of their own, so that none clashes with the names used here.
    rows = written(docs.select(F.struct(*others).alias("_rest"), digest(text).alias("_d")).select(
        "_rest", "_d.*", F.monotonically_increasing_id().alias("_row")), "text-digests")
    own = F.col("_rest").getField(doc_id)
    order = F.struct(-F.col("chars"), own.isNull(), own.alias("id"), F.col("_row"))
    groups = rows.where("shared").groupBy("sha").agg(
        F.count("*").alias("group_size"), F.min(order).alias("_first")).where("group_size > 1").select(
        "sha", "group_size", F.col("_first.id").alias("keep_id"), F.col("_first._row").alias("_kept"))
    out = join_salted(rows, groups, "sha", F.col("_row"))
    alone = F.col("_kept").isNull()
    return out.select(
        "_rest.*", F.when(alone, own).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (alone | (F.col("_kept") == F.col("_row"))).alias("kept"), F.col("sha").alias("text_sha256"))


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents of the corpus are copies, and of which document."""
    return mark_copies(documents(spark, base_dir).select("doc_id", "text"))
