"""Removal of word passages that an earlier document already has.

A count-min sketch of all windows, summed over the tasks' own sketches, never
underestimates; so windows it counts once are unique, and only the others are
grouped exactly in a second pass.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrearscope.llm.storage import documents, numbered_rows
from arrearscope.llm.windows import Words, chunks, repeat_sketch, repeated, tidy

LAST = (1 << 63) - 1
#: Binary logarithm of the sketch's cells, of one bit each.
CELLS = 29
SPLIT = re.compile(r"[\x20\x09-\x0D]+").split


def numbered(docs: DataFrame, doc_id: str, text: str, *others: str) -> DataFrame:
    """_id, a null id as the largest, _text and `others`."""
    return docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(LAST)).alias("_id"), F.col(text).alias("_text"),
                       *others)


def by_document(rows: np.ndarray, starts: np.ndarray, kind: str = "<u4") -> pa.RecordBatch:
    """One row per document: _number and its window starts as packed numbers."""
    order = np.lexsort((starts, rows))
    rows, raw, size = rows[order], starts[order].astype(kind).tobytes(), np.dtype(kind).itemsize
    first = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]][:len(rows)])
    ends = np.r_[first[1:], len(rows)]
    return pa.RecordBatch.from_arrays(
        [pa.array(rows[first]), pa.array([raw[size * a:size * b] for a, b in zip(first, ends)], pa.binary())],
        ["_number", "starts"])


def later_copies(group: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(seen, first): windows that a smaller id has too, and those of the smallest id.

    Both select among the given windows, as positions.
    """
    order = np.lexsort((ids, group))
    group, ids = group[order], ids[order]
    new = np.r_[True, group[1:] != group[:-1]][:len(group)]
    least = ids[np.flatnonzero(new)[np.cumsum(new) - 1]] if len(group) else ids
    return order[ids > least], order[ids == least]


def covered(starts: bytes | None, size: int, total: int) -> np.ndarray:
    """Which of `total` units lie in a window of `size` that begins at one of `starts`."""
    edges = np.zeros(total + 1, np.int32)
    at = np.unique(np.frombuffer(starts or b"", "<u4"))
    edges[at] += 1
    edges[np.minimum(at + size, total)] -= 1
    return np.cumsum(edges[:total]) > 0


FOUND = ["bucket", "starts", "rows", "runs"]
PACKED = "bucket int, starts binary, rows binary, runs binary"


def packed(bucket: np.ndarray, rows: np.ndarray, starts: np.ndarray, ids: np.ndarray | None = None,
           hashes: np.ndarray | None = None) -> pa.RecordBatch:
    """Windows as one row per bucket; row numbers, in order, as runs of equal ones.

    Windows still in question also have the id of each run and their hashes; for others both are null.
    """
    order = np.lexsort((starts, rows, bucket))
    bucket, rows, starts = bucket[order], rows[order], starts[order]
    cuts = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1))
    out = []
    for a, b in zip(cuts, cuts[1:]):
        own, first, runs = np.unique(rows[a:b], return_index=True, return_counts=True)
        out.append((int(bucket[a]), starts[a:b].tobytes(), own.tobytes(), runs.astype("<u4").tobytes(),
                    None if ids is None else ids[order[a:b][first]].tobytes(),
                    None if hashes is None else hashes[order[a:b]].tobytes()))
    columns = list(zip(*out)) or [()] * 6
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:])], [*FOUND, "ids", "hashes"])


def per_document(found: DataFrame, tasks: int, kind: str = "<u4") -> DataFrame:
    """One row per document of packed windows: _number and all its starts, in order.

    Any task may find windows of any document. Packed by a bucket of the number they
    travel as few rows, instead of one per document and task.
    """
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, starts = [], []
        for batch in batches:
            for s, r, n in zip(*(batch.column(c).to_pylist() for c in FOUND[1:])):
                starts.append(np.frombuffer(s, kind))
                rows.append(np.repeat(np.frombuffer(r, np.int64), np.frombuffer(n, "<u4")))
        if rows:
            yield by_document(np.concatenate(rows), np.concatenate(starts), kind)

    return found.repartition(tasks, "bucket").mapInArrow(tidy(gather), "_number long, starts binary")


def _seen_before(texts: DataFrame, size: int, tasks: int) -> DataFrame:
    """Per document, the starts of windows that also start in one with a smaller id."""
    sketch = repeat_sketch(texts, lambda part: Words(part).windows(size)[1], CELLS)

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Windows that may repeat. Of equal ones in a chunk only the smallest id's are
        still in question, so a passage that a third of all documents share travels
        once per chunk; the others go along as found."""
        for ids, rows, part in chunks(batches):
            words = Words(part)
            first, hashes = words.windows(size)
            maybe = repeated(sketch.value, hashes)
            first, hashes = first[maybe], hashes[maybe]
            doc = words.doc[first]
            starts = (first - np.searchsorted(words.doc, np.arange(len(part)))[doc]).astype("<u4")
            owner, row = ids[doc], rows[doc]
            seen, kept = later_copies(hashes, owner)
            yield packed(row[seen] % tasks, row[seen], starts[seen])
            yield packed((hashes[kept] % np.uint64(tasks)).astype(np.int64), row[kept], starts[kept], owner[kept],
                         hashes[kept])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Exact groups of equal windows over all chunks."""
        starts, hashes, owners, rows = [], [], [], []
        for batch in batches:
            yield batch.filter(batch.column("hashes").is_null()).select(FOUND)
            open_rows = batch.filter(batch.column("hashes").is_valid())
            for s, r, n, i, h in zip(*(c.to_pylist() for c in open_rows.columns[1:])):
                starts.append(np.frombuffer(s, "<u4"))
                hashes.append(np.frombuffer(h, np.uint64))
                for numbers, column in ((i, owners), (r, rows)):
                    column.append(np.repeat(np.frombuffer(numbers, np.int64), np.frombuffer(n, "<u4")))
        if starts:
            seen, _ = later_copies(np.concatenate(hashes), np.concatenate(owners))
            row = np.concatenate(rows)[seen]
            yield packed(row % tasks, row, np.concatenate(starts)[seen]).select(FOUND)

    found = texts.mapInArrow(tidy(candidates), PACKED + ", ids binary, hashes binary").repartition(
        tasks, "bucket").mapInArrow(tidy(compare), PACKED)
    return per_document(found, tasks)


def remove_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 13) -> DataFrame:
    """All rows of `docs`, text replaced by: n_words, n_removed and kept_text.

    A word goes if a window of `size` consecutive words covers it whose words also
    start in a document with a smaller id, judged on the input. kept_text joins
    the other words by one blank. Null and empty texts have no words; a null id
    is larger than all others; rows that repeat an id do not remove each other.
    Windows are compared by 64-bit hashes.
    """
    facts = ("n_words", "n_removed", "kept_text")
    others = [c for c in docs.columns if c != text and c not in facts]
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = numbered_rows(docs)
    seen = _seen_before(numbered(rows, doc_id, text, "_number"), size, tasks).withColumnRenamed("starts", "_starts")

    @F.arrow_udf("struct<n_words:long,n_removed:long,kept_text:string>")
    def keep(texts: pa.Array, starts: pa.Array) -> pa.Array:
        out = []
        for body, found in zip(texts.to_pylist(), starts.to_pylist()):
            words = [w for w in SPLIT(body or "") if w]
            gone = covered(found, size, len(words))
            out.append({"n_words": len(words), "n_removed": int(gone.sum()),
                        "kept_text": " ".join(compress(words, ~gone))})
        return pa.array(out, pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()),
                                        ("kept_text", pa.string())]))

    return rows.join(seen, "_number", "left").select(*others, keep(text, "_starts").alias("_k")).select(*others, "_k.*")


def new_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without the passages of earlier ones, as a digest."""
    kept = remove_passages(documents(spark, base_dir).select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
