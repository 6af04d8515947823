"""Removal of byte passages that an earlier document already has, by suffix sorting.

Every stretch of `size` bytes holds an anchor, chosen by its content alone, so
equal stretches choose equal anchors at equal distances. Neighbouring stretches
around one anchor form a piece; the bytes that all of them share are its core.
Pieces of one core meet in one shard, and an external suffix sort of the shard
brings equal stretches together. Pieces whose core occurs once are left out, and
a frequent anchor is spread over as many shards as it has surroundings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrearscope.llm.passages import FOUND, LAST, PACKED, later_copies, numbered, packed, per_document
from arrearscope.llm.storage import documents, numbered_rows
from arrearscope.llm.suffixes import equal_windows, packed_symbols, suffix_order
from arrearscope.llm.windows import _BYTES, SLICE, chunks, repeat_sketch, repeated, run_hashes, tidy

#: Bytes of an anchor.
ANCHOR = 16
#: Distances from stretch to anchor that one piece spans; fewer make longer cores, but more pieces.
SPAN = 18
#: Binary logarithm of the sketch's cells, at most. Pieces that share a cell by chance are sorted for nothing.
CELLS = 30
#: Text handled at once, in bytes: each takes some hundred bytes of memory.
CHUNK = 1 << 20
#: Shards per task; each is sorted on its own.
SHARDS = 16
#: Bytes of pieces a task collects before it compresses and sends them, shard by shard.
COLLECTED = 48 << 20


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each run, one after the other."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of true values."""
    edges = np.flatnonzero(np.diff(flags.astype(np.int8), prepend=0, append=0))
    return edges[::2], edges[1::2]


class Pieces:
    """The stretches of `size` bytes of a chunk, grouped by anchor and distance to it.

    For each group: doc, first stretch (`start`, within the document), `count` of
    stretches, `at` (position in `data`) and the core's hash.
    """

    def __init__(self, part: list[bytes], size: int):
        self.data = np.frombuffer(b"".join(part), np.uint8)
        lengths = np.array([len(t) for t in part])
        offsets = np.cumsum(lengths) - lengths
        counts = np.maximum(lengths - size + 1, 0)
        first = spread(offsets, counts)
        grams = np.arange(max(0, len(self.data) - ANCHOR + 1))
        values = _BYTES[self.data]
        hashes = run_hashes(values, grams, grams + ANCHOR)
        # Least upper half of the hash in each stretch, the leftmost of equal ones.
        least = (hashes & np.uint64(0xFFFFFFFF00000000)) | grams.astype(np.uint64)
        width, span = size - ANCHOR + 1, 1
        while 2 * span <= width:
            least = np.minimum(least[:len(least) - span], least[span:])
            span *= 2
        least = np.minimum(least[:len(least) - (width - span)], least[width - span:])
        anchor = (least[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        del grams, hashes, least
        owner = np.repeat(np.arange(len(part), dtype=np.int32), counts)
        band = (anchor - first) // SPAN
        new = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])
                                   | (band[1:] != band[:-1])][:len(anchor)])
        self.doc, self.at = owner[new], first[new]
        self.start = self.at - offsets[self.doc]
        self.count = np.diff(np.r_[new, len(anchor)])
        # The core runs from the last stretch's start to the first one's end, had the piece its full span.
        nearest = band[new] * SPAN
        farthest = np.minimum(nearest + SPAN, size - ANCHOR + 1) - 1
        self.hash = run_hashes(values, anchor[new] - nearest, anchor[new] - farthest + size)


KINDS = {"shard": pa.int32(), "starts": pa.binary(), "rows": pa.binary(), "runs": pa.binary(), "ids": pa.binary(),
         "counts": pa.binary(), "data": pa.binary()}


def _squeezed(values: np.ndarray) -> bytes:
    return pa.compress(values.tobytes(), codec="zstd", asbytes=True)


def _restored(data: bytes, kind: type, count: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, count * np.dtype(kind).itemsize, "zstd", asbytes=True), kind)


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return starts.astype(np.uint64) << np.uint64(32) | ends.astype(np.uint64)


def _repeats(ids: np.ndarray, rows: np.ndarray, starts: np.ndarray, counts: np.ndarray, data: np.ndarray,
             size: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, range) of stretches that also occur under a smaller id, among the pieces of a shard."""
    lengths = counts + size - 1
    at = np.cumsum(lengths) - lengths
    _, first, same = np.unique(run_hashes(_BYTES[data], at, at + lengths), return_index=True, return_inverse=True)
    owner = np.full(len(first), LAST)
    np.minimum.at(owner, same, ids)

    # Each different piece once, between zeros, sorted together.
    own = lengths[first]
    places = np.cumsum(own + 1) - own - 1
    text = np.zeros(int((own + 1).sum()) + 1, np.uint16)
    text[spread(places, own)] = data[spread(at[first], own)].astype(np.uint16) + 1
    words = packed_symbols(text)
    order = suffix_order(text, words, size)
    group = equal_windows(words, order, size)
    del words
    piece = np.full(len(text), -1, np.int32)
    piece[spread(places, counts[first])] = np.repeat(np.arange(len(first)), counts[first])
    whole = piece[order] >= 0
    order, group = order[whole], group[whole]
    new = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    least = np.empty(len(text), np.int64)
    least[order] = np.repeat(np.minimum.reduceat(owner[piece[order]], new), np.diff(np.r_[new, len(order)]))

    flags = least[spread(places[same], counts)] < np.repeat(ids, counts)
    # A gap between pieces keeps their runs apart.
    apart = np.zeros(int((counts + 1).sum()), bool)
    begins = np.cumsum(counts + 1) - counts - 1
    apart[spread(begins, counts)] = flags
    left, right = runs(apart)
    of = np.searchsorted(begins, left, side="right") - 1
    return rows[of], _ranges(starts[of] + left - begins[of], starts[of] + right - begins[of])


def sketch_cells(size: int) -> int:
    """Binary logarithm of the sketch's cells for `size` bytes of text: two a byte or more, up to the limit."""
    return min(CELLS, max(SLICE, (2 * size).bit_length()))


def _seen_before(texts: DataFrame, size: int, tasks: int) -> DataFrame:
    """Per document, ranges of stretches that also start in a document with a smaller id."""
    total = texts.agg(F.sum(F.octet_length("_text"))).first()[0] or 0
    sketch = repeat_sketch(texts, lambda part: Pieces(part, size).hash, sketch_cells(total), 2 * CHUNK)
    shards = tasks * SHARDS
    schema = "shard int, starts binary, rows binary, runs binary, ids binary, counts binary, data binary"

    def settled(rows: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        done = packed(rows % tasks, rows, _ranges(starts, starts + counts))
        empty = pa.nulls(len(done), pa.binary())
        return pa.RecordBatch.from_arrays([*done.columns[:len(FOUND)], empty, empty, empty], list(KINDS))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pieces by shard. Of equal pieces in a task only the smallest id's are still in question."""
        waiting: dict[int, list[tuple[np.ndarray, ...]]] = {}
        collected = 0

        def send() -> Iterator[pa.RecordBatch]:
            out, done = [], []
            for number, parts in waiting.items():
                starts, rows, owners, counts, bodies, data = map(np.concatenate, zip(*parts))
                seen, kept = later_copies(bodies, owners)
                done.append((rows[seen], starts[seen], counts[seen]))
                kept.sort()
                lengths = counts + size - 1
                data = data[spread((np.cumsum(lengths) - lengths)[kept], lengths[kept])]
                out.append((number, starts[kept].astype("<u4").tobytes(), _squeezed(np.diff(rows[kept], prepend=0)),
                            None, _squeezed(np.diff(owners[kept], prepend=0)), counts[kept].astype("<u1").tobytes(),
                            _squeezed(data)))
            waiting.clear()
            if out:
                yield settled(*map(np.concatenate, zip(*done)))
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), KINDS.values())],
                                                 list(KINDS))

        for ids, rows, part in chunks(batches, CHUNK):
            p = Pieces(part, size)
            maybe = np.flatnonzero(repeated(sketch.value, p.hash))
            body = run_hashes(_BYTES[p.data], p.at[maybe], p.at[maybe] + p.count[maybe] + size - 1)
            seen, kept = later_copies(body, ids[p.doc[maybe]])
            body, seen, kept = body[kept], maybe[seen], maybe[kept]
            yield settled(rows[p.doc[seen]], p.start[seen], p.count[seen])
            shard = (p.hash[kept] % np.uint64(shards)).astype(np.int32)
            order = np.argsort(shard, kind="stable")
            body, kept, cuts = body[order], kept[order], np.searchsorted(shard[order], np.arange(shards + 1))
            for number in np.flatnonzero(np.diff(cuts)).tolist():
                here = slice(cuts[number], cuts[number + 1])
                own = kept[here]
                data = p.data[spread(p.at[own], p.count[own] + size - 1)]
                waiting.setdefault(number, []).append(
                    (p.start[own], rows[p.doc[own]], ids[p.doc[own]], p.count[own], body[here], data))
                collected += len(data)
            if collected >= COLLECTED:
                yield from send()
                collected = 0
        yield from send()

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Shards follow one another, so a task holds one at a time."""
        now, held, found = None, [], []

        def finish() -> None:
            starts, rows, ids, counts, data = (np.concatenate(column) for column in zip(*held))
            held.clear()
            found.append(_repeats(ids, rows, starts.astype(np.int64), counts, data, size))

        for batch in batches:
            yield batch.filter(batch.column("data").is_null()).select(list(KINDS)[:len(FOUND)]).rename_columns(FOUND)
            for shard, starts, rows, _, ids, counts, data in zip(*(
                    c.to_pylist() for c in batch.filter(batch.column("data").is_valid()).columns)):
                if shard != now and held:
                    finish()
                now = shard
                counts = np.frombuffer(counts, "<u1").astype(np.int64)
                held.append((np.frombuffer(starts, "<u4"), np.cumsum(_restored(rows, np.int64, len(counts))),
                             np.cumsum(_restored(ids, np.int64, len(counts))), counts,
                             _restored(data, np.uint8, int(counts.sum()) + len(counts) * (size - 1))))
        if held:
            finish()
        if found:
            rows, ranges = (np.concatenate(column) for column in zip(*found))
            yield packed(rows % tasks, rows, ranges).select(FOUND)

    found = texts.mapInArrow(tidy(cut), schema).repartition(tasks, "shard").sortWithinPartitions("shard").mapInArrow(
        tidy(sort), PACKED)
    return per_document(found, tasks, "<u8")


def remove_substrings(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 50) -> DataFrame:
    """All rows of `docs`, text replaced by: n_bytes, n_removed, n_spans and kept_bytes.

    A byte of the UTF-8 text goes if a stretch of `size` bytes covers it that also
    starts in a document with a smaller id, judged on the input. n_spans counts
    the runs removed; kept_bytes may end inside a character. Null texts are
    empty; a null id is larger than all others; rows that repeat an id do not
    remove each other. `size` must lie between 24 and 255.
    """
    if not 24 <= size <= 255:
        raise ValueError("size must lie between 24 and 255 bytes")
    facts = ("n_bytes", "n_removed", "n_spans", "kept_bytes")
    others = [c for c in docs.columns if c != text and c not in facts]
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = numbered_rows(docs)
    seen = _seen_before(numbered(rows, doc_id, text, "_number"), size, tasks).withColumnRenamed("starts", "_ranges")
    kind = pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                      ("kept_bytes", pa.binary())])

    @F.arrow_udf("struct<n_bytes:long,n_removed:long,n_spans:long,kept_bytes:binary>")
    def keep(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for body, ranges in zip(texts.to_pylist(), found.to_pylist()):
            raw = np.frombuffer((body or "").encode(), np.uint8)
            at = np.frombuffer(ranges or b"", "<u8")
            left, right = (at >> np.uint64(32)).astype(np.int64), (at & np.uint64(0xFFFFFFFF)).astype(np.int64)
            edges = np.bincount(left, minlength=len(raw) + 1) - np.bincount(right + size - 1, minlength=len(raw) + 1)
            gone = np.cumsum(edges[:len(raw)]) > 0
            out.append({"n_bytes": len(raw), "n_removed": int(gone.sum()), "n_spans": len(runs(gone)[0]),
                        "kept_bytes": raw[~gone].tobytes()})
        return pa.array(out, kind)

    return rows.join(seen, "_number", "left").select(*others, keep(text, "_ranges").alias("_k")).select(*others, "_k.*")


def new_substrings(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without the byte passages of earlier ones, as a digest."""
    kept = remove_substrings(documents(spark, base_dir).select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))
