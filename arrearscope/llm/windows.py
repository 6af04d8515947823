"""Hashes of word and byte windows, and a sketch of which hashes repeat.

All arrays cover a chunk of documents at once, so the work per word is a few
vector operations.
"""

from __future__ import annotations

import ctypes
import zlib
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from arrearscope.llm.storage import written

#: Text handled at once, in bytes; a longer document is a chunk of its own.
CHUNK = 4 << 20
#: A sketch has 2**BITS cells unless told otherwise, in slices of 2**SLICE that are summed
#: apart. Its size is fixed: on a larger corpus it lets more through, and loses nothing.
BITS, SLICE = 28, 23

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each run values[start:end], by differences of one running sum."""
    powers = np.full(len(values) + 1, _BASE)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[:-1], out=sums[1:])
    powers = np.full(len(values) + 1, _INVERSE)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    return mix((sums[ends] - sums[starts]) * powers[starts] + (ends - starts).astype(np.uint64))


class Words:
    """The words of a chunk of texts: start, end (in `data`), doc and hash of each."""

    def __init__(self, texts: list[bytes], lower: bool = False):
        self.data = b"\n".join(texts) + b"\n"
        raw = np.frombuffer(self.data.lower() if lower else self.data, np.uint8)
        edges = np.flatnonzero(np.diff(_SPACE[raw], prepend=True))
        self.start, self.end = edges[::2], edges[1::2]
        self.hash = run_hashes(_BYTES[raw], self.start, self.end)
        after = np.cumsum([len(t) + 1 for t in texts])
        self.doc = np.searchsorted(after, self.start, side="right")

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of each window of `size` words within one document."""
        first = np.arange(max(0, len(self.doc) - size + 1))
        first = first[self.doc[first] == self.doc[first + size - 1]]
        return first, run_hashes(self.hash, first, first + size)


def chunks(batches: Iterator[pa.RecordBatch], chunk: int = CHUNK
           ) -> Iterator[tuple[np.ndarray, np.ndarray, list[bytes]]]:
    """Ids, row numbers and texts of documents in order of id, some `chunk` bytes at a time.

    Batches hold id, text and perhaps row number, else the id stands for it. Null texts are empty.
    """
    def ordered(rows: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        rows.sort(key=lambda r: r[:2])
        return (np.array([r[0] for r in rows], np.int64), np.array([r[1] for r in rows], np.int64),
                [r[2] for r in rows])

    rows: list[tuple[int, int, bytes]] = []
    size = 0
    for batch in batches:
        numbers = batch.column(2 if batch.num_columns > 2 else 0).to_pylist()
        for doc, number, text in zip(batch.column(0).to_pylist(), numbers, batch.column(1)):
            rows.append((doc, number, (text.as_py() or "").encode()))
            size += len(rows[-1][2])
            if size >= chunk:
                yield ordered(rows)
                rows, size = [], 0
    if rows:
        yield ordered(rows)


def tidy(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
         ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """`work`, returning freed memory to the system after each task.

    Workers outlive their tasks; else idle ones keep what the largest chunk took.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only in the GNU C library
        if trim:
            trim(0)

    return task


class Sketch:
    """Bits of the cells that two or more hashes fall into.

    They travel compressed and are unpacked where they are first looked at, so
    the driver never holds them unpacked.
    """

    def __init__(self, size: int, slices: list[tuple[int, bytes]]):
        self.size = size
        self._slices = sorted(slices)

    @cached_property
    def repeated(self) -> np.ndarray:
        bits = np.zeros((1 << self.size - SLICE, 1 << SLICE - 3), np.uint8)
        for number, found in self._slices:
            bits[number] = np.frombuffer(zlib.decompress(found), np.uint8)
        return bits.reshape(-1)


def repeat_sketch(texts: DataFrame, hashes: Callable[[list[bytes]], np.ndarray], size: int = BITS,
                  chunk: int = CHUNK) -> Broadcast:
    """Bits of the cells that two or more of all the texts' hashes fall into.

    `texts` has the columns of `chunks`. Each task counts its own windows, the
    counts are summed slice by slice, and only the finished bits, 2**size of
    them, reach the driver and the workers.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for *_, part in chunks(batches, chunk):
            cells = np.sort(hashes(part) >> np.uint64(64 - size))
            cells = cells[np.r_[True, True, cells[2:] != cells[:-2]][:len(cells)]]  # two are as good as more
            cuts = np.searchsorted(cells, np.arange(0, (1 << size) + 1, 1 << SLICE, dtype=np.uint64))
            slices = [cells[a:b] - np.uint64(i << SLICE) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            gaps = [np.diff(s, prepend=np.uint64(0)) for s in slices]
            packed = [(g.astype("<u2") if g.size and g.max() < 1 << 16 else g.astype("<u4")) for g in gaps]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(packed)), pa.int32()), pa.array([p.itemsize for p in packed], pa.int32()),
                 pa.array([p.tobytes() for p in packed])], ["slice", "width", "gaps"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, width, gaps in zip(*(c.to_pylist() for c in batch.columns)):
                cells = np.cumsum(np.frombuffer(gaps, f"<u{width}"), dtype=np.int64)
                total = totals.setdefault(number, np.zeros(1 << SLICE, np.uint8))
                twice = np.r_[False, cells[1:] == cells[:-1]][:len(cells)]
                for new in (cells[~twice], cells[twice]):
                    total[new] = np.minimum(total[new], 1) + 1
        for number, total in totals.items():
            bits = zlib.compress(np.packbits(total > 1, bitorder="little"), 1)
            yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([bits])], ["slice", "repeated"])

    parts = written(texts.mapInArrow(tidy(count), "slice int, width int, gaps binary").repartition("slice").mapInArrow(
        tidy(add), "slice int, repeated binary"), "repeat-sketch")
    return texts.sparkSession.sparkContext.broadcast(Sketch(size, [tuple(row) for row in parts.collect()]))


def _bit(bits: np.ndarray, cells: np.ndarray) -> np.ndarray:
    return (bits[(cells >> np.uint64(3)).astype(np.int64)] >> (cells & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _cells(sketch: Sketch, hashes: np.ndarray) -> np.ndarray:
    return hashes >> np.uint64(64 - sketch.size)


def repeated(sketch: Sketch, hashes: np.ndarray) -> np.ndarray:
    """Which hashes may repeat; false only for those that surely do not."""
    return _bit(sketch.repeated, _cells(sketch, hashes))
