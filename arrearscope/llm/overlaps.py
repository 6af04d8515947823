"""Which texts may have a near copy, and which of them may be near copies of each other.

Both are decided by hash values dealt over all tasks, so neither the memory of a
task nor the number of chance meetings grows with the corpus.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrearscope.llm.storage import written
from arrearscope.llm.windows import chunks, mix, tidy

#: Low bits of a hash that counting leaves out; hashes that differ only there count as equal.
CUT = 28
#: Hashes in more than LEAST texts and in more than one of so many are common, by two measures.
LEAST, SHARES = (20, 200), (100_000, 3000)
#: Classes whose signatures a task makes at once.
AT_ONCE = 500
#: Columns of `_sliced`.
MARKED = "slice int, marks binary, owners binary"

_LOW = np.uint64(0xFFFFFFFF)
_LAST = np.uint64((1 << 64) - 1)


def _packed(values: np.ndarray) -> bytes:
    """Compressed, all first bytes before all second ones: high bytes are mostly zero."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes, kind: str) -> np.ndarray:
    count, width = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data[8:], count * width, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, count).T).view(kind).reshape(-1)


def _run_sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of values[ends[i]:ends[i + 1]] for each i, modulo 2**64."""
    return np.diff(np.r_[np.uint64(0), np.cumsum(values, dtype=np.uint64)][ends])


def set_digests(hashes: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """Two independent sums of each set, which tell sets apart by 128 bits."""
    both = np.stack([_run_sums(hashes, ends), _run_sums(mix(hashes + np.uint64(1)), ends)], 1)
    return [row.tobytes() for row in both]


def _edges(tasks: int) -> np.ndarray:
    """Bounds of equal ranges of hashes without their low bits, one for each task."""
    return np.arange(tasks + 1, dtype=np.uint64) * np.uint64(1 << 64 - CUT) // np.uint64(tasks)


def _by_range(doc: np.ndarray, hashes: np.ndarray, edges: np.ndarray) -> list[tuple[int, bytes, bytes]]:
    """Range by range, the hashes without their low bits and the texts they are in."""
    order = np.argsort(hashes)
    cells, doc = hashes[order] >> np.uint64(CUT), doc[order].astype("<u4")
    cuts = np.searchsorted(cells, edges)
    return [(i, _packed(np.diff(cells[a:b], prepend=edges[i])), _packed(doc[a:b]))
            for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]


def with_partners(texts: DataFrame, sets: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], percent: int,
                  tasks: int) -> tuple[DataFrame, list[np.ndarray]]:
    """Set size of every text, and a digest of its set if `percent` of it also occurs in other texts.

    `sets` gives (text, hash) of the distinct hashes of a chunk. Also returns the
    common hashes by each measure, without their low bits and in order. Each task counts one
    range of hashes and answers with the number of repeated ones per text.
    """
    edges = _edges(tasks)
    kinds = {"slice": pa.int32(), "chunk": pa.int64(), "texts": pa.int64(), "first": pa.binary(),
             "second": pa.binary(), "third": pa.binary()}
    schema = "slice int, chunk long, texts long, first binary, second binary, third binary"

    def rows(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds.values())], list(kinds))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per chunk: its texts' ids, sizes and digests (slice -1), and its hashes, range by range."""
        task = TaskContext.get().partitionId() << 32
        for number, (ids, _, part) in enumerate(chunks(batches), task):
            doc, hashes = sets(part)
            sizes = np.bincount(doc, minlength=len(part))
            digests = b"".join(set_digests(hashes, np.r_[0, np.cumsum(sizes)]))
            yield rows([(-1, number, len(part), ids.tobytes(), sizes.astype("<i8").tobytes(), digests)] + [
                (i, number, len(part), cells, docs, None) for i, cells, docs in _by_range(doc, hashes, edges)])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Repeated hashes per text of each chunk; the range's common hashes under chunk -1."""
        now, held = None, []

        def finish() -> Iterator[pa.RecordBatch]:
            cells = np.concatenate([h[2] for h in held])
            order = np.argsort(cells)
            cells = cells[order]
            new = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]])
            often = np.diff(np.r_[new, len(cells)])
            again = np.empty(len(cells), bool)
            again[order] = np.repeat(often > 1, often)
            seen = sum(h[1] for h in held)
            common = [cells[new[often > max(least, seen // share)]].tobytes() for least, share in zip(LEAST, SHARES)]
            found, at = [(now, -1, 0, *common, None)], 0
            for number, size, own, doc in held:
                repeats = np.bincount(doc[again[at:at + len(own)]], minlength=size)
                found.append((now, number, size, _packed(repeats.astype("<u4")), None, None))
                at += len(own)
            held.clear()
            yield rows(found)

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if row[0] < 0:
                    yield rows([row])
                    continue
                if row[0] != now and held:
                    yield from finish()
                now = row[0]
                held.append((row[1], row[2], np.cumsum(_unpacked(row[3], "<u8"), dtype=np.uint64) + edges[now],
                             _unpacked(row[4], "<u4")))
        if held:
            yield from finish()

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """All answers about a chunk together."""
        facts, repeats = {}, {}
        for batch in batches:
            for part, number, size, *data in zip(*(c.to_pylist() for c in batch.columns)):
                if part < 0:
                    facts[number] = data
                else:
                    repeats[number] = repeats.get(number, 0) + _unpacked(data[0], "<u4").astype(np.int64)
        for number, (ids, sizes, digests) in facts.items():
            sizes = np.frombuffer(sizes, "<i8")
            able = (100 * repeats.get(number, np.zeros(len(sizes))) >= percent * sizes) & (sizes > 0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.frombuffer(ids, np.int64)), pa.array(sizes),
                 pa.array([digests[16 * i:16 * i + 16] if a else None for i, a in enumerate(able)], pa.binary())],
                ["_id", "n_shingles", "digest"])

    # Ids, sizes and digests are spread by their chunk's number, not sent to one task.
    answers = written(texts.mapInArrow(tidy(deal), schema).withColumn(
        "_to", F.expr("if(slice < 0, -1 - chunk, slice)")).repartition(tasks, "_to").sortWithinPartitions(
        "slice").drop("_to").mapInArrow(tidy(count), schema), "shared-n-grams")
    ranges = answers.where("chunk = -1").orderBy("slice").select("first", "second").collect()
    return (written(answers.where("chunk >= 0").repartition(tasks, "chunk").mapInArrow(
        tidy(judge), "_id long, n_shingles long, digest binary"), "shingle-sets"),
        [np.frombuffer(b"".join(column), np.uint64) for column in zip(*ranges)] or [np.zeros(0, np.uint64)] * 2)


def _bounds() -> list[int]:
    found = [1]
    while found[-1] < 1 << 40:
        found.append(max(found[-1] + 1, found[-1] * 115 // 100))
    return found


#: Least set size of each size class.
BOUNDS = _bounds()


def _among(cells: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which of `cells` are in `known`, which is in order."""
    return np.r_[known, _LAST][np.searchsorted(known, cells)] == cells


def signatures(hashes: np.ndarray, percent: int, common: list[np.ndarray], spare: int = 0) -> np.ndarray:
    """Values of which two sets with a Jaccard similarity of `percent` share at least one.

    The hashes are dealt into more parts than two such sets can differ in, so one
    part at least is equal. With `spare` 1 there are half as many parts, one of
    which differs in one hash at most; that takes more values, but sets that merely
    share some n-grams hardly ever meet. Common hashes are left out first. Where so
    many parts are nearly empty that only those might be equal, fewer are left out,
    then none, and if that does not help either, each hash stands for itself.
    """
    size = len(hashes)
    hashes = hashes[np.argsort(hashes & _LOW)]
    cells = hashes >> np.uint64(CUT)
    kept = [hashes[~_among(cells, known)] for known in common]
    levels = [(own, own & _LOW, np.r_[np.uint64(0), np.cumsum(own, dtype=np.uint64)]) for own in (*kept, hashes)]
    found = []
    # The larger set of a pair decides the size class in which the two meet.
    for kind in range(bisect_right(BOUNDS, size) - 1, bisect_right(BOUNDS, size * 100 // percent)):
        differ = 2 * (BOUNDS[kind + 1] - 1) * (100 - percent) // (100 + percent) // (spare + 1)
        parts = differ + differ // 6 + 1
        edges = (np.arange(parts + 1, dtype=np.uint64) << np.uint64(32)) // np.uint64(parts)
        for level, (own, low, sums) in enumerate(levels):
            cuts = np.searchsorted(low, edges)
            held = np.diff(cuts)
            full = np.flatnonzero(held)
            names = mix(full.astype(np.uint64) + np.uint64((kind * 8 + level) << 40))
            whole = sums[cuts[full + 1]] - sums[cuts[full]]
            found.append(mix(whole ^ names))
            if spare:
                others = np.repeat(held[full] > 1, held[full])
                found.append(mix((np.repeat(whole, held[full]) - own)[others] ^ np.repeat(names, held[full])[others]))
            if np.count_nonzero(held > spare) > differ:
                break
        else:
            found.append(mix(hashes ^ mix(np.array([(kind * 8 + 7) << 40], np.uint64))))
    return np.concatenate(found)


def _sliced(values: np.ndarray, owner: np.ndarray, tasks: int) -> pa.RecordBatch:
    """Values and the sets they belong to, dealt by value over all tasks."""
    order = np.argsort(values)
    values, owner = values[order], owner[order]
    cuts = np.searchsorted(values >> np.uint64(32), (np.arange(tasks + 1, dtype=np.uint64) << np.uint64(32))
                           // np.uint64(tasks))
    return pa.RecordBatch.from_arrays(
        [pa.array(range(tasks), pa.int32()),
         pa.array([values[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
         pa.array([_packed(owner[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary())],
        ["slice", "marks", "owners"])


def _links(marked: DataFrame, tasks: int) -> DataFrame:
    """(a, b): links that connect all sets with a value in common; `marked` holds batches of `_sliced`."""
    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The smallest set of each signature, with every other one, packed by the latter."""
        now, held = None, []

        def finish() -> pa.RecordBatch:
            values, owner = (np.concatenate(column) for column in zip(*held))
            held.clear()
            order = np.lexsort((owner, values))
            values, owner = values[order], owner[order]
            new = np.r_[True, values[1:] != values[:-1]][:len(values)]
            least = owner[np.flatnonzero(new)[np.cumsum(new) - 1]] if len(owner) else owner
            pairs = np.unique(np.stack([owner % tasks, least, owner], 1)[least < owner], axis=0)
            cuts = np.flatnonzero(np.diff(pairs[:, 0], prepend=-1, append=-1))
            return pa.RecordBatch.from_arrays(
                [pa.array(pairs[cuts[:-1], 0].astype(np.int32)),
                 pa.array([_packed(pairs[a:b, 1:].ravel()) for a, b in zip(cuts, cuts[1:])], pa.binary())],
                ["bucket", "pairs"])

        for batch in batches:
            for part, marks, owners in zip(*(c.to_pylist() for c in batch.columns)):
                if part != now and held:
                    yield finish()
                now = part
                held.append((np.frombuffer(marks, np.uint64), _unpacked(owners, "<i8")))
        if held:
            yield finish()

    def thin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every set once, with the smallest it met, and that with the others it met."""
        found = [_unpacked(p, "<i8").reshape(-1, 2) for batch in batches for p in batch.column("pairs").to_pylist()]
        if found:
            a, b = np.unique(np.concatenate(found)[:, ::-1], axis=0)[:, ::-1].T
            new = np.r_[True, b[1:] != b[:-1]]
            least = a[np.flatnonzero(new)[np.cumsum(new) - 1]]
            links = np.r_[np.stack([least, b], 1)[new], np.unique(np.stack([least, a], 1)[least < a], axis=0)]
            yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])

    return marked.repartition(tasks, "slice").sortWithinPartitions("slice").mapInArrow(
        tidy(meet), "bucket int, pairs binary").repartition(tasks, "bucket").mapInArrow(tidy(thin), "a long, b long")


def may_link(classes: DataFrame, percent: int, common: list[np.ndarray], tasks: int, spare: int = 0) -> DataFrame:
    """(a, b): links that connect all sets of `classes` (rep, body) that may be similar, by their `signatures`."""
    known = classes.sparkSession.sparkContext.broadcast(common)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), AT_ONCE):
                reps, bodies = (c.to_pylist() for c in whole.slice(at, AT_ONCE).columns)
                signed = [signatures(np.frombuffer(b, np.uint64), percent, known.value, spare) for b in bodies]
                yield _sliced(np.concatenate(signed), np.repeat(np.array(reps, np.int64), [len(s) for s in signed]),
                              tasks)

    return _links(classes.select("rep", "body").mapInArrow(tidy(deal), MARKED), tasks)


def rarest(doc: np.ndarray, cells: np.ndarray, often: np.ndarray, sizes: np.ndarray, percent: int
           ) -> tuple[np.ndarray, np.ndarray]:
    """(doc, value): two sets with a Jaccard similarity of `percent` share at least one value.

    `cells` are the hashes of each set that other sets have too, `often` in how many
    sets each is, and `sizes` count the others as well. If all sets are put in one
    order, the first hashes of two similar ones cannot all differ; with the rarest
    first, sets that merely share a passage or usual words hardly ever meet.
    """
    order = np.lexsort((cells, often, doc))
    doc, cells = doc[order], cells[order]
    counts = np.bincount(doc, minlength=len(sizes))
    # Hashes that no other set has come first.
    place = np.arange(len(doc)) - (np.cumsum(counts) - counts)[doc] + (sizes - counts)[doc]
    bounds = np.array(BOUNDS)
    own = np.searchsorted(bounds, sizes, side="right") - 1
    last = np.searchsorted(bounds, sizes * 100 // percent, side="right") - 1
    found = []
    # The larger set of a pair decides the size class in which the two meet.
    for more in range(int((last - own).max(initial=-1)) + 1):
        kind = np.minimum(own + more, last)
        other = bounds[kind] if more else -(-percent * sizes // 100)
        shared = -(-percent * (sizes + other) // (100 + percent))
        first = (place <= (sizes - shared)[doc]) & (own + more <= last)[doc]
        found.append((doc[first], mix(cells[first] << np.uint64(CUT) | kind[doc[first]].astype(np.uint64))))
    return tuple(np.concatenate(column) for column in zip(*found)) if found else (doc, cells)


def share_rare(classes: DataFrame, percent: int, tasks: int) -> DataFrame:
    """(a, b): links that connect all sets of `classes` (rep, body) that may be similar, by their `rarest` hashes.

    Each task counts one range of hashes, and answers with those that several sets have.
    """
    edges = _edges(tasks)
    names = ["slice", "chunk", "first", "second", "third"]
    schema = "slice int, chunk long, first binary, second binary, third binary"

    def rows(found: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], names)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per chunk: its sets' names and sizes (slice -1), and its hashes, range by range."""
        number = TaskContext.get().partitionId() << 32
        for whole in batches:
            for at in range(0, len(whole), AT_ONCE):
                reps, bodies = (c.to_pylist() for c in whole.slice(at, AT_ONCE).columns)
                sizes = np.array([len(b) // 8 for b in bodies], np.int64)
                doc, hashes = np.repeat(np.arange(len(sizes)), sizes), np.frombuffer(b"".join(bodies), np.uint64)
                yield rows([(-1, number, np.array(reps, np.int64).tobytes(), sizes.tobytes(), None)] + [
                    (i, number, cells, docs, None) for i, cells, docs in _by_range(doc, hashes, edges)])
                number += 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The hashes of each chunk that several sets have, and how many have them."""
        now, held = None, []

        def finish() -> Iterator[pa.RecordBatch]:
            _, at, often = np.unique(np.concatenate([h[1] for h in held]), return_inverse=True, return_counts=True)
            often = often[at].astype("<u4")
            for (number, cells, doc), own in zip(held, np.split(often, np.cumsum([len(h[1]) for h in held])[:-1])):
                more = own > 1
                yield rows([(now, number, _packed(np.diff(cells[more], prepend=edges[now])), _packed(doc[more]),
                             _packed(own[more]))])
            held.clear()

        for batch in batches:
            for part, number, *data in zip(*(c.to_pylist() for c in batch.columns)):
                if part < 0:
                    yield rows([(part, number, *data)])
                    continue
                if part != now and held:
                    yield from finish()
                now = part
                held.append((number, np.cumsum(_unpacked(data[0], "<u8"), dtype=np.uint64) + edges[now],
                             _unpacked(data[1], "<u4")))
        if held:
            yield from finish()

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """All answers about a chunk together; its names and sizes come first."""
        facts, held = None, []

        def finish() -> pa.RecordBatch:
            reps, sizes = (np.frombuffer(f, np.int64) for f in facts)
            cells, doc, often = (np.concatenate(c) for c in zip(*held)) if held else (np.zeros(0, np.uint64),) * 3
            held.clear()
            doc, values = rarest(doc.astype(np.int64), cells, often, sizes, percent)
            return _sliced(values, reps[doc], tasks)

        for batch in batches:
            for part, _, *data in zip(*(c.to_pylist() for c in batch.columns)):
                if part >= 0:
                    held.append((np.cumsum(_unpacked(data[0], "<u8"), dtype=np.uint64) + edges[part],
                                 _unpacked(data[1], "<u4"), _unpacked(data[2], "<u4")))
                    continue
                if facts:
                    yield finish()
                facts = data[:2]
        if facts:
            yield finish()

    # Names and sizes are spread by their chunk's number, not sent to one task.
    return _links(classes.select("rep", "body").mapInArrow(tidy(deal), schema).withColumn(
        "_to", F.expr("if(slice < 0, -1 - chunk, slice)")).repartition(tasks, "_to").sortWithinPartitions(
        "slice").drop("_to").mapInArrow(tidy(count), schema).repartition(tasks, "chunk").sortWithinPartitions(
        "chunk", "slice").mapInArrow(tidy(choose), MARKED), tasks)
