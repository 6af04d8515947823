"""Packing documents into training sequences by bin completion.

Sequences have a fixed capacity, so documents matter only by their length: the
plan is made on the number of pieces of each length, a table of at most
`capacity` rows, and then dealt out to all pieces in parallel.
"""

from __future__ import annotations

import functools
import json
import os
import zlib
from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from arrearscope.llm.storage import documents, written

#: How byte-level vocabularies cut a text before they merge bytes.
BYTE_LEVEL = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Ranks within a length are counted in this many parts, so that a common length fits many tasks.
PARTS = 64


def _fillings(room: int, left: dict[int, int], work: int = 1500) -> list[tuple[int, tuple[int, ...]]]:
    """Undominated ways to fill `room`, as (waste, lengths), least waste first.

    No filling leaves room for another piece, and once a perfect one is found
    the search ends: nothing dominates it.
    """
    if left.get(room):
        return [(0, (room,))]
    sizes = sorted((s for s, n in left.items() if n and s <= room), reverse=True)
    found: dict[int, tuple[int, ...]] = {}

    def extend(room: int, start: int, chosen: tuple[int, ...]) -> bool:
        nonlocal work
        full = True
        for k in range(start, len(sizes)):
            size = sizes[k]
            if size > room or left[size] <= chosen.count(size):
                continue
            full, work = False, work - 1
            rest = room - size
            if rest == 0:
                found[0] = (*chosen, size)
                return True
            if rest <= size and left.get(rest, 0) > (*chosen, size).count(rest):
                found[0] = (*chosen, size, rest)
                return True
            if len(chosen) < 6 and extend(rest, k, (*chosen, size)):
                return True
            if work < 0:
                break
        if full:
            found.setdefault(room, chosen)
        return False

    extend(room, 0, ())
    return sorted(found.items())[:4] or [(room, ())]


def _best_fit(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """First incumbent: fill each sequence with the largest pieces that still fit."""
    left, plan = dict(counts), []
    sizes = sorted(left, reverse=True)
    for largest in sizes:
        while left[largest]:
            room, chosen = capacity, []
            for size in sizes:
                take = min(left[size], room // size) if size <= largest else 0
                chosen += [size] * take
                room -= size * take
            times = min(left[s] // chosen.count(s) for s in set(chosen))
            for s in chosen:
                left[s] -= times
            plan.append((tuple(chosen), times))
    return plan


def pack_lengths(counts: dict[int, int], capacity: int, nodes: int = 20_000) -> list[tuple[tuple[int, ...], int]]:
    """Sequences for `counts` pieces of each length, as (lengths, times).

    Depth-first branch and bound: each step completes the sequence around the
    largest piece left, as often as the counts allow. A branch ends when the
    waste so far rules out fewer sequences than the best plan has. The search
    ends at the lower bound, or after `nodes` steps with the best plan found.
    """
    left = {s: n for s, n in counts.items() if n > 0}
    total = sum(s * n for s, n in left.items())
    best = _best_fit(left, capacity)
    fewest = sum(times for _, times in best)
    plan: list[tuple[tuple[int, ...], int]] = []
    options: list[list[tuple[int, tuple[int, ...]]]] = []
    waste = 0

    def undo() -> int:
        lengths, times = plan.pop()
        for s in lengths:
            left[s] += times
        return times * (capacity - sum(lengths))

    while fewest > ceil(total / capacity) and nodes > 0:
        nodes -= 1
        largest = max((s for s, n in left.items() if n), default=0)
        used = sum(times for _, times in plan) if not largest else 0
        if not largest and used < fewest:
            best, fewest = list(plan), used
        if largest and ceil((total + waste) / capacity) < fewest:
            left[largest] -= 1
            options.append([(w, (largest, *rest)) for w, rest in _fillings(capacity - largest, left)][::-1])
            left[largest] += 1
        else:
            while plan and not options[-1]:
                options.pop()
                waste -= undo()
            if not plan:
                break
            waste -= undo()
        if not options[-1]:
            break
        _, lengths = options[-1].pop()
        times = min(left[s] // lengths.count(s) for s in set(lengths))
        for s in lengths:
            left[s] -= times
        plan.append((lengths, times))
        waste += times * (capacity - sum(lengths))
    return best


def _fast_encoding(tokenizer_file: str) -> tiktoken.Encoding | None:
    """The vocabulary as tiktoken reads it, or null if it is none that tiktoken can run.

    That needs byte-level merges whose ids rise in the order of the merges.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        settings = json.load(file)
    model, cut, added = settings["model"], settings["pre_tokenizer"] or {}, settings["added_tokens"]
    if (settings["normalizer"] or model["type"] != "BPE" or model.get("ignore_merges") or cut.get("type") != "ByteLevel"
            or cut["add_prefix_space"] or not cut.get("use_regex", True)
            or any(token["single_word"] or token["lstrip"] or token["rstrip"] for token in added)):
        return None
    # Such files write each byte as a character: printable ones as themselves, the others from 256 on.
    shown = [b for b in range(256) if chr(b).isprintable() and b != 32]
    hidden = [b for b in range(256) if b not in shown]
    value = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    pairs = ["".join(pair.split(" ") if isinstance(pair, str) else pair) for pair in model["merges"]]
    ids = [model["vocab"][token] for token in (*value, *pairs) if token in model["vocab"]]
    merged = ids[len(value):]
    if len(ids) != len(value) + len(pairs) or merged != sorted(set(merged)):
        return None
    ranks = {bytes(value[c] for c in token): i for token, i in zip((*value, *pairs), ids)}
    return tiktoken.Encoding(os.path.basename(tokenizer_file), pat_str=BYTE_LEVEL, mergeable_ranks=ranks,
                             special_tokens={token["content"]: token["id"] for token in added})


class TextEncoder:
    """Token ids of texts for a vocabulary file of the tokenizers library, as packed 32-bit numbers.

    tiktoken gives the same ids in a third of the time, and needs no memory of
    earlier texts. It gives up on millions of blanks in a row; those texts, and
    vocabularies it can't run, go to the tokenizers library.
    """

    def __init__(self, tokenizer_file: str):
        self.fast = _fast_encoding(tokenizer_file)
        self.complete = functools.cache(lambda: Tokenizer.from_file(tokenizer_file))

    def encode(self, text: str | None) -> bytes:
        """Ids of `text`; null texts have none."""
        if self.fast:
            try:
                return self.fast.encode_to_numpy(text or "", allowed_special="all").astype("<u4").tobytes()
            except ValueError:
                pass
        return np.array(self.complete().encode(text or "", add_special_tokens=False).ids, "<u4").tobytes()


@functools.lru_cache(maxsize=1)
def _encoder(tokenizer_file: str) -> TextEncoder:
    # A task has one core; the library would start a thread for each of the machine's.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(tokenizer_file)


def cut_documents(docs: DataFrame, tokenizer_file: str, doc_id: str, text: str, capacity: int,
                  end: int) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32.

    Only documents over `capacity` tokens are cut; their first piece is the short one.
    """
    kind = docs.schema[doc_id].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, last = _encoder(tokenizer_file), np.array([end], "<u4").tobytes()
        for batch in batches:
            owner, rows = [], []
            for i, text in enumerate(batch.column(1)):
                ids = encoder.encode(text.as_py()) + last
                size, at, piece = len(ids) // 4, 0, 0
                while at < size:
                    stop = at + ((size - at) % capacity or capacity)
                    owner.append(i)
                    rows.append((piece, at, stop - at, zlib.crc32(ids[4 * at:4 * stop])))
                    at, piece = stop, piece + 1
            columns = np.array(rows, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner, pa.int32())), pa.array(columns[0].astype(np.int32)),
                 *map(pa.array, columns[1:])], [doc_id, "piece", "start", "length", "ids_crc32"])

    return docs.select(doc_id, text).mapInArrow(
        cut, f"`{doc_id}` {kind}, piece int, start long, length long, ids_crc32 long")


def _slots(plan: list[tuple[tuple[int, ...], int]]) -> dict[int, tuple[np.ndarray, ...]]:
    """Per length: first rank, sequence and offset of each run of places in the plan."""
    runs: dict[int, list[tuple[int, int, int]]] = {}
    taken: dict[int, int] = {}
    sequence = 0
    for lengths, times in plan:
        offset = 0
        for size in lengths:
            runs.setdefault(size, []).append((taken.get(size, 0), sequence, offset))
            taken[size] = taken.get(size, 0) + times
            offset += size
        sequence += times
    return {size: tuple(np.array(rows, np.int64).T) for size, rows in runs.items()}


def pack_documents(docs: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text",
                   capacity: int = 1024, end: int = 2) -> DataFrame:
    """Place every token of `docs`: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    Each document ends with the id `end`, so null and empty texts are one token.
    Documents over `capacity` tokens are cut, all others stay whole. Sequences
    have no gaps. `tokenizer_file` must be readable on every executor. Rows that
    repeat an id are packed one by one; an empty table gives no rows.
    """
    pieces = written(cut_documents(docs, tokenizer_file, doc_id, text, capacity, end)
                     .withColumn("_row", F.monotonically_increasing_id()), "document-pieces")
    short = pieces.where(F.col("length") < capacity).withColumn(
        "_part", F.pmod(F.xxhash64("_row"), F.lit(PARTS)).cast("int"))
    sizes = written(short.groupBy("length", "_part").count(), "piece-lengths")
    counts = {int(r["length"]): int(r["n"]) for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = pack_lengths(counts, capacity)
    slots = _slots(plan)
    sequences = sum(times for _, times in plan)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(length), 2), np.int64)
        for size, rows in length.groupby(length).indices.items():
            first, sequence, offset = slots[size]
            ranks = rank.to_numpy()[rows]
            run = np.searchsorted(first, ranks, side="right") - 1
            out[rows, 0], out[rows, 1] = sequence[run] + ranks - first[run], offset[run]
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    before = sizes.select("length", "_part", (F.sum("count").over(
        Window.partitionBy("length").orderBy("_part")) - F.col("count")).alias("_before"))
    # At most capacity * PARTS rows, whatever the corpus.
    ranked = short.withColumn("_rank", F.row_number().over(
        Window.partitionBy("length", "_part").orderBy("_row")) - 1).join(F.broadcast(before), ["length", "_part"])
    facts = [doc_id, "piece", "start", "length", "ids_crc32"]
    packed = ranked.select(*facts, place("length", F.col("_rank") + F.col("_before")).alias("_at"))
    whole = pieces.where(F.col("length") == capacity).select(
        *facts, (F.lit(sequences) + F.col("_row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return packed.select(*facts, "_at.sequence_id", "_at.offset").unionByName(whole)


def training_sequences(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every token of the corpus goes in training sequences of 1,024 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(documents(spark, base_dir), os.path.join(folder, "byte_bpe_50k.json"))
