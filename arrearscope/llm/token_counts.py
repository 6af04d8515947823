"""Token counts by byte-pair merging, without emitting tokens.

A text starts as a linked list of its characters. The adjacent pair whose union
ranks first in the vocabulary is popped from a heap and merged until no pair is
left; the count is the initial number of symbols less the number of merges.
"""

from __future__ import annotations

import functools
import heapq
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrearscope.llm.storage import documents

BLANK = "▁"
#: Chunks whose counts a worker remembers; beyond it, it starts afresh.
REMEMBERED = 1_000_000


class MergeCounter(dict):
    """Counts of text chunks under a byte-pair vocabulary with byte fallback.

    `ranks` maps each piece of two or more characters to its merge order, `known`
    holds the single characters with a piece of their own; any other character
    costs one token per UTF-8 byte. Maps chunk to count and fills itself.
    """

    def __init__(self, ranks: dict[str, float], known: set[str]):
        super().__init__()
        self.ranks, self.known = ranks, known
        #: Characters side by side in some piece; merges never cross any other border.
        self.bound = {piece[i:i + 2] for piece in ranks for i in range(len(piece) - 1)}
        first = "" if any(BLANK in piece.lstrip(BLANK) for piece in ranks) else BLANK
        lines = "" if any("\n" in pair for pair in self.bound) else "\n"
        self.chunks = re.compile(f"{first}*[^{first}{lines}]+|{first}+|{lines}" if first and lines else "(?s:.+)").findall

    def count(self, text: str) -> int:
        """Tokens of a normalised text."""
        if len(self) > REMEMBERED:
            self.clear()
        return sum(map(self.__getitem__, self.chunks(text)))

    def __missing__(self, chunk: str) -> int:
        cuts = [i for i in range(1, len(chunk)) if chunk[i - 1:i + 1] not in self.bound]
        if cuts:
            n = sum(self[chunk[i:j]] for i, j in zip([0, *cuts], [*cuts, len(chunk)]))
        else:
            n = self._merge(chunk)
        self[chunk] = n
        return n

    def _merge(self, chunk: str) -> int:
        ranks, symbols, end = self.ranks, list(chunk), len(chunk)
        total = end if self.known.issuperset(chunk) else sum(
            1 if c in self.known else len(c.encode()) for c in chunk)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        # Entries: rank, position of the left symbol, union.
        heap = [(ranks[union], i, union) for i in range(end - 1) if (union := chunk[i:i + 2]) in ranks]
        heapq.heapify(heap)
        while heap:
            _, i, union = heapq.heappop(heap)
            left, j = symbols[i], after[i]
            # A pair is stale once either side has merged with another neighbour.
            if left is None or j >= end or left + symbols[j] != union:
                continue
            symbols[i], symbols[j] = union, None
            after[i] = k = after[j]
            total -= 1
            if (h := before[i]) >= 0 and (wider := symbols[h] + union) in ranks:
                heapq.heappush(heap, (ranks[wider], h, wider))
            if k < end:
                before[k] = i
                if (wider := union + symbols[k]) in ranks:
                    heapq.heappush(heap, (ranks[wider], i, wider))
        return total


@functools.lru_cache(maxsize=1)
def load_counter(model_file: str) -> tuple[MergeCounter, object]:
    """The counter of a .model vocabulary, and its own text normaliser.

    Kept for later tasks of the same worker, with all chunks counted so far.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [i for i in range(len(model))
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    if not any(model.is_byte(i) for i in range(len(model))):
        raise ValueError(f"{model_file} has no byte pieces; unknown characters would have no defined count")
    ranks = {model.id_to_piece(i): -model.get_score(i) for i in pieces if len(model.id_to_piece(i)) > 1}
    return MergeCounter(ranks, {model.id_to_piece(i) for i in pieces if len(model.id_to_piece(i)) == 1}), \
        model.normalize


def count_tokens(docs: DataFrame, model_file: str, text: str = "text", limit: int = 4096) -> DataFrame:
    """All rows of `docs`, text replaced by: n_bytes (UTF-8), n_tokens, over_limit.

    `model_file` must be readable on every executor. Null and empty texts have no
    tokens. Rows are counted one by one, so ids may repeat or be null.
    """
    others = [c for c in docs.columns if c not in (text, "n_bytes", "n_tokens", "over_limit")]

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter, normalise = load_counter(model_file)
        for texts in batches:
            yield pa.array([counter.count(normalise(t)) if t else 0 for t in texts.to_pylist()], pa.int64())

    counted = F.arrow_udf(count, "long")
    return docs.select(*others, F.octet_length(F.coalesce(text, F.lit(""))).cast("long").alias("n_bytes"),
                       counted(F.col(text)).alias("n_tokens")).withColumn("over_limit", F.col("n_tokens") > limit)


def document_tokens(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document of the corpus, and whether it exceeds a 4,096-token context."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(documents(spark, base_dir).select("doc_id", "text"), os.path.join(folder, "piece_bpe_32k.model"))
