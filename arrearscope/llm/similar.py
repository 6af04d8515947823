"""Near-duplicate documents: an exact join on the Jaccard similarity of word n-grams.

Two similar documents share most of their n-grams, so a document most of whose
n-grams are unique in the corpus has no partner; counting the repeated ones
rules out nearly all documents. The others are split into groups by the rarest
n-grams that they share, and each group is searched by T-occurrence: short
inverted lists are merged, long ones only probed for documents that can still
reach the overlap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrearscope.llm.components import connected
from arrearscope.llm.overlaps import may_link, set_digests, share_rare, with_partners
from arrearscope.llm.passages import LAST, numbered
from arrearscope.llm.storage import documents, join_salted, sent_if_few, written
from arrearscope.llm.windows import Words, chunks, run_hashes, tidy

#: Documents of one group that a task compares at once; larger groups are compared in pairs of blocks.
BLOCK = 4096
#: Larger groups are looked at more closely before their documents are compared.
LARGE = 500


def shingle_sets(part: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """(doc, hash) of the distinct n-grams of each text, A-Z in lower case.

    A text with fewer words has its whole sequence as one; one without words none.
    """
    words = Words(part, lower=True)
    first, hashes = words.windows(size)
    counts = np.bincount(words.doc, minlength=len(part))
    short = np.flatnonzero((counts > 0) & (counts < size))
    start = (np.cumsum(counts) - counts)[short]
    doc = np.r_[words.doc[first], short]
    hashes = np.r_[hashes, run_hashes(words.hash, start, start + counts[short])]
    order = np.lexsort((hashes, doc))
    doc, hashes = doc[order], hashes[order]
    new = np.r_[True, (doc[1:] != doc[:-1]) | (hashes[1:] != hashes[:-1])][:len(doc)]
    return doc[new], hashes[new]


class OverlapIndex:
    """Inverted lists of document sets, searched for large overlaps."""

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray, percent: int):
        self.sizes, self.percent = sizes, percent
        self.offsets = np.r_[0, np.cumsum([len(s) for s in sets])]
        _, self.tokens = np.unique(np.concatenate(sets), return_inverse=True)
        owners = np.repeat(np.arange(len(sets)), np.diff(self.offsets))
        self.lists = owners[np.argsort(self.tokens, kind="stable")]
        self.ends = np.r_[0, np.cumsum(np.bincount(self.tokens))]

    def own(self, doc: int) -> np.ndarray:
        return self.tokens[self.offsets[doc]:self.offsets[doc + 1]]

    def _linked(self, doc: int, others: np.ndarray, overlap: np.ndarray) -> np.ndarray:
        union = self.sizes[doc] + self.sizes[others] - overlap
        return others[100 * overlap >= self.percent * union]

    def scan(self, doc: int) -> np.ndarray:
        """Linked documents, by one pass over all sets: cheapest where lists are long."""
        mine = np.zeros(len(self.ends), bool)
        mine[self.own(doc)] = True
        sums = np.r_[0, np.cumsum(mine[self.tokens])]
        return self._linked(doc, np.arange(len(self.sizes)), np.diff(sums[self.offsets]))

    def search(self, doc: int) -> np.ndarray:
        """Linked documents, by merging short lists and probing long ones."""
        tokens = self.own(doc)
        need = -(-self.percent * int(self.sizes[doc]) // 100)
        lengths = self.ends[tokens + 1] - self.ends[tokens]
        order = np.argsort(lengths)
        longest = int(lengths[order[-1]]) if len(order) else 0
        long = min(need - 1, int(need / (0.01 * np.log2(longest + 2) + 1))) if longest > 8 else 0
        short, long_lists = tokens[order[:len(order) - long]], tokens[order[len(order) - long:]]
        if not len(short):
            return short
        found, overlap = np.unique(np.concatenate([self.lists[self.ends[t]:self.ends[t + 1]] for t in short]),
                                   return_counts=True)
        for k, token in enumerate(long_lists):
            able = overlap >= need - (long - k)
            found, overlap = found[able], overlap[able]
            members = self.lists[self.ends[token]:self.ends[token + 1]]
            at = np.minimum(np.searchsorted(members, found), len(members) - 1)
            overlap = overlap + (members[at] == found)
        return self._linked(doc, found, overlap)


def link_sets(sets: list[np.ndarray], sizes: np.ndarray, percent: int) -> np.ndarray:
    """A representative for each set; sets connected by links share it.

    Sets with long lists are first held against whole groups at once. What lies
    in the largest component then needs no search of its own: a link that joins
    two components has an end outside it.
    """
    index = OverlapIndex(sets, sizes, percent)
    root = np.arange(len(sets))

    def join(doc: int, others: np.ndarray) -> None:
        met = np.unique(root[others])
        if len(met) > 1 or (len(met) and met[0] != root[doc]):
            met = np.union1d(met, root[doc])
            root[np.isin(root, met)] = met[0]

    lengths = np.diff(index.ends)
    heavy = np.diff(np.r_[0, np.cumsum(lengths[index.tokens])][index.offsets]) / np.maximum(sizes, 1)
    for _ in range(16):
        largest = np.bincount(root, minlength=len(root)).argmax()
        rest = np.flatnonzero((heavy > 200) & (root == np.arange(len(root))) & (root != largest))
        if not len(rest):
            break
        pivot = rest[heavy[rest].argmax()]
        join(pivot, index.scan(pivot))
        heavy[pivot] = 0
    largest = np.bincount(root, minlength=len(root)).argmax()
    for doc in np.flatnonzero(root != largest):
        join(doc, index.search(doc))
    return root


def group_similar(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5,
                  percent: int = 75) -> DataFrame:
    """All rows of `docs`, text replaced by: n_shingles and component_id.

    Documents link when their sets of distinct word n-grams have a Jaccard
    similarity of `percent` or more; component_id is the smallest id reached by
    links, the own one included. No link is missed. Null and empty texts have no
    n-grams and no links. A null id is larger than all others. Rows that repeat
    an id count as copies of one document.
    """
    texts = numbered(docs, doc_id, text)
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows, common = with_partners(texts, lambda part: shingle_sets(part, size), percent, tasks)
    copies = written(rows.where("digest is not null").groupBy("digest").agg(
        F.min("_id").alias("rep"), F.count("*").alias("_n")), "equal-sets")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, part in chunks(batches):
            doc, hashes = shingle_sets(part, size)
            ends = np.r_[0, np.cumsum(np.bincount(doc, minlength=len(part)))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(set_digests(hashes, ends), pa.binary()),
                 pa.array([hashes[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())],
                ["rep", "digest", "body"])

    # One text of each class is read again; ids may repeat, so the digest tells which.
    chosen = sent_if_few(copies.select(F.col("rep").alias("_id")).distinct(), "chosen-texts")
    classes = written(texts.join(chosen, "_id", "left_semi").mapInArrow(
        tidy(sets), "rep long, digest binary, body binary").join(
        copies.select("rep", "digest"), ["rep", "digest"], "left_semi").dropDuplicates(["rep", "digest"]).select(
        "rep", (F.length("body") / 8).cast("long").alias("n_shingles"), "body"), "shingle-classes")
    groups = written(connected(share_rare(classes, percent, tasks)), "shingle-groups")
    # Chance meetings may chain unlike documents together; strict signatures part them again.
    large = written(groups.groupBy("root").count().where(F.col("count") > LARGE).select("root"), "large-groups")
    again = classes.join(sent_if_few(groups.join(large, "root").select(F.col("node").alias("rep")), "large-groups"),
                         "rep", "left_semi")
    groups = written(groups.join(large, "root", "left_anti").select("node", "root").unionByName(
        connected(may_link(again, percent, common, tasks, spare=1))), "shingle-groups")

    # Groups above BLOCK documents meet block by block, each pair of blocks in a task of its own.
    blocks = groups.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("_blocks"))
    dealt = groups.join(blocks, "root").withColumn("_own", F.pmod(F.xxhash64("node"), F.col("_blocks")).cast("int"))
    meets = F.transform(F.sequence(F.lit(0), F.col("_blocks") - 1), lambda other: F.struct(
        F.least("_own", other).alias("i"), F.greatest("_own", other).alias("j")))
    tasks_of = sent_if_few(dealt.select(F.col("node").alias("rep"), F.explode(meets).alias("_pair"), "root").select(
        "rep", F.xxhash64("root", "_pair").alias("task")), "comparisons")
    compared = classes.join(tasks_of, "rep")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members: dict[int, tuple[np.ndarray, int]] = {}
        for batch in batches:
            for rep, n, body in zip(*(c.to_pylist() for c in batch.select(["rep", "n_shingles", "body"]).columns)):
                members[rep] = (np.frombuffer(body, np.uint64), n)
        if members:
            ids = np.array(sorted(members), np.int64)
            root = link_sets([members[i][0] for i in ids.tolist()], np.array([members[i][1] for i in ids.tolist()]),
                             percent)
            least = np.full(len(ids), LAST)
            np.minimum.at(least, root, ids)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(least[root])], ["a", "b"])

    links = compared.repartition(tasks, "task").mapInArrow(tidy(link), "a long, b long")
    merged = copies.join(
        connected(links), F.col("rep") == F.col("node"), "left").where("_n > 1 or root is not null").select(
        "digest", F.coalesce("root", "rep").alias("root"))

    found = join_salted(rows.select("_id", "n_shingles", "digest"), merged, "digest", F.col("_id")).select(
        "_id", "n_shingles", F.coalesce("root", "_id").alias("component_id"))
    others = [c for c in docs.columns if c not in (text, "n_shingles", "component_id")]
    if others == [doc_id]:
        return found.select(F.when(F.col("_id") != LAST, F.col("_id")).alias(doc_id), "n_shingles",
                            F.when(F.col("component_id") != LAST, F.col("component_id")).alias("component_id"))
    named = docs.select(F.struct(*others).alias("_rest"),
                        F.coalesce(F.col(doc_id).cast("long"), F.lit(LAST)).alias("_id"))
    return named.join(found.dropDuplicates(["_id"]), "_id", "left").select(
        "_rest.*", "n_shingles", F.when(F.col("component_id") != LAST, F.col("component_id")).alias("component_id"))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Component of near-duplicates of every document of the corpus."""
    return group_similar(documents(spark, base_dir).select("doc_id", "text"))
