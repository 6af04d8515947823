"""Mixing sources to target weights by hash thresholds.

A source that must give more words than it has is repeated whole; what is then
still missing comes from the documents whose hash lies below a threshold. The
threshold is found from word sums by source and hash bucket: only the bucket in
which the budget runs out is split further. No document is ever sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arrearscope.llm.storage import SPACE, documents, written

#: Each level splits a bucket in 2**BITS; LEVELS of them leave single documents.
BITS, LEVELS = 16, 3


def _targets(rows: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """One row per source: source_size, target.

    Raises the common level until the targets use up all words; a source stops
    at `most` times its size. Sources join one by one in the order in which they
    reach that stop, so the first that does not reach it fixes the level.
    """
    sources = rows.groupBy("_source").agg(F.sum("size").alias("source_size"))
    # One row per source: these windows see the source list, not the documents.
    by_name = Window.orderBy(F.col("_source").isNull(), F.encode("_source", "utf-8"))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    stop = F.col("source_size") * float(most)
    listed = sources.withColumn(
        "weight", F.get(cycle, (F.row_number().over(by_name) - 1) % len(weights))).withColumn(
        "at", stop / F.col("weight"))
    by_stop = Window.orderBy("at", F.encode("_source", "utf-8"))
    filled = by_stop.rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy()
    level = (F.sum("source_size").over(everyone) - F.coalesce(F.sum(stop).over(filled), F.lit(0.0))) / (
        F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(filled), F.lit(0.0)))
    fits = F.when(F.col("_level") <= F.col("at"), F.struct("_turn", "_level"))
    return (listed.withColumn("_level", level).withColumn("_turn", F.row_number().over(by_stop))
            .withColumn("_level", F.min(fits).over(everyone)["_level"])
            .select("_source", "source_size",
                    F.least(stop, F.col("weight") * F.coalesce("_level", F.col("at"))).alias("target")))


def _thresholds(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Add to each source: whole (full repeats) and below (hashes taken once more).

    Per level, the nested buckets that fit the remaining budget are taken and
    the first that does not is refined. The last one, a document or equals in
    hash, is taken if that comes nearer to the target.
    """
    size = F.greatest(F.col("source_size"), F.lit(1))
    state = written(targets.withColumn("whole", F.floor(F.col("target") / size)).withColumn(
        "left", F.col("target") - F.col("whole") * size).withColumn("below", F.lit(0).cast("long")), "mix-levels")
    for level in range(LEVELS):
        shift = BITS * (LEVELS - 1 - level)
        inside = rows.join(state, rows["_source"].eqNullSafe(state["_source"])).where(
            F.shiftright("hash", shift + BITS) == F.shiftright("below", shift + BITS))
        sums = inside.groupBy(state["_source"], F.shiftright("hash", shift).alias("bucket")).agg(
            F.sum("size").alias("size"), F.first("left").alias("left"))
        upto = F.sum("size").over(Window.partitionBy("_source").orderBy("bucket"))
        over = sums.withColumn("upto", upto).where(F.col("upto") > F.col("left")).groupBy("_source").agg(
            F.min(F.struct("bucket", F.col("upto") - F.col("size"), "size")).alias("at")).select(
            F.col("_source").alias("_of"), F.col("at.bucket").alias("bucket"), F.col("at.col2").alias("taken"),
            F.col("at.size").alias("next"))
        found = state.join(over, state["_source"].eqNullSafe(over["_of"]), "left")
        rest = F.col("left") - F.coalesce("taken", F.lit(0))
        below = F.shiftleft("bucket", shift)
        if level == LEVELS - 1:
            below = below + F.when(2 * rest > F.col("next"), F.lit(1)).otherwise(F.lit(0))
        # Without an overfull bucket the rounding of sums left a trace: all are taken.
        end = F.when(F.col("left") > 0, F.lit(1 << (BITS * LEVELS)).cast("long")).otherwise(F.col("below"))
        state = written(found.select("_source", "source_size", "target", "whole", rest.alias("left"),
                                     F.coalesce(below, end).alias("below")), "mix-levels")
    return state


def _hash(doc_id: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(doc_id), 64 - BITS * LEVELS)


def _limits(rows: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """Per source (_of): source_size, target, whole and below."""
    return _thresholds(rows.select("_source", "size", "hash"), _targets(rows, weights, most)).withColumnRenamed(
        "_source", "_of")


def _sizes(docs: DataFrame, text: str, source: str, doc_id: str, *others: Column) -> DataFrame:
    words = F.size(F.split(F.concat(F.lit(" "), F.coalesce(F.col(text), F.lit("")), F.lit(" ")), SPACE + "+")) - 2
    return written(docs.select(*others, words.cast("long").alias("size"), F.col(source).cast("string").alias("_source"),
                               _hash(doc_id).alias("hash")), "document-sizes")


COPIES = "whole + cast(hash < below as bigint)"


def mix_sources(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """All rows of `docs`, text replaced by: size, source_size, target, taken and copies.

    A document's size is its number of words (null text: 0). Sources take the
    `weights` in turn, by code point with null last, and share all words of the
    corpus, none above `most` times its own. taken is copies times size: how
    often the mix repeats the document. Ids decide by their hash, so reruns
    agree, and rows that repeat an id share its fate.
    """
    facts = ("size", "source_size", "target", "taken", "copies")
    others = [c for c in docs.columns if c != text and c not in facts]
    # The other columns travel in a struct of their own, so that none clashes with the names used here.
    rows = _sizes(docs, text, source, doc_id, F.struct(*others).alias("_rest"))
    limits = _limits(rows, weights, most)
    return rows.join(limits, rows["_source"].eqNullSafe(limits["_of"])).withColumn("copies", F.expr(COPIES)).withColumn(
        "taken", F.col("copies") * F.col("size")).select("_rest.*", *facts)


def take_mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
             weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """The mix itself: each row of `docs` as often as `mix_sources` takes it, or not at all."""
    limits = _limits(_sizes(docs, text, source, doc_id), weights, most)
    hashed = docs.select(F.struct(*docs.columns).alias("_row"), F.col(source).cast("string").alias("_source"),
                         _hash(doc_id).alias("hash"))
    return hashed.join(limits, hashed["_source"].eqNullSafe(limits["_of"])).select(
        "_row", F.explode(F.array_repeat(F.lit(0), F.expr(COPIES).cast("int")))).select("_row.*")


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words the training mix takes from every document of the corpus."""
    return mix_sources(documents(spark, base_dir).select("doc_id", "text", "source")).drop("source", "copies")
