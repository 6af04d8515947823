"""From raw documents to packed training sequences, one written stage after another."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrearscope.llm.exact import mark_copies
from arrearscope.llm.mixing import take_mix
from arrearscope.llm.outliers import reject_outliers
from arrearscope.llm.packing import pack_documents
from arrearscope.llm.similar import group_similar
from arrearscope.llm.storage import documents, numbered_rows, sent_if_few, written


def _without(numbered: DataFrame, dropped: DataFrame) -> DataFrame:
    """`numbered` without the rows of `dropped`, and without the numbers.

    The row numbers are sent to the documents, instead of moving all texts.
    """
    return numbered.join(sent_if_few(dropped.select("_number"), "dropped-rows"), "_number", "left_anti").drop("_number")


def quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that pass the base rules and are no outliers of their language and source."""
    rows = numbered_rows(docs)
    return _without(rows, reject_outliers(rows.select("_number", "text", "lang", "source")).where("not kept"))


def exact_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    rows = numbered_rows(docs)
    return _without(rows, mark_copies(rows.select("_number", "doc_id", "text")).where("not kept"))


def near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document, that with the smallest id (null last), of each group of similar texts."""
    rows = numbered_rows(docs)
    groups = written(group_similar(rows.select("_number", "text"), "_number"), "similar-rows")
    shared = written(groups.where("_number != component_id").select("component_id").distinct(), "shared-components")
    members = groups.join(shared, "component_id").join(rows.select("_number", "doc_id"), "_number")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_number")
    kept = members.groupBy("component_id").agg(F.min(order).getField("_number").alias("_number"))
    return _without(rows, members.join(kept, "_number", "left_anti"))


def source_mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it; up to three times."""
    return take_mix(docs)


def packed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 1,024 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("source mix", source_mix),
    ("packing", packed),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents below `base_dir`, each written and read again."""
    docs = documents(spark, base_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
