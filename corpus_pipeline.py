"""Turn raw documents into a token file: filter, deduplicate, decontaminate, mix, encode.

Each stage takes (spark, docs, folder of the lake tables) and returns a DataFrame that is
written and read again before the next stage.  All but the last keep the columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.llm import contamination, mixing, simhash, tokens, toxicity
from lakeward.llm.columns import free_name
from lakeward.session import cut_lineage, lake_table, work_dir


def without_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose toxicity stays below the threshold of their language."""
    return toxicity.drop_toxic(docs, toxicity.fit(docs, lake_table(spark, root, "labels")))


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` written once with a key per row, as a doc_id can be missing or repeated, and the key's name."""
    key = free_name(docs, "row_key")
    return cut_lineage(docs.withColumn(key, F.monotonically_increasing_id()), "keyed"), key


def without_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each group of near duplicates, one row: the one with the smallest doc_id, or any if none has a doc_id."""
    keyed, key = _keyed(docs)
    groups = simhash.near_duplicate_groups(keyed.select(F.col(key).alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias(key), "component_id").join(keyed.select(key, "doc_id"), key)
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", key)).alias("first"))
    return keyed.join(first.select(f"first.{key}"), key, "left_semi").drop(key)


def without_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that don't consist of benchmark passages to a twentieth or more."""
    keyed, key = _keyed(docs)
    found = contamination.contamination(keyed.select(F.col(key).alias("doc_id"), "text"), lake_table(spark, root, "benchmark"))
    return keyed.join(found.where("contaminated").select(F.col("doc_id").alias(key)), key, "left_anti").drop(key)


def mixed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target weights."""
    return mixing.mixed_documents(docs)


def encoded(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token files of all documents, described per document."""
    return tokens.token_digests(docs, work_dir(spark, "tokens"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_copies),
    ("benchmark decontamination", without_benchmarks),
    ("source mixing", mixed),
    ("token files", encoded),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the lake's documents; each stage's result is written before the next one starts."""
    docs = lake_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
