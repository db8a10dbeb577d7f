"""Exact duplicates: every text's digest, and the document that stays for it."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.llm.arrays import binary_column, runs, text_bytes
from lakeward.llm.cuckoo import DigestIndex
from lakeward.session import cut_lineage, lake_table

NO_ID = -(1 << 63)
LIVE_SCHEMA = "digest binary, keep_id long, group_size long"


def _columns(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct digests of a batch with their largest id and their number of rows."""
    digests = text_bytes(batch.column("digest"))[0].view(np.uint64).reshape(-1, 4)
    ids, sizes = batch.column("keep_id").to_numpy(), batch.column("group_size").to_numpy()
    order = np.lexsort((ids, *digests.T))
    cut = runs(*digests[order].T)
    if len(cut) == 1:
        return digests, ids, sizes
    return digests[order][cut[:-1]], ids[order][cut[1:] - 1], np.add.reduceat(sizes[order], cut[:-1])


def _batch(digests: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> pa.RecordBatch:
    data = np.ascontiguousarray(digests).view(np.uint8).ravel()
    return pa.RecordBatch.from_arrays([binary_column(data, np.arange(len(ids) + 1) * 32), pa.array(ids), pa.array(sizes)], ["digest", "keep_id", "group_size"])


def _combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield _batch(*_columns(batch))


def _live(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One partition's digests: a copy with a larger id takes the place of the live one."""
    index = DigestIndex()
    keep, size = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        digests, ids, sizes = _columns(batch)
        old = index.find(digests)
        hit = old >= 0
        stays = hit.copy()
        stays[hit] = keep[old[hit]] >= ids[hit]
        size[old[stays]] += sizes[stays]
        moved = hit & ~stays
        sizes[moved] += size[old[moved]]
        index.delete(old[moved])
        index.insert(digests[~stays])
        keep, size = np.append(keep, ids[~stays]), np.append(size, sizes[~stays])
    yield _batch(index.digests[index.live], keep[index.live], size[index.live])


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """For every row: doc_id, keep_id, group_size, kept and text_sha256.

    Texts are equal when all their characters are; null counts as empty.  Of equal texts
    the row with the largest doc_id stays; rows that repeat that doc_id all count as
    kept, and a row without a doc_id stays only when no copy has one.
    """
    text = F.coalesce("text", F.lit(""))
    digests = cut_lineage(docs.select("doc_id", F.unhex(F.sha2(text, 256)).alias("digest")), "digests")
    rows = digests.select("digest", F.coalesce("doc_id", F.lit(NO_ID)).alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    live = rows.mapInArrow(_combine, LIVE_SCHEMA).repartition("digest").mapInArrow(_live, LIVE_SCHEMA)
    live = live.withColumn("keep_id", F.when(F.col("keep_id") != NO_ID, F.col("keep_id")))
    return digests.join(live, "digest").select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the copy of its text that stays and the number of copies."""
    return exact_duplicates(lake_table(spark, root, "documents"))
