"""Locate corrupted archive records by comparing hash trees of two replicas.

Each record is hashed; every 64 neighbouring nodes, in offset order, are hashed again into
one node of the next level.  Replicas are compared from the top, and only the children of
nodes that differ are looked at, down to the records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.session import cut_lineage

BITS = 6


def hash_tree(records: DataFrame) -> list[DataFrame]:
    """Levels of (node, hash) over ``records`` (offset, payload), records first.

    A null payload differs from an empty one; rows without an offset are left out.  Rows that
    share an offset are hashed together by adding up pieces of their payloads' hashes, so any
    number of them is summed before the shuffle and their order doesn't matter.
    """
    digest = F.coalesce(F.sha2(F.col("payload").cast("binary"), 256), F.sha2(F.lit("null"), 224))
    pieces = [F.sum(F.conv(F.substring(digest, start, 14), 16, 10).cast("decimal(20,0)")) for start in (1, 15, 29, 43)]
    leaf = F.sha2(F.concat_ws(":", F.count(F.lit(1)), *pieces), 256)
    leaves = records.where("offset is not null").groupBy(F.col("offset").alias("node")).agg(leaf.alias("hash"))
    levels = [cut_lineage(leaves, "hashes")]
    widest = levels[0].agg(F.max(F.abs("node"))).first()[0] or 0
    while widest:
        child = F.concat_ws(":", F.col("node").cast("string"), "hash")
        children = F.array_join(F.array_sort(F.collect_list(child)), ",")
        up = levels[-1].groupBy(F.shiftright("node", BITS).alias("node")).agg(F.sha2(children, 256).alias("hash"))
        levels.append(cut_lineage(up, "hashes"))
        widest >>= BITS
    return levels


def differing_records(first: DataFrame, second: DataFrame) -> DataFrame:
    """Offsets at which two replicas differ, with both hashes; a missing record has a null hash."""
    trees = [hash_tree(first), hash_tree(second)]
    suspects = None
    for level in range(max(map(len, trees)) - 1, -1, -1):
        a, b = (t[level] if level < len(t) else t[-1].limit(0) for t in trees)
        if suspects is not None and level < min(map(len, trees)):
            parent = suspects.select(F.col("node").alias("parent"))
            a, b = (x.join(parent, F.shiftright("node", BITS) == F.col("parent"), "left_semi") for x in (a, b))
        both = a.withColumnRenamed("hash", "first_hash").join(b.withColumnRenamed("hash", "second_hash"), "node", "full")
        suspects = both.where(~F.col("first_hash").eqNullSafe(F.col("second_hash")))
        if level >= min(map(len, trees)):
            suspects = None
    return suspects.withColumnRenamed("node", "offset")
