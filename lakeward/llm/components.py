"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.session import cut_lineage


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a")).toDF("a", "b")
    lowest = both.groupBy("a").agg(F.min("b").alias("low"))
    return both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = down.groupBy("a").agg(F.min("b").alias("low"))
    moved = down.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(lowest).distinct()


def components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node, as (node, component).

    ``links`` has two integer columns; direction, repeats and links from a node to itself
    don't matter.  Nodes without a link to another node are not listed.  Each step is written
    to the session's shared folder, and only its row count and checksum reach the driver.
    """
    links = cut_lineage(links.toDF("a", "b").where("a != b").distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.toDF("node", "component")
        before = state
        links = cut_lineage(_small_star(_large_star(links)), "links")
