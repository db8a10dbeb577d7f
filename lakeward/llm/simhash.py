"""Near-duplicate documents by SimHash: fingerprints, a byte-position index, linked groups.

Two 64-bit fingerprints that differ in at most ``distance`` bits agree in at least
``8 - distance`` of their eight bytes.  Every fingerprint is indexed under each choice of so
many byte positions, which brings every such pair together at least once; the shared bytes
of a pair are then tallied and its differing bits counted.  Copies with one fingerprint take
part once, and a posting with many fingerprints yields only the links that connect it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.llm import arrays
from lakeward.llm.components import components
from lakeward.session import cut_lineage, lake_table, small_batches

SEED = 42
SMALL_POSTING = 16
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def _fingerprints(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh64_intdigest
        for batch in arrays.chunks(batches, limit=1 << 19):
            data, offsets = arrays.text_bytes(batch.column("text"))
            starts, ends, first = arrays.word_spans(data, offsets)
            # All words again, each followed by one space.
            joined, at = arrays.gather(np.append(LOWER[data], np.uint8(32)), starts, ends - starts + 1)
            joined[at[1:] - 1] = 32
            counts = np.diff(first)
            shingles = np.where(counts > 0, np.maximum(counts - words + 1, 1), 0)
            rows = np.flatnonzero(shingles)
            offset = np.append(0, np.cumsum(shingles[rows]))
            begin = np.arange(offset[-1]) + np.repeat(first[:-1][rows] - offset[:-1], shingles[rows])
            end = begin + np.repeat(np.minimum(counts[rows], words), shingles[rows])
            text = joined.tobytes()
            hashes = np.fromiter((digest(text[a:b], SEED) for a, b in zip(at[begin].tolist(), (at[end] - 1).tolist())), np.uint64, len(begin))
            out = np.zeros(len(counts), np.uint64)
            bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
            for row, a, b in zip(rows, offset[:-1], offset[1:]):
                out[row] = np.packbits(2 * np.count_nonzero(bits[a:b], axis=0) > b - a).view(np.uint64)[0]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(out.view(np.int64))], ["doc_id", "fingerprint"])

    return run


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """SimHash of each text over its shingles of ``words`` words, repeats included.

    A-Z count as lower case; a shingle's hash is XXH64 with seed 42; a bit is set when
    it is set in over half of the hashes.  A shorter text is one shingle; a text without
    words, or a null one, gets fingerprint zero.
    """
    small_batches(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(_fingerprints(words), "doc_id long, fingerprint long")


def _near(a: np.ndarray, b: np.ndarray, distance: int) -> np.ndarray:
    differ = a ^ b
    shared = 8 - np.count_nonzero(differ.view(np.uint8).reshape(-1, 8), axis=1)
    near = shared >= 8 - distance
    near[near] = np.bitwise_count(differ[near]) <= distance
    return near


def _connect(prints: np.ndarray, nodes: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what is near within one posting: each row is reached once."""
    left, queue = np.arange(len(prints)), []
    while len(left):
        if not queue:
            queue, left = [left[0]], left[1:]
        at = queue.pop()
        near = np.bitwise_count(prints[left] ^ prints[at]) <= distance
        found, left = left[near], left[~near]
        queue.extend(found)
        yield np.full(len(found), nodes[at]), nodes[found]


def _links(distance: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [[b.column(c).to_numpy() for c in ("key", "node", "fingerprint")] for b in batches if b.num_rows]
        if not parts:
            return
        key, node, prints = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(key, kind="stable")
        key, node, prints = key[order], node[order], prints[order].view(np.uint64)
        cut = arrays.runs(key)
        size = np.repeat(np.diff(cut), np.diff(cut))
        found = [(node[:0], node[:0])]
        for step in range(1, SMALL_POSTING):
            at = np.flatnonzero((key[step:] == key[:-step]) & (size[step:] <= SMALL_POSTING))
            at = at[_near(prints[at], prints[at + step], distance)]
            found.append((node[at], node[at + step]))
        for a, b in zip(cut[:-1], cut[1:]):
            if b - a > SMALL_POSTING:
                found.extend(_connect(prints[a:b], node[a:b], distance))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["a", "b"])

    return run


def near_duplicate_groups(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """Fingerprint and group of every document: doc_id, fingerprint (long), component_id.

    Documents link when their fingerprints differ in at most ``distance`` bits; component_id
    is the smallest doc_id reachable over links, the document's own included.  One row per
    input row; rows without a doc_id never name a group.
    """
    prints = cut_lineage(fingerprints(docs, words), "fingerprints")
    nodes = cut_lineage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "nodes")
    masks = [sum(0xFF << 8 * i for i in kept) for kept in combinations(range(8), 8 - distance)]
    keys = F.explode_outer(F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m - (m >> 63 << 64)))) for i, m in enumerate(masks)]))
    postings = nodes.where("node is not null").select(keys.alias("key"), "node", "fingerprint")
    links = postings.repartition("key").mapInArrow(_links(distance), "a long, b long")
    named = nodes.join(components(links), "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its SimHash fingerprint in hex and the smallest doc_id of its near-duplicate group."""
    groups = near_duplicate_groups(lake_table(spark, root, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
