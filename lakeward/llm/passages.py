"""Remove passages that repeat across documents: hashed word windows, merged into intervals.

Every window of ``window`` consecutive words gets two independent Rabin-Karp hashes of 64 bits.
Consecutive windows that share an anchor (the smallest hash of a half-window inside them) travel
as one row, keyed by the anchor, so all copies of a window meet in one partition, where
equal hashes are counted.  Anchors are counted first, and only runs whose anchor repeats travel.
Runs of windows already seen in an earlier document of the same
chunk of a few megabytes are settled at once, so the inside of a passage that millions of
documents share sends one row per chunk, not one per document.  At its edges every document
has a run of its own; where more than ``crowd`` runs share an anchor, each window travels on
its own, keyed by its hashes, after all but the earliest copies in a task are settled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.llm import arrays
from lakeward.llm.bits import frequency_tables, maybe_in
from lakeward.session import lake_table

HASH_BYTES = 16
CROWD = 1 << 12
HELD_BYTES = 1 << 24
RUN_SCHEMA = "key long, doc_id long, start long, length long, hashes binary"
SPAN_SCHEMA = "doc_id long, start long, end long"


class _Chunk:
    """Windows of a chunk's documents in runs that share an anchor: run i is windows ``cut[i]`` to ``cut[i + 1]``."""

    def __init__(self, batch: pa.RecordBatch, window: int):
        self.data, offsets = arrays.text_bytes(batch.column("text"))
        self.starts, self.ends, self.first = arrays.word_spans(self.data, offsets)
        words = arrays.span_hashes(self.data, self.starts, self.ends)
        self.hashes = arrays.gram_hashes(words, window)
        halves = arrays.gram_hashes(words, window // 2)
        anchors = halves[arrays.window_anchors(halves, window - window // 2 + 1)]
        row = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))
        self.at = np.flatnonzero(row[:len(self.hashes)] == row[window - 1:]) if len(self.hashes) else np.zeros(0, np.int64)
        self.cut = arrays.runs(row[self.at], anchors[self.at])
        self.row, self.anchors = row[self.at[self.cut[:-1]]], anchors[self.at[self.cut[:-1]]]


def _anchors(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.chunks(batches):
            keys, counts = np.unique(_Chunk(batch, window).anchors, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "n"])

    return run


def _window_runs(window: int, repeated: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.chunks(batches):
            chunk = _Chunk(batch, window)
            sent = np.flatnonzero(maybe_in(repeated, chunk.anchors))
            if not len(sent):
                continue
            others = arrays.gram_hashes(arrays.span_hashes(arrays.OTHER_BYTES[chunk.data], chunk.starts, chunk.ends), window)
            hashes = np.stack([chunk.hashes, others], 1)[chunk.at]
            begin, length, row = chunk.cut[sent], np.diff(chunk.cut)[sent], chunk.row[sent]
            doc = batch.column("doc_id").to_numpy()[row]
            word = chunk.at[begin] - chunk.first[row]
            # The first and last window cover the whole run when it is at most a window long.
            same = arrays.mix(hashes[begin] + arrays.mix(hashes[begin + length - 1] + length.astype(np.uint64)[:, None]))
            same[length > window, 0] = np.flatnonzero(length > window)
            settled = _in_earlier(same, doc)
            key = np.where(settled, arrays.mix(doc.astype(np.uint64)), chunk.anchors[sent]).view(np.int64)
            bits, ends = arrays.gather(hashes, begin, np.where(settled, 0, length))
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(doc), pa.array(word), pa.array(length), arrays.binary_column(bits.view(np.uint8), ends * HASH_BYTES)], ["key", "doc_id", "start", "length", "hashes"])

    return run


def _in_earlier(hashes: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """True for rows of ``hashes`` that a document with a smaller doc_id holds too."""
    again = np.zeros(len(doc), bool)
    if len(doc):
        order = np.lexsort((hashes[:, 1], hashes[:, 0]))
        group = arrays.runs(hashes[order, 0], hashes[order, 1])
        again[order] = doc[order] > np.repeat(np.minimum.reduceat(doc[order], group[:-1]), np.diff(group))
    return again


def _single_windows(runs: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Runs as one row per window, and one per stretch of windows that an earlier document holds too."""
    doc, start, length = (np.concatenate([b.column(c).to_numpy() for b in runs]) for c in ("doc_id", "start", "length"))
    hashes = np.concatenate([arrays.text_bytes(b.column("hashes"))[0] for b in runs]).view(np.uint64).reshape(-1, 2)
    of = np.repeat(np.arange(len(length)), length)
    place = start[of] + np.arange(len(of)) - np.repeat(np.cumsum(length) - length, length)
    again = _in_earlier(hashes, doc[of])
    hit, new = np.flatnonzero(again), np.flatnonzero(~again)
    cut = arrays.runs(hit - np.arange(len(hit)), of[hit])
    rows = np.append(hit[cut[:-1]], new)
    key = np.append(arrays.mix(doc[of[hit[cut[:-1]]]].astype(np.uint64)), hashes[new, 0]).view(np.int64)
    offsets = np.append(np.zeros(len(cut) - 1, np.int64), np.arange(len(new) + 1) * HASH_BYTES)
    length = np.append(np.diff(cut), np.ones(len(new), np.int64))
    return pa.RecordBatch.from_arrays([pa.array(key), pa.array(doc[of[rows]]), pa.array(place[rows]), pa.array(length), arrays.binary_column(hashes[new].view(np.uint8).ravel(), offsets)], ["key", "doc_id", "start", "length", "hashes"])


def _dealt(batches: Iterator[pa.RecordBatch], crowded: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Runs of crowded anchors, settled ones aside, window by window."""
    held, size = [], 0
    for batch in batches:
        sent = np.diff(arrays.text_bytes(batch.column("hashes"))[1]) > 0
        apart = sent & maybe_in(crowded, batch.column("key").to_numpy())
        yield batch.filter(pa.array(~apart))
        if apart.any():
            held.append(batch.filter(pa.array(apart)))
            size += held[-1].nbytes
        if size > HELD_BYTES:
            yield _single_windows(held)
            held, size = [], 0
    if held:
        yield _single_windows(held)


def _repeated(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(*(b.column(c).to_numpy() for c in ("doc_id", "start", "length")), *arrays.text_bytes(b.column("hashes"))) for b in batches if b.num_rows]
        if not parts:
            return
        doc, start, length = (np.concatenate([p[i] for p in parts]) for i in range(3))
        sent = np.concatenate([np.diff(p[4]) for p in parts]) // HASH_BYTES
        hashes = np.concatenate([p[3] for p in parts]).view(np.uint64).reshape(-1, 2)
        del parts
        of = np.repeat(np.arange(len(sent)), sent)
        again = _in_earlier(hashes, doc[of])
        # Repeated windows that follow one another in a run make one span.
        hit = np.flatnonzero(again)
        step = arrays.runs(hit - np.arange(len(hit)), of[hit])
        first, last = hit[step[:-1]], hit[step[1:] - 1]
        offset = np.append(0, np.cumsum(sent))
        row = of[first]
        begin = start[row] + first - offset[row]
        whole = np.flatnonzero(sent == 0)
        yield pa.RecordBatch.from_arrays([
            pa.array(np.concatenate([doc[row], doc[whole]])),
            pa.array(np.concatenate([begin, start[whole]])),
            pa.array(np.concatenate([begin + last - first, start[whole] + length[whole] - 1]) + window),
        ], ["doc_id", "start", "end"])

    return run


def window_runs(docs: DataFrame, window: int = 50, crowd: int = CROWD) -> DataFrame:
    """Runs of windows with their hashes; equal windows have equal keys, and settled runs no hashes."""
    texts = docs.select("doc_id", "text").where("doc_id is not null")
    repeated, crowded = frequency_tables(texts.mapInArrow(_anchors(window), "key long, n long"), [1, max(crowd, 1)])
    find = _window_runs(window, repeated)
    return texts.mapInArrow(lambda batches: _dealt(find(batches), crowded), RUN_SCHEMA)


def repeated_spans(docs: DataFrame, window: int = 50, crowd: int = CROWD) -> DataFrame:
    """Word spans [start, end) of ``docs`` whose windows also start in a document with a smaller doc_id.

    Spans of one document may touch or overlap.  Rows without a doc_id take no part.
    """
    return window_runs(docs, window, crowd).repartition("key").mapInArrow(_repeated(window), SPAN_SCHEMA)


def _strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.chunks(batches):
        total, removed, kept = [], [], []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            words = (text or "").encode().split()
            total.append(len(words))
            if spans:
                keep = np.ones(len(words), bool)
                for span in spans:
                    keep[span["start"]:span["end"]] = False
                words = [words[i] for i in np.flatnonzero(keep)]
            removed.append(total[-1] - len(words))
            kept.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"])


def remove_repeated_passages(docs: DataFrame, window: int = 50, crowd: int = CROWD) -> DataFrame:
    """Each document without the words that lie in a window already seen in a document with a smaller doc_id.

    Words are separated by white space and compared unchanged; windows are judged on the
    input, not on what is left.  Returns doc_id, n_words, n_removed and kept_text (the kept
    words joined by one space), one row per input row.  A null text has no words; texts
    shorter than a window are never cut; other columns are ignored.  Rows that share a doc_id
    must be equal.
    """
    spans = repeated_spans(docs, window, crowd).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return docs.select("doc_id", "text").join(spans, "doc_id", "left").mapInArrow(_strip, "doc_id long, n_words long, n_removed long, kept_text string")


def repeated_passage_removal(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 50 words or more that repeat an earlier document, removed from every document."""
    kept = remove_repeated_passages(lake_table(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
