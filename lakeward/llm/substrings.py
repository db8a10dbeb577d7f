"""Remove byte strings that repeat: suffix arrays over the stretches of text that can hold a repeat.

Any two equal windows of ``window`` bytes contain the same anchor, the smallest hash of a
short gram inside them.  Anchors are counted over all documents first; only stretches
around anchors that occur more than once go on, keyed by anchor, so that all copies of a
window meet in one partition.  There a suffix array is built over the distinct stretches
(see ``suffixes``), and windows that share their whole length with a neighbour in the array
form one class, whose earliest member stays.

Identical stretches are settled inside each chunk of a few megabytes before anything is
sent, so a passage shared by millions of documents sends one row per chunk.  Around an anchor
with more than ``crowd`` stretches, such as a common line, each window travels on its own,
so that different texts around the line don't meet in one task.  There, and where whole
stretches are compared, two independent hashes of 64 bits stand for the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.llm import arrays, suffixes
from lakeward.llm.bits import frequency_tables, maybe_in
from lakeward.session import lake_table

GRAM = 32
PIECE_BYTES = 1 << 20
CROWD = 1 << 12  # stretches around one anchor that fit a piece
SEPARATOR = 0xFF  # never part of UTF-8 text
STRETCH_SCHEMA = "key long, doc_id long, start long, windows long, text binary"
SPAN_SCHEMA = "doc_id long, start long, end long"


def _stretches(data: np.ndarray, offsets: np.ndarray, window: int):
    """Runs of windows with one anchor: document row, first byte, number of windows, hash of the anchor."""
    grams = arrays.gram_hashes(data, GRAM)
    anchor = arrays.window_anchors(grams, window - GRAM + 1)
    row = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
    at = np.flatnonzero(row[:len(anchor)] == row[window - 1:]) if len(anchor) else np.zeros(0, np.int64)
    cut = arrays.runs(row[at], anchor[at])
    begin = at[cut[:-1]]
    return row[begin], begin, np.diff(cut), grams[anchor[begin]]


def _anchors(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.chunks(batches):
            keys, counts = np.unique(_stretches(*arrays.text_bytes(batch.column("text")), window)[3], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "n"])

    return run


def _both_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Two independent hashes of each slice, the second from other byte values."""
    return np.stack([arrays.span_hashes(data, starts, ends), arrays.span_hashes(arrays.OTHER_BYTES[data], starts, ends)], 1)


def _settle(same: np.ndarray, doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether a row with equal values in all columns of ``same`` starts earlier, and whether a row is the first of the earliest.

    Rows of one doc_id and start come from repeated rows of a document: none of them is
    earlier, and one speaks for all, as spans apply to every row of a doc_id.
    """
    order = np.lexsort((start, doc, *same.T))
    cut = arrays.runs(*same[order].T)
    lowest = np.empty(len(same), np.int64)
    lowest[order] = np.repeat(order[cut[:-1]], np.diff(cut))
    return (doc != doc[lowest]) | (start != start[lowest]), lowest == np.arange(len(same))


def _single_windows(data: np.ndarray, begin: np.ndarray, windows: np.ndarray, doc: np.ndarray, start: np.ndarray, window: int) -> pa.RecordBatch:
    """Stretches as one row per distinct window, with its hash for text, and one per run of windows that also start earlier."""
    of = np.repeat(np.arange(len(begin)), windows)
    inside = np.arange(len(of)) - np.repeat(np.cumsum(windows) - windows, windows)
    at = begin[of] + inside
    same = _both_hashes(data, at, at + window)
    settled, first = _settle(same, doc[of], start[of] + inside)
    hit, new = np.flatnonzero(settled), np.flatnonzero(first)
    cut = arrays.runs(hit - np.arange(len(hit)), of[hit])
    rows = np.append(hit[cut[:-1]], new)
    key = np.append(arrays.mix(doc[of[hit[cut[:-1]]]].astype(np.uint64)), same[new, 0]).view(np.int64)
    sizes = np.append(np.zeros(len(cut) - 1, np.int64), np.full(len(new), same.itemsize * 2))
    text = arrays.binary_column(same[new].view(np.uint8).ravel(), np.append(0, np.cumsum(sizes)))
    length = np.append(np.diff(cut), np.ones(len(new), np.int64))
    return pa.RecordBatch.from_arrays([pa.array(key), pa.array(doc[of[rows]]), pa.array(start[of[rows]] + inside[rows]), pa.array(length), text], ["key", "doc_id", "start", "windows", "text"])


def _candidates(window: int, repeated: np.ndarray, crowded: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.chunks(batches):
            data, offsets = arrays.text_bytes(batch.column("text"))
            row, begin, windows, anchor = _stretches(data, offsets, window)
            hit = maybe_in(repeated, anchor)
            row, begin, windows, anchor = row[hit], begin[hit], windows[hit], anchor[hit]
            if not len(row):
                continue
            length = windows + window - 1
            doc, start = batch.column("doc_id").to_numpy()[row], begin - offsets[row]
            settled, first = _settle(_both_hashes(data, begin, begin + length), doc, start)
            begin, windows, anchor, length, doc, start, settled = (x[settled | first] for x in (begin, windows, anchor, length, doc, start, settled))
            apart = ~settled & maybe_in(crowded, anchor)
            if apart.any():
                yield _single_windows(data, *(x[apart] for x in (begin, windows, doc, start)), window)
                begin, windows, anchor, length, doc, start, settled = (x[~apart] for x in (begin, windows, anchor, length, doc, start, settled))
            key = np.where(settled, arrays.mix(doc.astype(np.uint64)), anchor).view(np.int64)
            text = arrays.binary_column(*arrays.gather(data, begin, np.where(settled, 0, length)))
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(doc), pa.array(start), pa.array(windows), text], ["key", "doc_id", "start", "windows", "text"])

    return run


def _repeats_in(data: np.ndarray, lengths: np.ndarray, doc: np.ndarray, start: np.ndarray, window: int):
    """Runs of windows that also start earlier: stretch, first window in it, last window in it."""
    offsets = np.append(0, np.cumsum(lengths + 1))
    text = np.full(offsets[-1], SEPARATOR, np.uint8)
    of = np.repeat(np.arange(len(lengths)), lengths + 1)
    inside = np.arange(len(text)) - offsets[of]
    text[inside < lengths[of]] = data
    order = suffixes.suffix_array(text, window)
    shared = suffixes.permuted_common_prefixes(text, order, window)
    full = inside[order] <= lengths[of[order]] - window
    classes = np.cumsum(shared[order] < window)[full]
    at = order[full]
    again = np.zeros(len(text), bool)
    again[at], _ = _settle(classes[:, None], doc[of[at]], start[of[at]] + inside[at])
    hit = np.flatnonzero(again)
    cut = arrays.runs(hit - np.arange(len(hit)), of[hit])
    return of[hit[cut[:-1]]], inside[hit[cut[:-1]]], inside[hit[cut[1:] - 1]]


def _repeated(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for b in batches:
            if b.num_rows:
                data, offsets = arrays.text_bytes(b.column("text"))
                parts.append((*(b.column(c).to_numpy() for c in ("key", "doc_id", "start", "windows")), _both_hashes(data, offsets[:-1], offsets[1:]), np.diff(offsets), data))
        if not parts:
            return
        key, doc, start, windows, same, length, data = (np.concatenate(x) for x in zip(*parts))
        del parts
        offsets = np.append(0, np.cumsum(length))
        open_ = np.flatnonzero(length)
        settled = length == 0
        settled[open_], first = _settle(same[open_], doc[open_], start[open_])
        spans = [(doc[settled], start[settled], start[settled] + windows[settled] - 1 + window)]
        # What is left differs in text; an anchor with one such stretch holds no further repeat.
        left = open_[first]
        left = left[np.argsort(key[left], kind="stable")]
        cut = arrays.runs(key[left])
        several = np.repeat(np.diff(cut) > 1, np.diff(cut))
        left = left[several[:len(left)]]
        cut = arrays.runs(key[left])
        size = np.append(0, np.cumsum(length[left]))[cut]
        group = 0
        while group < len(cut) - 1:
            stop = max(group + 1, int(np.searchsorted(size, size[group] + PIECE_BYTES, "right")) - 1)
            rows = left[cut[group]:cut[stop]]
            piece, _ = arrays.gather(data, offsets[rows], length[rows])
            of, first, last = _repeats_in(piece, length[rows], doc[rows], start[rows], window)
            of = rows[of]
            spans.append((doc[of], start[of] + first, start[of] + last + window))
            group = stop
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*spans)], ["doc_id", "start", "end"])

    return run


def shared_stretches(docs: DataFrame, window: int = 100, crowd: int = CROWD) -> DataFrame:
    """Stretches of ``docs`` that can hold a repeat; equal windows have equal keys, and settled stretches no text."""
    texts = docs.select("doc_id", "text").where("doc_id is not null")
    repeated, crowded = frequency_tables(texts.mapInArrow(_anchors(window), "key long, n long"), [1, max(crowd, 1)])
    return texts.mapInArrow(_candidates(window, repeated, crowded), STRETCH_SCHEMA)


def repeated_substrings(docs: DataFrame, window: int = 100, crowd: int = CROWD) -> DataFrame:
    """Byte spans [start, end) of ``docs`` made of windows that also start earlier.

    Earlier means in a document with a smaller doc_id, or before in the same document.
    Spans of one document may touch or overlap.  Rows without a doc_id take no part; rows
    that share a doc_id must be equal and count as one document.
    """
    return shared_stretches(docs, window, crowd).repartition("key").mapInArrow(_repeated(window), SPAN_SCHEMA)


def _strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.chunks(batches):
        total, removed, runs, kept = [], [], [], []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            text, left, end, count = (text or "").encode(), [], 0, 0
            for span in sorted(spans or [], key=lambda s: s["start"]):
                if span["start"] > end or not count:
                    left.append(text[end:span["start"]])
                    count += 1
                end = max(end, span["end"])
            left.append(text[end:])
            total.append(len(text))
            kept.append(b"".join(left))
            removed.append(len(text) - len(kept[-1]))
            runs.append(count)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in (total, removed, runs)), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_substrings(docs: DataFrame, window: int = 100, crowd: int = CROWD) -> DataFrame:
    """Each document's UTF-8 bytes without those covered by a ``window``-byte string that also starts earlier.

    Strings are judged on the input, may overlap, and never cross documents.  Returns
    doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and kept (the other bytes;
    a cut may fall inside a character), one row per input row.  A null text is empty;
    other columns are ignored.  Rows that share a doc_id must be equal and keep the same bytes.
    """
    spans = repeated_substrings(docs, window, crowd).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return docs.select("doc_id", "text").join(spans, "doc_id", "left").mapInArrow(_strip, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_substring_removal(spark: SparkSession, root: str) -> DataFrame:
    """Strings of 100 bytes or more that repeat an earlier one, removed from every document."""
    kept = remove_repeated_substrings(lake_table(spark, root, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
