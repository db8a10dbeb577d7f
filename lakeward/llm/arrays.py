"""Vectorised helpers for text columns inside Spark tasks: words, rolling hashes, window anchors.

Texts arrive as Arrow columns and are handled as one byte array with an offset per
document, in chunks of a few megabytes, so a task's memory does not follow its input.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 21
BLOCK = 1 << 20
BASE = 0x9E3779B97F4A7C15
#: Values of the bytes for a second hash that doesn't follow from the first.
OTHER_BYTES = np.random.default_rng(1).integers(0, 1 << 63, 256, np.uint64)
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def chunks(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of at most ``limit`` bytes of text, or of one row that is longer."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, row = np.cumsum(sizes, dtype=np.int64), 0
        while row < len(ends):
            used = ends[row - 1] if row else 0
            stop = max(row + 1, int(np.searchsorted(ends, used + limit, "right")))
            yield batch.slice(row, stop - row)
            row = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A text or binary column as its bytes and the offsets of its rows; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[at[0]:at[-1]], at - at[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each maximal run of bytes not in ``breaks``, and the first word of each document."""
    inside = ~breaks[data]
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    filled = offsets[1:] > offsets[:-1]
    before[offsets[:-1][filled]] = False
    after[offsets[1:][filled] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    return starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, offsets)


def _make_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    both = (np.full(n, BASE, np.uint64), np.full(n, pow(BASE, -1, 1 << 64), np.uint64))
    for x in both:
        x[:1] = 1
        np.cumprod(x, out=x)
    return both


_kept_powers = lru_cache(maxsize=1)(_make_powers)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _hash_block(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    # Only a single span longer than a block needs powers beyond the table that is kept.
    powers, inverse = _kept_powers(2 * BLOCK + 1) if len(values) <= 2 * BLOCK else _make_powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rabin-Karp hash (mod 2**64) of each slice ``values[start:end]``, equal for equal slices."""
    if len(values) <= 2 * BLOCK:
        return _hash_block(values, starts, ends)
    out, block = np.empty(len(starts), np.uint64), starts // BLOCK
    for first in np.unique(block):
        at = np.flatnonzero(block == first)
        low, high = first * BLOCK, ends[at].max()
        out[at] = _hash_block(values[low:high], starts[at] - low, ends[at] - low)
    return out


def gram_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Rabin-Karp hash of every run of ``size`` consecutive values."""
    at = np.arange(max(0, len(values) - size + 1))
    return span_hashes(values, at, at + size)


def window_anchors(grams: np.ndarray, width: int) -> np.ndarray:
    """For every ``width`` consecutive grams, the position of the smallest, the leftmost of equals.

    Equal stretches choose the same gram, so copies of a window can be brought
    together by the hash of their anchor alone.
    """
    if len(grams) < width:
        return np.zeros(0, np.int64)
    low = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    span = 1
    while 2 * span <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    low = np.minimum(low[:len(grams) - width + 1], low[width - span:])
    return (low & np.uint64(0xFFFFFFFF)).astype(np.int64)


def runs(*columns: np.ndarray) -> np.ndarray:
    """Start of each run of rows that are equal in all columns, and the row count at the end."""
    if not len(columns[0]):
        return np.zeros(1, np.int64)
    new = np.zeros(len(columns[0]), bool)
    new[0] = True
    for x in columns:
        new[1:] |= x[1:] != x[:-1]
    return np.append(np.flatnonzero(new), len(new))


def gather(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slices ``data[start:start + length]`` one after another, and their offsets."""
    offsets = np.append(0, np.cumsum(lengths))
    return data[np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])], offsets


def binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow binary column over ``data`` without copying its rows."""
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])
