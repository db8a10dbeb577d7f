"""Canonical length-limited Huffman codes over integer ids, packed and read with numpy."""

from __future__ import annotations

import numpy as np

MAX_BITS = 18
STEP = 128  # ids between two bit-offset checkpoints


def code_lengths(counts: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """Optimal code length of each symbol, at most ``limit``, by package-merge; 0 where the count is 0."""
    lengths = np.zeros(len(counts), np.int64)
    used = np.flatnonzero(counts)
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} ids don't fit codes of {limit} bits")
    if len(used) == 1:
        lengths[used] = 1
    if len(used) < 2:
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[used].astype(np.float64)
    items, packages = leaves, []
    for _ in range(limit - 1):
        pairs = items[:len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
        items = np.concatenate([leaves, pairs])
        order = np.argsort(items, kind="stable")
        packages.append(np.cumsum(order >= len(leaves)))
        items = items[order]
    taken = 2 * len(used) - 2
    for inside in reversed(packages):
        packed = int(inside[taken - 1]) if taken else 0
        lengths[used[:taken - packed]] += 1
        taken = 2 * packed
    lengths[used[:taken]] += 1
    return lengths


def codes(lengths: np.ndarray) -> np.ndarray:
    """Canonical codes: shorter first, then by id."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    widest = int(lengths.max(initial=0))
    room = 1 << (widest - lengths[order])
    out = np.zeros(len(lengths), np.uint64)
    out[order] = (np.cumsum(room) - room) >> (widest - lengths[order])
    return out


def encode(ids: np.ndarray, lengths: np.ndarray, code: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Pack ids into bits; also the bit offset of every ``STEP``-th id."""
    if not len(ids):
        return b"", np.zeros(0, np.int64)
    size = lengths[ids]
    at = np.cumsum(size) - size
    word, free = at >> 6, 64 - (at & 63) - size
    value = code[ids]
    over = np.flatnonzero(free < 0)
    high = value << np.maximum(free, 0).astype(np.uint64)
    high[over] = value[over] >> (-free[over]).astype(np.uint64)
    out = np.zeros(int(at[-1] + size[-1] + 63 >> 6) + 1, np.uint64)
    first = np.append(0, np.flatnonzero(word[1:] != word[:-1]) + 1)
    out[word[first]] = np.bitwise_or.reduceat(high, first)
    out[word[over] + 1] |= value[over] << (64 + free[over]).astype(np.uint64)
    return out.astype(">u8").tobytes(), at[::STEP]


def decoding_table(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Id and code length for every value of the next ``width`` bits, and that width."""
    widest = max(1, int(lengths.max(initial=0)))
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    ids = np.repeat(order, 1 << (widest - lengths[order]))
    ids = np.append(ids, np.zeros((1 << widest) - len(ids), ids.dtype))
    return ids.astype(np.int32), lengths[ids].astype(np.int64), widest


def decode(data: bytes, count: int, checkpoints: np.ndarray, table: tuple[np.ndarray, np.ndarray, int]) -> np.ndarray:
    """Read ``count`` ids back, all stretches between checkpoints side by side."""
    ids, size, width = table
    words = np.ndarray((max(len(data) - 7, 0),), ">u8", data, strides=(1,))
    at = np.array(checkpoints, np.int64)
    out = np.zeros((STEP, len(at)), np.int32)
    last = count - STEP * (len(at) - 1)
    for step in range(min(STEP, count)):
        if step == last:
            at = at[:-1]
        bits = words[at >> 3].astype(np.uint64) << (at & 7).astype(np.uint64) >> np.uint64(64 - width)
        out[step, :len(at)] = ids[bits]
        at = at + size[bits]
    return out.T.ravel()[:count]
