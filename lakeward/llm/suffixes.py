"""Suffix arrays by induced sorting, and permuted common prefixes, vectorised over numpy arrays.

Suffixes are classified as smaller (S) or larger (L) than their right neighbour.  The
leftmost S suffixes of each run are sorted first: their substrings by one round of
induction, then the string of their names by pairing ranks, doubling the length compared
each time.  All other suffixes follow in linear time, one first-byte bucket at a time.
"""

from __future__ import annotations

import numpy as np


def common_prefixes(text: np.ndarray, a: np.ndarray, b: np.ndarray, limit: np.ndarray | int) -> np.ndarray:
    """Length of the common prefix of the suffixes at ``a`` and ``b``, at most ``limit``."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    words = np.ndarray((len(text) + 1,), "<u8", padded, strides=(1,))
    length = np.zeros(len(a), np.int64)
    limit = np.broadcast_to(np.asarray(limit, np.int64), len(a))
    live = np.arange(len(a))
    while len(live):
        at = length[live]
        differ = words[np.minimum(a[live] + at, len(text))] ^ words[np.minimum(b[live] + at, len(text))]
        lowest = differ & (~differ + np.uint64(1))
        same = np.where(differ == 0, 8, np.log2(np.maximum(lowest, np.uint64(1)).astype(np.float64)).astype(np.int64) >> 3)
        length[live] = at + same
        live = live[(same == 8) & (length[live] < limit[live])]
    return np.minimum(length, limit)


def _types(s: np.ndarray) -> np.ndarray:
    """True where a suffix is smaller than its right neighbour; the end mark counts as smaller."""
    n = len(s)
    change = np.append(np.flatnonzero(s[1:] != s[:-1]), n - 1)
    smaller = np.append(s[change[:-1]] < s[change[:-1] + 1], True)
    return np.repeat(smaller, np.diff(np.append(-1, change)))


def _induce(s: np.ndarray, small: np.ndarray, seeds: np.ndarray, first: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost smaller ones (``seeds``) in order."""
    order = np.empty(len(s), np.int32)
    symbols = len(first) - 1
    front, back = first[:-1].copy(), first[1:].copy()
    seed_first = np.searchsorted(s[seeds], np.arange(symbols + 1))

    def place(at: np.ndarray, forward: bool) -> None:
        chars = s[at]
        by_char = np.argsort(chars, kind="stable")
        counts = np.bincount(chars, minlength=symbols)
        rank = np.arange(len(at)) - np.repeat(np.cumsum(counts) - counts, counts)
        sorted_chars = chars[by_char]
        if forward:
            order[front[sorted_chars] + rank] = at[by_char]
            front[:] += counts
        else:
            order[back[sorted_chars] - 1 - rank] = at[by_char]
            back[:] -= counts

    for c in range(symbols):
        done = first[c]
        while done < front[c]:
            at, done = order[done:front[c]] - 1, front[c]
            at = at[at >= 0]
            place(at[~small[at]], True)
        at = seeds[seed_first[c]:seed_first[c + 1]] - 1
        place(at[at >= 0], True)
    order[0] = len(s) - 1
    for c in range(symbols - 1, 0, -1):
        done = first[c + 1]
        while done > back[c]:
            at, done = order[back[c]:done][::-1] - 1, back[c]
            at = at[at >= 0]
            place(at[small[at]], False)
        at = order[first[c]:front[c]][::-1] - 1
        at = at[at >= 0]
        place(at[small[at]], False)
    return order


def _order_names(names: np.ndarray, depth: int) -> np.ndarray:
    """Order of the suffixes of ``names`` by their first ``depth`` names or more."""
    step = 1
    while step < depth:
        after = np.zeros_like(names)
        after[:-step] = names[step:] + 1
        pairs = names * (names.max() + 2) + after
        order = np.argsort(pairs, kind="stable")
        names = np.empty_like(names)
        names[order] = np.cumsum(np.append(0, pairs[order][1:] != pairs[order][:-1]))
        if names[order[-1]] == len(names) - 1:
            return order
        step *= 2
    return np.argsort(names, kind="stable")


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Start of every suffix of the byte array ``text``, ordered by their first ``depth`` bytes at least."""
    s = np.append(text.astype(np.int16) + 1, np.int16(0))
    small = _types(s)
    seeds = (np.flatnonzero(small[1:] & ~small[:-1]) + 1).astype(np.int32)
    first = np.append(0, np.cumsum(np.bincount(s, minlength=257)))
    rough = seeds[np.argsort(s[seeds], kind="stable")]
    if len(seeds) > 2:
        is_seed = np.zeros(len(s), bool)
        is_seed[seeds] = True
        rough = _induce(s, small, rough, first)
        rough = rough[is_seed[rough]]
        until = np.zeros(len(s), np.int64)
        until[seeds] = np.diff(np.append(seeds, len(s))) + 1
        size = until[rough]
        equal = (size[1:] == size[:-1]) & (rough[1:] < len(text)) & (rough[:-1] < len(text))
        near = np.flatnonzero(equal)
        equal[near] = common_prefixes(text, rough[near], rough[near + 1], size[near]) == size[near]
        names = np.empty(len(s), np.int64)
        names[rough] = np.cumsum(np.append(0, ~equal))
        rough = seeds[_order_names(names[seeds], depth)]
    return _induce(s, small, rough, first)[1:]


def permuted_common_prefixes(text: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """For each text position, the prefix it shares with the suffix before it in ``order``, up to ``limit``."""
    before = np.empty(len(text), np.int64)
    before[order[1:]] = order[:-1]
    before[order[0]] = len(text)
    return common_prefixes(text, np.arange(len(text)), before, limit)
