"""A cuckoo-filter index of text digests: insert, find and delete, many at a time.

Each entry keeps a 16-bit tag in one of two buckets of four slots.  A matching tag is only
a hint; the slot names the stored digest, which decides.  When entries no longer fit,
the table doubles and is filled again from the stored digests.
"""

from __future__ import annotations

import numpy as np

from lakeward.llm.arrays import mix, runs

SLOTS = 4
MAX_MOVES = 200


class DigestIndex:
    """Live digests (rows of four 64-bit words) and their entry numbers."""

    def __init__(self, buckets: int = 64):
        self.digests = np.zeros((0, 4), np.uint64)
        self.live = np.zeros(0, bool)
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self.tags = np.zeros((buckets, SLOTS), np.uint16)
        self.entries = np.zeros((buckets, SLOTS), np.int64)

    def _tag(self, digests: np.ndarray) -> np.ndarray:
        return (digests[:, 1] % np.uint64(0xFFFF) + np.uint64(1)).astype(np.uint16)

    def _other(self, bucket: np.ndarray, tag: np.ndarray) -> np.ndarray:
        return bucket ^ (mix(tag.astype(np.uint64)).astype(np.int64) & (len(self.tags) - 1))

    def _slots(self, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        tag = self._tag(digests)
        first = (digests[:, 0] & np.uint64(len(self.tags) - 1)).astype(np.int64)
        return tag, np.stack([first, self._other(first, tag)], axis=1)

    def find(self, digests: np.ndarray) -> np.ndarray:
        """Entry number of each digest, or -1."""
        tag, buckets = self._slots(digests)
        found = np.full(len(digests), -1)
        row, side, slot = np.nonzero(self.tags[buckets] == tag[:, None, None])
        entry = self.entries[buckets[row, side], slot]
        same = (self.digests[entry] == digests[row]).all(axis=1)
        found[row[same]] = entry[same]
        return found

    def insert(self, digests: np.ndarray) -> np.ndarray:
        """Add distinct digests that aren't live; returns their entry numbers."""
        new = np.arange(len(self.live), len(self.live) + len(digests))
        self.digests = np.concatenate([self.digests, digests])
        self.live = np.append(self.live, np.ones(len(digests), bool))
        pending = new
        while self.live.sum() > 0.9 * self.tags.size or not self._place(pending):
            self._clear(2 * len(self.tags))
            pending = np.flatnonzero(self.live)
        return new

    def _place(self, entry: np.ndarray) -> bool:
        tag, buckets = self._slots(self.digests[entry])
        bucket = buckets[:, 0]
        for move in range(MAX_MOVES):
            if not len(entry):
                return True
            order = np.argsort(bucket, kind="stable")
            entry, tag, bucket = entry[order], tag[order], bucket[order]
            cut = runs(bucket)
            rank = np.arange(len(bucket)) - np.repeat(cut[:-1], np.diff(cut))
            free = self.tags[bucket] == 0
            fits = rank < free.sum(axis=1)
            slot = np.argmax(np.cumsum(free, axis=1) == rank[:, None] + 1, axis=1)
            self.tags[bucket[fits], slot[fits]] = tag[fits]
            self.entries[bucket[fits], slot[fits]] = entry[fits]
            entry, tag, bucket = entry[~fits], tag[~fits], bucket[~fits]
            if move % 2 and len(entry):
                # One entry per full bucket takes a slot; the one it drives out moves on.
                at = runs(bucket)[:-1]
                slot = (entry[at] + move) % SLOTS
                out = self.entries[bucket[at], slot].copy(), self.tags[bucket[at], slot].copy()
                self.entries[bucket[at], slot], self.tags[bucket[at], slot] = entry[at], tag[at]
                entry[at], tag[at] = out
            bucket = self._other(bucket, tag)
        return False

    def delete(self, entry: np.ndarray) -> None:
        """Take live entries out of the index."""
        _, buckets = self._slots(self.digests[entry])
        row, side, slot = np.nonzero((self.entries[buckets] == entry[:, None, None]) & (self.tags[buckets] > 0))
        self.tags[buckets[row, side], slot] = 0
        self.live[entry] = False
