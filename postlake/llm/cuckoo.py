"""Cuckoo filter over 64-bit keys: a compact set that supports removal.

A key is kept as a 16-bit fingerprint in one of two buckets, each found from the other through
the fingerprint alone. A key that was added is always found; another key is found by mistake
about once in 8,000 times.
"""

from __future__ import annotations

import numpy as np

from postlake.llm.words import mixed

SLOTS = 4
MOVES = 256
ROOM = 2


class FilterFull(Exception):
    """The keys do not fit; the filter must be built anew, larger."""


class CuckooFilter:
    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def of(cls, keys: np.ndarray) -> CuckooFilter:
        """A filter that holds distinct keys, with room for about as many more."""
        buckets = 1 << (max(1, ROOM * len(keys) // SLOTS)).bit_length()
        while True:
            try:
                made = cls(np.zeros((buckets, SLOTS), dtype=np.uint16))
                made.add(keys)
                return made
            except FilterFull:
                buckets *= 2

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, dtype=np.uint16).reshape(-1, SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return ((keys >> np.uint64(48)).astype(np.uint16) | np.uint16(1),
                (keys & np.uint64(len(self.table) - 1)).view(np.int64))

    def _other(self, bucket: np.ndarray, prints: np.ndarray) -> np.ndarray:
        return bucket ^ (mixed(prints.astype(np.uint64)) & np.uint64(len(self.table) - 1)).view(np.int64)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        prints, bucket = self._places(keys)
        return ((self.table[bucket] == prints[:, None]).any(axis=1)
                | (self.table[self._other(bucket, prints)] == prints[:, None]).any(axis=1))

    def add(self, keys: np.ndarray) -> None:
        """Add distinct keys that were not added before. Raises FilterFull, leaving the filter unusable."""
        prints, bucket = self._places(keys)
        for move in range(MOVES):
            order = np.argsort(bucket, kind="stable")
            prints, bucket = prints[order], bucket[order]
            rank = np.arange(len(bucket)) - np.searchsorted(bucket, bucket)
            free = (self.table[bucket] == 0).sum(axis=1)
            fits = rank < free
            slots = np.argsort(self.table[bucket[fits]] != 0, axis=1, kind="stable")
            self.table[bucket[fits], slots[np.arange(len(slots)), rank[fits]]] = prints[fits]
            prints, bucket, turn = prints[~fits], bucket[~fits], (rank - free)[~fits]
            if not len(prints):
                return
            if move % 2:
                # Both buckets are full: per bucket, one waiting fingerprint takes the place of an older one.
                swap = turn == 0
                at = bucket[swap], np.full(swap.sum(), move // 2 % SLOTS)
                moved = self.table[at]
                self.table[at] = prints[swap]
                prints[swap] = moved
            bucket = self._other(bucket, prints)
        raise FilterFull

    def remove(self, keys: np.ndarray) -> None:
        """Remove distinct keys that were added before."""
        prints, home = self._places(keys)
        left = np.arange(len(keys))
        for bucket in (home, self._other(home, prints)):
            waiting, missed = left, []
            while len(waiting):
                # Equal fingerprints of one bucket are taken out one after the other.
                _, first = np.unique(bucket[waiting] << 16 | prints[waiting], return_index=True)
                now = waiting[first]
                hit = self.table[bucket[now]] == prints[now][:, None]
                found = hit.any(axis=1)
                self.table[bucket[now[found]], hit[found].argmax(axis=1)] = 0
                missed.append(now[~found])
                waiting = np.delete(waiting, first)
            left = np.concatenate(missed) if missed else left[:0]
