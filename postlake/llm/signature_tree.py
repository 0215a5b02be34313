"""Signature tree over token sets: finds the pairs of a bucket that can still be similar enough.

Each set has a bitmap with the bits of its tokens. A node of the tree stands for a run of
neighbouring leaves and holds the OR of their bitmaps and the ranges of their sizes. Two nodes
are compared from the root down; a pair of nodes is dropped with everything below it when no
two sets in them can overlap enough, so most pairs of sets are never looked at.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

BITMAP_WORDS = 8
FAN_OUT = 8
FRONTIER = 1 << 16


def bitmap(tokens: np.ndarray) -> np.ndarray:
    """The bitmap of a token set as 64-bit words: at least two bits per token, and at least BITMAP_WORDS words."""
    flags = np.zeros(max(BITMAP_WORDS * 64, 1 << (2 * len(tokens)).bit_length()), dtype=bool)
    flags[(tokens & np.uint64(len(flags) - 1)).view(np.int64)] = True
    return np.packbits(flags).view(np.uint64)


def folded(bits: np.ndarray, words: int) -> np.ndarray:
    """The bitmap that the same tokens have with only `words` words."""
    return np.bitwise_or.reduce(bits.reshape(-1, words), axis=0)


def greatest_overlap(size_a: int, bits_a: np.ndarray, size_b: int, bits_b: np.ndarray) -> int:
    """The most tokens that two sets of these sizes and bitmaps can share."""
    words = min(len(bits_a), len(bits_b))
    a, b = folded(bits_a, words), folded(bits_b, words)
    hidden = min(size - int(np.bitwise_count(bits).sum()) for size, bits in ((size_a, a), (size_b, b)))
    return min(size_a, size_b, int(np.bitwise_count(a & b).sum()) + hidden)


@dataclass
class Level:
    """Nodes of one height. `hidden` is the most tokens of a set below that share a bit with another of its tokens."""

    first_bucket: np.ndarray
    last_bucket: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    first_group: np.ndarray
    last_group: np.ndarray
    hidden: np.ndarray
    bits: np.ndarray

    def above(self) -> Level:
        at = np.arange(0, len(self.smallest), FAN_OUT)
        return Level(np.minimum.reduceat(self.first_bucket, at), np.maximum.reduceat(self.last_bucket, at),
                     np.minimum.reduceat(self.smallest, at), np.maximum.reduceat(self.largest, at),
                     np.minimum.reduceat(self.first_group, at), np.maximum.reduceat(self.last_group, at),
                     np.maximum.reduceat(self.hidden, at), np.bitwise_or.reduceat(self.bits, at, axis=0))

    def possible(self, x: np.ndarray, y: np.ndarray, percent: int) -> np.ndarray:
        """Whether nodes x and y may hold two sets of one bucket, but of two groups, that are similar enough."""
        shared = np.bitwise_count(self.bits[x] & self.bits[y]).sum(axis=1, dtype=np.int64)
        overlap = np.minimum(shared + np.minimum(self.hidden[x], self.hidden[y]),
                             np.minimum(self.largest[x], self.largest[y]))
        one_group = ((self.first_group[x] == self.last_group[x]) & (self.first_group[y] == self.last_group[y])
                     & (self.first_group[x] == self.first_group[y]))
        return ((self.first_bucket[y] <= self.last_bucket[x]) & (self.first_bucket[x] <= self.last_bucket[y]) & ~one_group
                & ((100 + percent) * overlap >= percent * (self.smallest[x] + self.smallest[y])))


def possible_pairs(bucket: np.ndarray, size: np.ndarray, group: np.ndarray, bits: np.ndarray,
                   percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (x, y) of sets that share a bucket, differ in group and may have a Jaccard similarity of `percent`.

    Rows must be sorted by bucket; sorting by size within a bucket makes the nodes tighter.
    """
    hidden = size - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
    levels = [Level(bucket, bucket, size, size, group, group, hidden, bits)]
    while len(levels[-1].smallest) > FAN_OUT:
        levels.append(levels[-1].above())
    top = np.arange(len(levels[-1].smallest))
    x, y = (side.ravel() for side in np.meshgrid(top, top, indexing="ij"))
    waiting = [(len(levels) - 1, x[x <= y], y[x <= y])]
    steps_x, steps_y = (side.ravel() for side in np.meshgrid(np.arange(FAN_OUT), np.arange(FAN_OUT), indexing="ij"))
    while waiting:
        height, x, y = waiting.pop()
        if height == 0:
            x, y = x[x < y], y[x < y]
        keep = levels[height].possible(x, y, percent)
        x, y = x[keep], y[keep]
        if height == 0:
            yield x, y
            continue
        for start in range(0, len(x), FRONTIER // FAN_OUT):
            below_x = (x[start:start + FRONTIER // FAN_OUT, None] * FAN_OUT + steps_x).ravel()
            below_y = (y[start:start + FRONTIER // FAN_OUT, None] * FAN_OUT + steps_y).ravel()
            real = (below_x <= below_y) & (below_y < len(levels[height - 1].smallest))
            waiting.append((height - 1, below_x[real], below_y[real]))
