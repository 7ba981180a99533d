"""Hierarchical index over 64-bit fingerprints in Gray order."""

from __future__ import annotations

import numpy as np

FAN = 16
BLOCK = 512


def gray_rank(x: np.ndarray) -> np.ndarray:
    """Position of each fingerprint in the Gray sequence; neighbours there differ in few bits."""
    x = x.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        x ^= x >> np.uint64(shift)
    return x


class GrayIndex:
    """Fingerprints sorted by Gray rank under nodes of `FAN` children.

    A node stores the bits its members share. What a node shares is masked out
    below it, so a search adds up differences level by level and drops a whole
    group as soon as the sum passes the allowed distance.
    """

    def __init__(self, prints: np.ndarray):
        self.order = np.argsort(gray_rank(prints), kind="stable")
        self.prints = prints[self.order]
        every = ~np.uint64(0)
        ones, zeros = self.prints, ~self.prints
        levels = [(self.prints, np.full(len(prints), every))]
        while len(ones) > FAN:
            starts = np.arange(0, len(ones), FAN)
            ones, zeros = np.bitwise_and.reduceat(ones, starts), np.bitwise_and.reduceat(zeros, starts)
            levels.append((ones, ones | zeros))
        self.levels = []
        for depth, (bits, mask) in enumerate(levels):
            if depth + 1 < len(levels):
                mask = mask & ~levels[depth + 1][1][np.arange(len(mask)) // FAN]
            self.levels.append((bits, mask))

    def _labels(self, labels: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        low = high = labels
        out = [(low, high)]
        for _ in self.levels[1:]:
            starts = np.arange(0, len(low), FAN)
            low, high = np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)
            out.append((low, high))
        return out

    def search(self, which: np.ndarray, distance: int, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, member) within `distance`, leaving out members that already carry the query's label."""
        spans = self._labels(labels)
        top = len(self.levels[-1][0])
        query, node = np.repeat(which, top), np.tile(np.arange(top), len(which))
        apart = np.zeros(len(query), np.uint8)
        for depth in range(len(self.levels) - 1, -1, -1):
            bits, mask = self.levels[depth]
            apart = apart + np.bitwise_count((self.prints[query] ^ bits[node]) & mask[node])
            low, high = spans[depth]
            own = labels[query]
            keep = (apart <= distance) & ~((low[node] == own) & (high[node] == own))
            query, node, apart = query[keep], node[keep], apart[keep]
            if depth:
                below = len(self.levels[depth - 1][0])
                node = (node[:, None] * FAN + np.arange(FAN)).ravel()
                query, apart = np.repeat(query, FAN), np.repeat(apart, FAN)
                there = node < below
                query, node, apart = query[there], node[there], apart[there]
        return query, node


def _join(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Give all nodes joined by the pairs (a, b) their smallest label."""
    while True:
        x, y = labels[a], labels[b]
        if (x == y).all():
            return labels
        root = np.arange(len(labels))
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root != root[root]).any():
            root = root[root]
        labels = root[labels]


def linked_groups(prints: np.ndarray, distance: int) -> np.ndarray:
    """For each distinct fingerprint the index of one member of its linked group.

    Fingerprints link when at most `distance` bits differ. Every one is searched
    once, in blocks; members already joined with the query are pruned with
    their whole node, so a dense group costs far less than its pairs.
    """
    index = GrayIndex(prints)
    labels = np.arange(len(prints))
    waiting = np.ones(len(prints), bool)
    left = len(prints)
    first = 0
    while left:
        while not waiting[first]:
            first += 1
        same = np.flatnonzero(waiting & (labels == labels[first]))[:BLOCK]
        block = same if len(same) > 1 else first + np.flatnonzero(waiting[first:first + BLOCK])
        waiting[block] = False
        left -= len(block)
        a, b = index.search(block, distance, labels)
        if len(a):
            labels = _join(labels, a, b)
    out = np.empty(len(prints), np.int64)
    out[index.order] = index.order[labels]
    return out
