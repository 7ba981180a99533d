"""Byte-pair merges with segment trees over the ranks of adjacent pairs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WIDTHS = (8, 16, 32, 64)
CELLS_TOGETHER = 200_000
SLOT_BITS = 20


def _slot(pair: np.ndarray, factor: np.uint64) -> np.ndarray:
    return (pair.astype(np.uint64) * factor >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


class MergeTrees:
    """Applies merges in order of rank, leftmost first.

    Leaf i of a word's tree holds rank and place of the pair that starts at
    symbol i, so the root names the next merge; a merge changes three leaves and
    their ancestors. Short words are merged side by side, one merge each at a
    time; a longer one has a tree of its own.
    """

    def __init__(self, first: list[int], merges: list[tuple[int, int, int]]):
        """`first` is the id of each byte; `merges` are (left, right, result) in order of rank."""
        self.first = np.array(first, np.int64)
        table = np.array(merges, np.int64).reshape(-1, 3)
        self.none = len(merges)
        self.results = table[:, 2]
        pairs = table[:, 0] << 32 | table[:, 1]
        self.rank = {pair: rank for rank, pair in enumerate(pairs.tolist())}
        self.pairs = np.append(pairs, -1)
        self.slots = self._hashed(pairs)
        self.of_bytes = self.ranks(self.first[:, None], self.first).astype(np.int32)

    def _hashed(self, pairs: np.ndarray) -> list[tuple[np.uint64, np.ndarray]]:
        """Hash tables from pair to rank; pairs that lose their slot to another go to the next table."""
        tables, left = [], np.arange(len(pairs))
        rng = np.random.default_rng(1)
        while len(left) or not tables:
            factor, slots = np.uint64(rng.integers(1 << 62, 1 << 63) | 1), np.full(1 << SLOT_BITS, self.none, np.int32)
            at = _slot(pairs[left], factor)
            slots[at] = left
            tables.append((factor, slots))
            left = left[slots[at] != left]
        return tables

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair; the number of merges where it has none."""
        pair = left << 32 | right
        out = None
        for factor, slots in self.slots:
            rank = slots.take(_slot(pair, factor))
            rank = np.where(self.pairs.take(rank) == pair, rank, self.none)
            out = rank if out is None else np.minimum(out, rank)
        return out.astype(np.int64)

    def encode(self, words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Groups of words: their places in `words`, the number of ids of each, and all ids end to end."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        width = np.array(WIDTHS)[np.minimum(np.searchsorted(WIDTHS, sizes), len(WIDTHS) - 1)]
        width[sizes > WIDTHS[-1]] = 0
        for w in WIDTHS:
            alike = np.flatnonzero(width == w)
            for at in range(0, len(alike), CELLS_TOGETHER // w):
                some = alike[at:at + CELLS_TOGETHER // w]
                yield some, *self._together([words[i] for i in some], sizes[some], w)
        for i in np.flatnonzero(width == 0):
            ids = np.array(self.one(self.first[np.frombuffer(words[i], np.uint8)].tolist()), np.int32)
            yield np.array([i]), np.array([len(ids)]), ids

    def _together(self, words: list[bytes], sizes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Row r of `tree` is the tree of word r: its root at 1, its leaves from `width` on, leaf 0 unused."""
        none, rows = self.none * width, len(words)
        letters = np.zeros((rows, width + 1), np.uint8)
        inside = np.arange(width + 1) < sizes[:, None]
        letters[inside] = np.frombuffer(b"".join(words), np.uint8)
        ids = np.where(inside, self.first[letters], -1)
        after = np.tile(np.arange(1, width + 2), (rows, 1))
        before = np.tile(np.arange(-1, width), (rows, 1))
        tree = np.full((rows, 2 * width), none, np.int64)
        leaves = self.of_bytes[letters[:, :-1], letters[:, 1:]] * np.int64(width) + np.arange(width)
        tree[:, width:] = np.where(inside[:, 1:], np.minimum(leaves, none), none)
        size = width
        while size > 1:
            tree[:, size // 2:size] = np.minimum(tree[:, size:2 * size:2], tree[:, size + 1:2 * size:2])
            size //= 2
        flat_ids, flat_after, flat_before, flat = ids.ravel(), after.ravel(), before.ravel(), tree.ravel()
        row = np.flatnonzero(tree[:, 1] < none)
        while len(row):
            cell, root = row * (width + 1), row * (2 * width)
            rank, i = np.divmod(flat.take(root + 1), width)
            j = flat_after.take(cell + i)
            k = flat_after.take(cell + j)
            h = flat_before.take(cell + i)
            has, made = h >= 0, self.results.take(rank)
            h = np.where(has, h, j)
            flat_ids[cell + i], flat_ids[cell + j] = made, -1
            flat_after[cell + i], flat_before[cell + np.minimum(k, width)] = k, i
            right, left = self.ranks(np.stack([made, flat_ids.take(cell + h)]),
                                     np.stack([flat_ids.take(cell + np.minimum(k, width)), made]))
            flat[root + width + j] = none
            flat[root + width + i] = np.minimum(right * width + i, none)
            flat[root + width + h] = np.where(has, np.minimum(left * width + h, none), none)
            at = np.stack([i, j, h]) + width
            while at[0, 0] > 1:
                at >>= 1
                below = root + 2 * at
                flat[root + at] = np.minimum(flat.take(below), flat.take(below + 1))
            row = row[flat.take(root + 1) < none]
        kept = ids >= 0
        return kept.sum(1), ids[kept].astype(np.int32)

    def one(self, ids: list[int]) -> list[int]:
        """The ids of one word of any length."""
        n, rank, none = len(ids), self.rank.get, len(ids) * len(self.results)
        size = 1 << (n - 1).bit_length()
        tree = [none] * (2 * size)
        for i in range(n - 1):
            if (r := rank(ids[i] << 32 | ids[i + 1])) is not None:
                tree[size + i] = r * n + i
        for k in range(size - 1, 0, -1):
            tree[k] = min(tree[2 * k], tree[2 * k + 1])
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while tree[1] < none:
            r, i = divmod(tree[1], n)
            j = after[i]
            k = after[i] = after[j]
            ids[i], ids[j] = self.results[r].item(), -1
            pairs = {j: None, i: None}
            if k < n:
                before[k] = i
                pairs[i] = rank(ids[i] << 32 | ids[k])
            if before[i] >= 0:
                pairs[before[i]] = rank(ids[before[i]] << 32 | ids[i])
            for leaf, r in pairs.items():
                at = size + leaf
                tree[at] = none if r is None else r * n + leaf
                while at > 1:
                    at >>= 1
                    tree[at] = min(tree[2 * at], tree[2 * at + 1])
        return [x for x in ids if x >= 0]
