"""Signature trees: which sets of a group could be similar, by OR-combined bitmaps.

A set's signature has a bit for each of its elements' hashes. A tree node holds the OR of the
signatures below it and the range of their sizes, so the common bits of two nodes bound the overlap
of any set in one with any set in the other.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

LEAF_SETS = 32
LEAST_WORDS = 2


def signature(elements: np.ndarray) -> bytes:
    """A bitmap of at least four bits an element, its length a power of two."""
    words = LEAST_WORDS
    while words * 16 < len(elements):
        words *= 2
    bits = np.zeros(words * 64, np.uint8)
    bits[(elements % np.uint64(words * 64)).astype(np.int64)] = 1
    return np.packbits(bits, bitorder="little").tobytes()


def folded(bits: np.ndarray, words: int) -> np.ndarray:
    """Signatures (the last axis) brought down to ``words`` by OR."""
    return np.bitwise_or.reduce(bits.reshape(*bits.shape[:-1], -1, words), axis=-2)


class Node(NamedTuple):
    """Sets ``rows`` with the OR of their signatures and their least and greatest size.

    ``lost`` has the most elements of one set that share a bit with another, for each length to
    which signatures may be folded.
    """

    rows: np.ndarray
    bits: np.ndarray
    least: int
    most: int
    lost: dict[int, int]
    group: int | None
    children: tuple[Node, ...]


class SignatureTree:
    """Sets of ``sizes`` with ``signatures``; sets of one ``group`` are known to be connected."""

    def __init__(self, sizes: np.ndarray, groups: np.ndarray, signatures: list[bytes]):
        self.sizes, self.groups = sizes, groups
        self.signatures = [np.frombuffer(s, np.uint64) for s in signatures]
        order = np.lexsort((groups, sizes))
        nodes = [self._leaf(order[at : at + LEAF_SETS]) for at in range(0, len(order), LEAF_SETS)]
        while len(nodes) > 1:
            nodes = [self._joined(nodes[at : at + 2]) for at in range(0, len(nodes), 2)]
        self.root = nodes[0]

    def _matrix(self, rows: np.ndarray) -> np.ndarray:
        words = min(len(self.signatures[row]) for row in rows)
        return np.stack([folded(self.signatures[row], words) for row in rows])

    def _leaf(self, rows: np.ndarray) -> Node:
        groups = set(self.groups[rows].tolist())
        matrix, sizes, lost = self._matrix(rows), self.sizes[rows], {}
        bits = np.bitwise_or.reduce(matrix, axis=0)
        while len(self.sizes) > LEAF_SETS and matrix.shape[1] >= LEAST_WORDS:
            lost[matrix.shape[1]] = int((sizes - np.bitwise_count(matrix).sum(axis=1, dtype=np.int64)).max())
            matrix = folded(matrix, matrix.shape[1] // 2)
        return Node(rows, bits, int(sizes.min()), int(sizes.max()), lost, groups.pop() if len(groups) == 1 else None, ())

    def _joined(self, parts: list[Node]) -> Node:
        if len(parts) == 1:
            return parts[0]
        a, b = parts
        words = min(len(a.bits), len(b.bits))
        bits = folded(a.bits, words) | folded(b.bits, words)
        group = a.group if a.group == b.group else None
        rows = np.concatenate([a.rows, b.rows])
        lost = {size: max(a.lost[size], b.lost[size]) for size in a.lost.keys() & b.lost.keys()}
        return Node(rows, bits, min(a.least, b.least), max(a.most, b.most), lost, group, (a, b))

    def pairs(self, percent: int, labels: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Row numbers of pairs, not of one group, whose Jaccard similarity may reach ``percent``.

        Pairs with equal ``labels`` are left out. The caller may change labels between two results.
        """
        stack = [(self.root, self.root)]
        while stack:
            a, b = stack.pop()
            if a.group is not None and a.group == b.group:
                continue
            label = labels[a.rows[0]]
            if (labels[a.rows] == label).all() and (labels[b.rows] == label).all():
                continue
            if 100 * min(a.most, b.most) < percent * max(a.least, b.least):
                continue
            if a is not b:
                words = min(len(a.bits), len(b.bits))
                common = int(np.bitwise_count(folded(a.bits, words) & folded(b.bits, words)).sum())
                overlap = common + min(a.lost[words], b.lost[words])
                if not self._may_reach(overlap, a.least + b.least, percent):
                    continue
            if not a.children and not b.children:
                yield from self._leaf_pairs(a, b, percent, labels)
            elif a is b:
                left, right = a.children
                stack += [(left, left), (left, right), (right, right)]
            elif a.children and (not b.children or len(a.rows) >= len(b.rows)):
                stack += [(child, b) for child in a.children]
            else:
                stack += [(a, child) for child in b.children]

    @staticmethod
    def _may_reach(overlap, total, percent: int):
        return (100 + percent) * overlap >= percent * total

    def _leaf_pairs(self, a: Node, b: Node, percent: int, labels: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        rows = a.rows if a is b else np.concatenate([a.rows, b.rows])
        matrix = self._matrix(rows)
        lost = self.sizes[rows] - np.bitwise_count(matrix).sum(axis=1, dtype=np.int64)
        first, second = np.triu_indices(len(rows), 1) if a is b else (x.ravel() for x in np.mgrid[: len(a.rows), len(a.rows) : len(rows)])
        small, large = np.sort(self.sizes[rows[np.stack([first, second])]], axis=0)
        open_ = (100 * small >= percent * large) & (self.groups[rows[first]] != self.groups[rows[second]]) & (labels[rows[first]] != labels[rows[second]])
        first, second = first[open_], second[open_]
        common = np.bitwise_count(matrix[first] & matrix[second]).sum(axis=1, dtype=np.int64)
        overlap = common + np.minimum(lost[first], lost[second])
        may = self._may_reach(overlap, self.sizes[rows[first]] + self.sizes[rows[second]], percent)
        yield self._at_full_length(rows[first[may]], rows[second[may]], matrix.shape[1], percent)

    def _at_full_length(self, first: np.ndarray, second: np.ndarray, words: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Those of the pairs that also pass with signatures as long as both have, where ``words`` was shorter."""
        lengths = np.minimum(*(np.array([len(self.signatures[row]) for row in side], np.int64) for side in (first, second)))
        keep = lengths <= words
        for length in np.unique(lengths[~keep]).tolist():
            chosen = np.flatnonzero(lengths == length)
            rows, at = np.unique(np.stack([first[chosen], second[chosen]]), return_inverse=True)
            a, b = at.reshape(2, -1)
            matrix = np.stack([folded(self.signatures[row], length) for row in rows])
            lost = self.sizes[rows] - np.bitwise_count(matrix).sum(axis=1, dtype=np.int64)
            common = np.bitwise_count(matrix[a] & matrix[b]).sum(axis=1, dtype=np.int64)
            total = self.sizes[rows[a]] + self.sizes[rows[b]]
            keep[chosen] = self._may_reach(common + np.minimum(lost[a], lost[b]), total, percent)
        return first[keep], second[keep]
