"""Pairs of similar sets that connect a group, without the pairs that earlier ones make needless."""

from __future__ import annotations

import numpy as np


def connect(labels: np.ndarray, first: np.ndarray, second: np.ndarray) -> list[tuple[int, int]]:
    """Gives both rows of each pair one label, in place; returns the pairs whose labels differed."""
    joined = []
    while len(apart := np.flatnonzero(labels[first] != labels[second])):
        first, second = first[apart], second[apart]
        joined.append((int(first[0]), int(second[0])))
        labels[labels == labels[second[0]]] = labels[first[0]]
    return joined


def joining_pairs(sets: list[np.ndarray], groups: np.ndarray, sides: np.ndarray, percent: int) -> np.ndarray:
    """Row numbers of pairs of ``sets`` whose Jaccard similarity reaches ``percent``, as two rows.

    Sets of one of ``groups`` are known to be connected. The pairs connect the others as all similar
    pairs from different ``sides`` would, and are fewer than the sets.
    """
    sizes = np.array([len(elements) for elements in sets], np.int64)
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1].astype(np.int32)
    coded = np.split(codes, np.cumsum(sizes)[:-1])
    labels = np.unique(groups, return_inverse=True)[1]
    held = np.zeros(len(codes), bool)
    found: list[tuple[int, int]] = []
    for row in range(len(sets) - 1):
        rest = slice(row + 1, None)
        close = 100 * np.minimum(sizes[rest], sizes[row]) >= percent * np.maximum(sizes[rest], sizes[row])
        others = row + 1 + np.flatnonzero(close & (labels[rest] != labels[row]) & (sides[rest] != sides[row]))
        if not len(others):
            continue
        held[coded[row]] = True
        ends = np.cumsum(sizes[others])
        common = np.add.reduceat(held[np.concatenate([coded[other] for other in others.tolist()])], ends - sizes[others], dtype=np.int64)
        held[coded[row]] = False
        similar = others[100 * common >= percent * (sizes[row] + sizes[others] - common)]
        found += connect(labels, np.full(len(similar), row), similar)
    return np.array(found, np.int64).reshape(-1, 2).T
