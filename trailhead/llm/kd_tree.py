"""A KD-tree over integer vectors, searched for the greatest inner products."""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np

LEAF_VECTORS = 512


class Node(NamedTuple):
    """Tight bounds of the vectors ``rows``; an inner node has two children."""

    low: np.ndarray
    high: np.ndarray
    rows: np.ndarray
    children: tuple[Node, ...]


def build(vectors: np.ndarray, rows: np.ndarray | None = None) -> Node:
    """Splits at the median of the widest dimension until a leaf holds few vectors."""
    rows = np.arange(len(vectors)) if rows is None else rows
    low, high = vectors[rows].min(axis=0), vectors[rows].max(axis=0)
    if len(rows) <= LEAF_VECTORS or (low == high).all():
        return Node(low, high, rows, ())
    order = rows[np.argsort(vectors[rows, np.argmax(high - low)], kind="stable")]
    half = len(order) // 2
    return Node(low, high, rows, (build(vectors, order[:half]), build(vectors, order[half:])))


def lowest(vectors: np.ndarray) -> float | int:
    """What is below every inner product, in the type of ``vectors``."""
    return -np.inf if vectors.dtype.kind == "f" else np.iinfo(np.int64).min


def upper_bounds(node: Node, queries: np.ndarray) -> np.ndarray:
    """The greatest inner product that each query could have with any point of the node's box."""
    return np.maximum(queries, 0) @ node.high + np.minimum(queries, 0) @ node.low


def search(
    vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int, floor: np.ndarray
) -> list[tuple[int, int, int]]:
    """``(query_id, id, score)`` of the best ``k`` vectors of each query, without those of its own id.

    Nodes are visited in order of their best bound. A query skips a node that cannot reach its kth
    score so far, which starts at ``floor``, the kth score known from elsewhere.
    """
    none = lowest(vectors)
    scores = np.full((len(queries), k), none)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)
    root = build(vectors)
    frontier = [(0.0, 0, root, upper_bounds(root, queries))]
    made = 1
    while frontier:
        _, _, node, bounds = heapq.heappop(frontier)
        open_ = np.flatnonzero(bounds >= np.maximum(scores[:, -1], floor))
        if not len(open_):
            continue
        if node.children:
            for child in node.children:
                reach = np.full(len(queries), none)
                reach[open_] = upper_bounds(child, queries[open_])
                heapq.heappush(frontier, (-float(reach.max()), made, child, reach))
                made += 1
            continue
        products = queries[open_] @ vectors[node.rows].T
        products[query_ids[open_, None] == ids[None, node.rows]] = none
        both = np.concatenate([scores[open_], products], axis=1)
        names = np.concatenate([found[open_], np.broadcast_to(ids[node.rows], products.shape)], axis=1)
        # ``~`` turns the order of whole numbers round without an overflow.
        best = np.lexsort((names, -both if both.dtype.kind == "f" else ~both), axis=1)[:, :k]
        scores[open_], found[open_] = np.take_along_axis(both, best, 1), np.take_along_axis(names, best, 1)
    rows, places = np.nonzero((scores > none) & (scores >= floor[:, None]))
    return list(
        zip(query_ids[rows].tolist(), found[rows, places].tolist(), scores[rows, places].astype(np.int64).tolist(), strict=True)
    )
