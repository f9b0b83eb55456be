"""Hard negatives against plain Python over all pairs."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from trailhead.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label string, id string, score string, anchor string, vector string"


def plain(rows, positives, negatives, low, high, scale):
    used = [
        (i, [math.floor(x * scale) for x in v], label)
        for i, v, label in rows
        if i is not None and label is not None and v and all(x is not None and math.isfinite(x) and abs(x) < 1e9 for x in v)
    ]
    out = set()
    for i, v, label in used:
        if i % 5:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, w, other in used if j != i and len(w) == len(v))
        for p, positive, _ in [one for one in scored if one[2] == label][:positives]:
            window = [(-s, j) for s, j, other in scored if other != label and low * -p <= 100 * -s <= high * -p]
            out |= {(i, positive, rank, j, -p, s) for rank, (s, j) in enumerate(window[:negatives], 1)}
    return out


def made_rows(size, factor):
    """Three made-up clusters with some rows between them, ties, repeats and unusable vectors."""
    rng = random.Random(size)
    centres = [[rng.gauss(0, 1) for _ in range(size)] for _ in range(3)]
    rows = []
    for i in range(160):
        centre = centres[i % 3]
        vector = [factor * (0.5 * c + rng.gauss(0, 0.6)) for c in centre]
        rows.append((i, vector, "abc"[i % 3 if i % 7 else (i + 1) % 3]))
    rows += [(200 + n, rows[12][1], "b") for n in range(6)]
    rows += [(300, None, "a"), (305, [], "a"), (310, [None] * size, "a"), (315, [math.nan] * size, "b"), (320, [math.inf] * size, "b"), (335, [1e30] * size, "a")]
    return [*rows, (325, rows[3][1], None), (None, rows[3][1], "a"), (330, [1.0, 2.0], "a")]


@pytest.mark.parametrize(("size", "factor", "shard", "block"), [(20, 1, 16_384, 16_384), (20, 1, 40, 7), (9, 300_000, 50, 16_384)])
def test_all_pairs(spark, monkeypatch, size, factor, shard, block):
    monkeypatch.setattr(hard_negatives, "SHARD_VECTORS", shard)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", block)
    rows = made_rows(size, factor)
    table = spark.createDataFrame([(*row, "x", "y", "z", None) for row in rows], SCHEMA)
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 5 == 0).collect()
    expected = plain(rows, 5, 3, 50, 95, 256)
    assert len(expected) > 100
    assert len(found) == len(expected)
    assert {tuple(row) for row in found} == expected


def test_bounds_drop_candidates(monkeypatch):
    """Most candidates are gone before all dimensions are read."""
    import numpy as np
    import pyarrow as pa

    rng = np.random.default_rng(5)
    vectors = np.floor(256 * rng.normal(0, 0.02, (2_000, 64)))
    vectors[:20, :8] += 100
    flat = pa.array(vectors.ravel())
    lists = pa.ListArray.from_arrays(pa.array(np.arange(0, vectors.size + 1, 64), pa.int32()), flat)
    shard = hard_negatives.Shard(pa.table({"id": np.arange(2_000), "label": ["a"] * 2_000, "vector": lists}), np.float64)
    left = []

    def possible(low, high):
        left.append(len(low))
        return high >= hard_negatives.kth(low, 5)

    shard.scan(vectors[0], np.ones(2_000, bool), possible)
    assert left[1] < 100


def test_repeated_and_missing_rows(spark):
    rows = [(0, [1.0, 0.0], "a"), (0, [1.0, 0.0], "a"), (1, [1.0, 0.1], "a"), (2, [0.8, 0.0], "b"), (2, [0.8, 0.0], "b")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")
    found = hard_negatives.hard_negatives(table, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [tuple(row)[:4] for row in found] == [(0, 1, 1, 2), (0, 1, 2, 2)]
    assert hard_negatives.hard_negatives(table.limit(0), F.col("vec_id") == 0).count() == 0
