"""Mining hard negatives: close vectors of another label, for contrastive training.

For each anchor, the closest vectors of its own label are its positives. A hard negative has another
label and a score within a window below that of a positive: close enough to teach something, and not
so close that it is likely mislabelled. Vectors are held by dimension. Each anchor reads dimensions in
descending order of its own magnitude there, and bounds on what the rest can add drop candidates
until exact scores decide among the few that are left.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trailhead.llm.shared_files import written

#: Vectors in one shard and anchors in one block, about: what one task holds.
SHARD_VECTORS, ANCHOR_BLOCK = 16_384, 16_384
#: Dimensions read between two looks at the bounds.
STEP = 8
#: Scores up to these are exact in 64-bit integers and in doubles.
LARGEST_SCORE, EXACT_DOUBLE = 1 << 62, 1 << 53

Bounds = Callable[[np.ndarray, np.ndarray], np.ndarray]


def whole_numbers(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of each component; null if one is missing, not finite or so large that scores could pass ``LARGEST_SCORE``."""
    greatest = F.sqrt(F.lit(float(LARGEST_SCORE)) / F.size(vector))
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) * scale < greatest))
    return F.when(usable & (F.size(vector) > 0), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


class Shard:
    """Vectors by dimension, with the least and greatest component in each."""

    def __init__(self, rows: pa.Table, exact: type):
        self.ids, self.labels = rows["id"].to_numpy(), rows["label"].combine_chunks()
        flat = rows["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(exact)
        self.columns = np.ascontiguousarray(flat.reshape(len(rows), -1).T)
        self.low, self.high = self.columns.min(axis=1), self.columns.max(axis=1)

    def scan(self, anchor: np.ndarray, candidates: np.ndarray, possible: Bounds) -> tuple[np.ndarray, np.ndarray]:
        """Ids and exact scores of those ``candidates`` (a bitmap) that ``possible`` never rules out.

        ``possible`` takes the least and greatest score that each candidate left can still reach.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        weights = anchor[order]
        ends = weights * self.low[order], weights * self.high[order]
        # What the dimensions from each place on can add, at least and at most.
        least, most = (np.append(np.cumsum(part(*ends)[::-1])[::-1], 0) for part in (np.minimum, np.maximum))
        rows = np.flatnonzero(candidates)
        scores = np.zeros(len(rows), self.columns.dtype)
        for begin in range(0, len(order), STEP):
            if not len(rows):
                break
            read = order[begin : begin + STEP]
            scores = scores + weights[begin : begin + STEP] @ self.columns[read[:, None], rows]
            done = begin + len(read)
            left = possible(scores + least[done], scores + most[done])
            if not left.all():
                rows, scores = rows[left], scores[left]
        return self.ids[rows], scores.astype(np.int64)


def kth(values: np.ndarray, k: int) -> float:
    """The ``k``-th greatest value; below all if there are fewer."""
    return np.partition(values, -k)[-k] if len(values) >= k else -np.inf


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> list[tuple[int, int]]:
    """The ``k`` greatest scores, ties to smaller ids."""
    order = np.lexsort((ids, -scores))[:k]
    return list(zip(ids[order].tolist(), scores[order].tolist(), strict=True))


def score_window(positive: int, low_percent: int, high_percent: int) -> tuple[int, int]:
    """Least and greatest whole score between these shares of a positive's score."""
    return -(-low_percent * positive // 100), high_percent * positive // 100


def same_label(shard: Shard, anchor: dict, k: int) -> list[tuple[int, int, int | None]]:
    """The ``k`` best other vectors of the anchor's label in one shard."""
    candidates = _with_label(shard, anchor) & (shard.ids != anchor["id"])
    found = shard.scan(anchor["vector"], candidates, lambda low, high: high >= kth(low, k))
    return [(*one, None) for one in best(*found, k)]


def in_windows(shard: Shard, anchor: dict, k: int, low_percent: int, high_percent: int) -> list[tuple[int, int, int | None]]:
    """For each score of a positive, the ``k`` best vectors of other labels in its window."""
    windows = {positive: score_window(positive, low_percent, high_percent) for positive in anchor["positives"]}

    def possible(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        left = np.zeros(len(low), bool)
        for least, most in windows.values():
            certain = (low >= least) & (high <= most)
            left |= (high >= max(least, kth(low[certain], k))) & (low <= most)
        return left

    ids, scores = shard.scan(anchor["vector"], ~_with_label(shard, anchor) & (shard.ids != anchor["id"]), possible)
    found = []
    for positive, (least, most) in windows.items():
        inside = (scores >= least) & (scores <= most)
        found += [(*one, positive) for one in best(ids[inside], scores[inside], k)]
    return found


def _with_label(shard: Shard, anchor: dict) -> np.ndarray:
    return pc.equal(shard.labels, anchor["label"]).to_numpy(zero_copy_only=False)


def scan_shards(vectors: DataFrame, anchors: DataFrame, of_anchor: Callable, shards: int, exact: type) -> DataFrame:
    """``anchor_id, id, score, positive_score`` that ``of_anchor`` finds for each anchor in each shard.

    Every anchor has to meet every vector, so blocks of anchors and shards of vectors meet pair by
    pair. A task holds one of each.
    """
    blocks = -(-anchors.count() // ANCHOR_BLOCK) or 1

    def of_block(held: pa.Table, block: pa.Table) -> pa.Table:
        found = []
        if len(held) and len(block):
            shard = Shard(held, exact)
            columns = {name: block[name].to_pylist() for name in block.column_names if name not in ("vector", "label")}
            wanted = block["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(exact).reshape(len(block), -1)
            for row in range(len(block)):
                anchor = {name: values[row] for name, values in columns.items()} | {"vector": wanted[row], "label": block["label"][row]}
                found += [(anchor["id"], *one) for one in of_anchor(shard, anchor)]
        names = ("anchor_id", "id", "score", "positive_score")
        return pa.table({name: pa.array([one[i] for one in found], pa.int64()) for i, name in enumerate(names)})

    def part(count: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")

    def all_of(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    keys = ["size", "shard", "block"]
    held = vectors.withColumn("shard", part(shards)).withColumn("block", all_of(blocks))
    asked = anchors.withColumn("block", part(blocks)).withColumn("shard", all_of(shards))
    return held.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(of_block, "anchor_id long, id long, score long, positive_score long")


def ranked(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The ``k`` best rows of each key over all shards, with their ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    low_percent: int = 50,
    high_percent: int = 95,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Scores are inner products of ``floor(scale * x)``. The positives of an anchor are the
    ``positives`` best other rows of its label. For each, the ``negatives`` best rows of other labels
    follow whose score lies between ``low_percent`` and ``high_percent`` of the positive's score; ties
    go to smaller ids, and where there are fewer, all are given. A pair without any has no row.

    Rows without an id or label take no part, nor do vectors that are null, empty, or hold a missing,
    infinite or huge component (a million, in 64 dimensions at scale 256); only vectors of one length are compared. Rows
    that repeat an id are candidates each, but never for one another; of repeated anchors, the
    smallest by label and vector counts. Other columns are ignored; an empty table gives no rows.
    """
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(label_col).alias("label"),
        whole_numbers(F.col(vector_col), scale).alias("vector"),
        is_anchor.alias("anchor"),
    )
    usable = rows.where("id is not null and label is not null and vector is not null").withColumn("size", F.size("vector"))
    stored = written(usable, "labelled-vectors")
    greatest = F.array_max(F.transform("vector", F.abs))
    total, sum_bound = stored.agg(F.count("*"), F.max(F.col("size") * greatest.cast("double") * greatest)).first()
    # Bounds add two such sums.
    exact = np.float64 if 4 * (sum_bound or 0) < EXACT_DOUBLE else np.int64
    shards = -(-total // SHARD_VECTORS) or 1
    held = stored.select("size", "id", "label", "vector")
    first = F.min(F.struct("label", "vector", "size")).alias("row")
    anchors = written(stored.where("anchor").groupBy("id").agg(first).select("id", "row.*"), "anchors")

    near = scan_shards(held, anchors, lambda shard, anchor: same_label(shard, anchor, positives), shards, exact)
    pairs = written(
        ranked(near, ["anchor_id"], positives).select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")),
        "positives",
    )
    scores = pairs.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("positive_score").alias("positives"))
    found = scan_shards(
        held,
        anchors.join(scores, "id"),
        lambda shard, anchor: in_windows(shard, anchor, negatives, low_percent, high_percent),
        shards,
        exact,
    )
    keys = ["anchor_id", "positive_score"]
    return pairs.join(ranked(found, keys, negatives), keys).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
