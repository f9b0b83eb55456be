"""Sharding a corpus by a minimax contiguous partition.

Documents are ordered by the hash of their text, so equal texts stand together, and cut into
atomic groups of neighbouring hashes. The smallest shard capacity for which a greedy pass needs no
more shards than asked for is found by binary search over the groups' sizes; the cuts follow it.
Groups that are large for a shard, such as many copies of one text, are dealt out before the cuts.
"""

from __future__ import annotations

from bisect import bisect_right

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailhead.llm.numbering import numbered
from trailhead.llm.shared_files import table, written

#: Atomic groups at most; the driver holds one number for each.
GROUP_BITS = 16
#: A group above this part of an even share (one in so many) is large.
LARGE_PART = 16


def greedy_cuts(sizes: list[int], capacity: int, held: list[int]) -> list[int] | None:
    """Index of the first group of each shard when shards are filled in order up to ``capacity``.

    ``held`` is what each shard holds before. None when the shards can't take all groups.
    """
    cuts, used = [0], held[0]
    for i, size in enumerate(sizes):
        while used + size > capacity:
            if len(cuts) == len(held):
                return None
            used = held[len(cuts)]
            cuts.append(i)
        used += size
    return cuts


def minimax_cuts(sizes: list[int], shards: int, held: list[int] | None = None) -> list[int]:
    """First group of each shard for the smallest capacity that ``shards`` contiguous shards can keep to.

    Shards that ``held`` already fills beyond the capacity take no group.
    """
    held = held or [0] * shards
    low, high = max([1, *sizes]), max(1, max(held) + sum(sizes))
    while low < high:
        middle = (low + high) // 2
        if greedy_cuts(sizes, middle, held):
            high = middle
        else:
            low = middle + 1
    return greedy_cuts(sizes, low, held) or [0]


def shard_of_groups(sizes: list[int], shards: int) -> list[int]:
    """The shard of each group.

    Large groups would leave gaps in the shards before them, or set the capacity of all. So they
    are placed first, each in the emptiest shard, and the cuts run through the others.
    """
    least = sum(sizes) / (shards * LARGE_PART)
    held, placed = [0] * shards, [0] * len(sizes)
    for i in sorted((i for i, size in enumerate(sizes) if size > least), key=lambda i: -sizes[i]):
        placed[i] = held.index(min(held))
        held[placed[i]] += sizes[i]
    others = [i for i, size in enumerate(sizes) if size <= least]
    cuts = minimax_cuts([sizes[i] for i in others], shards, held)
    for place, i in enumerate(others):
        placed[i] = bisect_right(cuts, place) - 1
    return placed


def shard_documents(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Places every row: ``id_col, size, text_crc32, law, shard, slot, grown_shard``.

    ``size`` is the text's UTF-8 bytes plus 8, and shards are near equal in it (law ``bytes``).
    Equal texts share a shard; it is larger than the others only if they exceed an even share. Null
    counts as empty. Slots run from 0 without gaps in each shard. ``grown_shard`` is null: another
    number of shards means new cuts. Repeated rows and null ids get slots of their own; an empty
    table gives an empty result. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = written(
        docs.select(
            F.col(id_col).alias("id"),
            (F.octet_length(text) + 8).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.shiftrightunsigned(F.xxhash64(text), 64 - GROUP_BITS).cast("int").alias("group"),
        ),
        "sharding-rows",
    )
    groups = sorted((r.group, r.size) for r in rows.groupBy("group").agg(F.sum("size").alias("size")).collect())
    shard_of = shard_of_groups([size for _, size in groups], shards)
    places = [(group, shard) for (group, _), shard in zip(groups, shard_of, strict=True)]
    sharded = rows.join(F.broadcast(docs.sparkSession.createDataFrame(places, "group int, shard int")), "group")
    placed = numbered(sharded.select("id", "size", "text_crc32", "shard"), ["shard"], ["id", "text_crc32"], "slot")
    return placed.select(
        F.col("id").alias(id_col),
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of near equal bytes."""
    return shard_documents(table(spark, folder, "documents"), 24)
