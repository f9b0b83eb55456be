"""Exact top-k search by inner product over sharded KD-trees."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trailhead.llm.kd_tree import lowest, search
from trailhead.llm.shared_files import table, written

#: Vectors in one shard, about: what one task holds in a tree.
SHARD_VECTORS = 16_384
#: Queries in one block, about: what one task compares with its shard.
QUERY_BLOCK = 4_096
SCALE = 1024


def whole_numbers(vector: Column) -> Column:
    """``floor(1024 * x)`` of each component; null unless all components are finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(finite & (F.size(vector) > 0), F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE)))


def _matrices(vectors: pa.Array, queries: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Both as rows of doubles if these hold every sum of products exactly, else of whole numbers, which are slower."""
    held, wanted = (part.flatten().to_numpy(zero_copy_only=False).reshape(-1, size) for part in (vectors, queries))
    as_doubles = held.astype(np.float64), wanted.astype(np.float64)
    greatest = np.abs(as_doubles[0]).max() * np.abs(as_doubles[1]).sum(axis=1).max()
    return as_doubles if greatest < 2**53 else (held, wanted)


def search_shards(vectors: DataFrame, queries: DataFrame, shards: int, blocks: int, k: int) -> DataFrame:
    """The best ``k`` of each of the first ``shards`` shards for each of ``queries``: ``query_id, vec_id, score``.

    ``vectors`` have ``size, shard, vec_id, vector``; ``queries`` have ``size, block, vec_id, vector, floor``,
    where ``floor`` is the kth score known so far, or null. Each task holds one shard and one block of queries.
    """

    def of_block(shard: pa.Table, block: pa.Table) -> pa.Table:
        rows = []
        if len(shard) and len(block):
            size = shard["size"][0].as_py()
            held, wanted = _matrices(shard["vector"].combine_chunks(), block["vector"].combine_chunks(), size)
            floor = np.array([lowest(held) if f is None else f for f in block["floor"].to_pylist()], held.dtype)
            rows = search(held, shard["vec_id"].to_numpy(), wanted, block["vec_id"].to_numpy(), k, floor)
        columns = list(zip(*rows, strict=True)) or [(), (), ()]
        return pa.table({name: pa.array(c, pa.int64()) for name, c in zip(("query_id", "vec_id", "score"), columns, strict=True)})

    def all_of(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    keys = ["size", "shard", "block"]
    held = vectors.where(F.col("shard") < shards).withColumn("block", all_of(blocks)).groupBy(*keys)
    return held.cogroup(queries.withColumn("shard", all_of(shards)).groupBy(*keys)).applyInArrow(of_block, "query_id long, vec_id long, score long")


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` greatest inner products of each query row with all other rows.

    Components count as ``floor(1024 * x)``, ties go to the smaller id, and a query with fewer
    partners gets them all. Vectors that are null, empty or hold null or non-finite components take
    no part, nor do rows without an id; only vectors of one length are compared. Rows that repeat
    an id are partners of others but never of each other. Other columns are ignored. An empty table
    gives no rows. Scores are exact as far as a long holds them and the sums that bound them.
    """
    whole = vectors.select(
        F.col(id_col).cast("long").alias("vec_id"), whole_numbers(F.col(vector_col)).alias("vector"), is_query.alias("query")
    ).where("vec_id is not null and vector is not null")
    stored = written(whole.withColumn("size", F.size("vector")), "whole-vectors")
    total, asked = stored.agg(F.count("*"), F.count_if("query")).first()

    def spread(parts: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")

    shards, blocks = -(-total // SHARD_VECTORS) or 1, -(-asked // QUERY_BLOCK) or 1
    held = stored.select("size", spread(shards).alias("shard"), "vec_id", "vector")
    queries = written(stored.where("query").select("size", spread(blocks).alias("block"), "vec_id", "vector"), "vector-queries")
    # The kth scores of one shard let all others skip what cannot do better.
    first = search_shards(held, queries.withColumn("floor", F.lit(None).cast("long")), 1, blocks, k)
    floors = first.groupBy(F.col("query_id").alias("vec_id")).agg(F.when(F.count("*") == k, F.min("score")).alias("floor"))
    found = search_shards(held, queries.join(floors, "vec_id", "left"), shards, blocks, k)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest of all embeddings for each whose id is divisible by 100."""
    return nearest_vectors(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
