"""Mixing sources to target weights by temperature.

Each source's share of all words is raised to one exponent and normalised. The exponent is found by
bisection, to meet a target entropy or to keep the rarest source from being repeated too often.
The weights are then realised as passes over each source: whole ones, and one that takes blocks of
documents in a shuffled order until the source's budget is met. Each block has a place in the mix, so
that reading in this order keeps the weights from beginning to end.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trailhead.llm.shared_files import table, written

#: Blocks of documents that each source is dealt into; a budget is met to within one of them.
BLOCKS = 256
MAX_REPEATS = 2.0
#: An entropy that needs more passes than this over some source is refused.
MOST_PASSES = 100
#: Columns that the mix adds.
MIX_COLUMNS = ("mix_pass", "mix_block", "mix_at")


def bisected(meets: Callable[[float], bool], high: float = 1.0) -> float:
    """The least exponent in [0, ``high``] that ``meets``, which holds from some exponent on; ``high`` if none does."""
    low = 0.0
    if meets(low):
        return low
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (low, middle) if meets(middle) else (middle, high)
    return high


def weights_at(words: dict[str | None, int], exponent: float) -> dict[str | None, float]:
    """Normalised weights of sources with ``words`` each."""
    total = sum(words.values())
    raised = {source: (count / total) ** exponent for source, count in words.items()}
    return {source: value / sum(raised.values()) for source, value in raised.items()}


def passes_at(words: dict[str | None, int], exponent: float) -> dict[str | None, float]:
    """Passes over each source that realise the weights while every source is read at least once."""
    weights = weights_at(words, exponent)
    budget = max(count / weights[source] for source, count in words.items())
    return {source: budget * weights[source] / count for source, count in words.items()}


def passes_for(words: dict[str | None, int], max_repeats: float | None, entropy: float | None) -> dict[str | None, float]:
    """Passes for the flattest mix within ``max_repeats``, or for the mix of ``entropy`` bits."""

    def bits(exponent: float) -> float:
        return -sum(w * math.log2(w) for w in weights_at(words, exponent).values() if w)

    if entropy is not None:
        # Above 1 the largest source gains weight, for mixes of less entropy than the sources have by themselves.
        high = 1.0
        while bits(high) > entropy and max(passes_at(words, high).values()) <= MOST_PASSES:
            high *= 2
        passes = passes_at(words, bisected(lambda exponent: bits(exponent) <= entropy, high))
        if max(passes.values()) > MOST_PASSES:
            raise ValueError(f"a mix of {entropy} bits would read a source more than {MOST_PASSES} times")
        return passes
    return passes_at(words, bisected(lambda exponent: max(passes_at(words, exponent).values()) <= max_repeats * (1 + 1e-9)))


def mix_sources(
    docs: DataFrame,
    max_repeats: float | None = MAX_REPEATS,
    entropy: float | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """``docs`` in the mix, with all their columns and where each row is read: ``mix_pass, mix_block, mix_at``.

    ``mix_at`` runs from 0 to 1; a reader who follows it meets every source at its weight throughout.
    Every document is read once (pass 0); those of rarer sources may come again in later passes.
    A null source is a source of its own. Texts without words weigh nothing: a source of such
    texts alone is read once. Rows that repeat an id stay together. Columns that already have one of
    these three names are replaced; others may have any name. An ``entropy`` that would take more than
    ``MOST_PASSES`` passes over a source raises a ``ValueError``. An empty table gives no rows.
    """
    block = F.pmod(F.xxhash64(id_col), F.lit(BLOCKS)).cast("int")
    counted = docs.select(
        F.col(source_col).alias("mix_source"),
        block.alias("mix_block"),
        F.regexp_count(F.coalesce(text_col, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).alias("words"),
    )
    blocks = written(counted.groupBy("mix_source", "mix_block").agg(F.sum("words").alias("words")), "mix-blocks")
    # One number for each source.
    words = {row.mix_source: row.words for row in blocks.groupBy("mix_source").agg(F.sum("words").alias("words")).collect()}
    passes = passes_for({s: n for s, n in words.items() if n}, max_repeats, entropy) if any(words.values()) else {}
    budget = docs.sparkSession.createDataFrame(
        [(s, n, passes.get(s, 1.0)) for s, n in words.items()], "budget_source string, total long, passes double"
    )
    shuffled = Window.partitionBy("mix_source", "mix_pass").orderBy(F.xxhash64("mix_source", "mix_pass", "mix_block"), "mix_block")
    read = F.col("mix_pass") * F.col("total") + F.col("before")
    taken = (
        blocks.join(budget, F.col("mix_source").eqNullSafe(F.col("budget_source")))
        .withColumn("mix_pass", F.explode(F.sequence(F.lit(0), F.ceil("passes").cast("int") - 1)))
        .withColumn("before", F.sum("words").over(shuffled.rowsBetween(Window.unboundedPreceding, 0)) - F.col("words"))
        .where((F.col("mix_pass") == 0) | (F.col("before") < (F.col("passes") - F.col("mix_pass")) * F.col("total")))
        .withColumn("mix_at", F.coalesce(F.try_divide(read, F.col("passes") * F.col("total")), F.lit(0.0)))
        .groupBy("mix_source", "mix_block")
        .agg(F.collect_list(F.struct("mix_pass", "mix_at")).alias("reads"))
    )
    kept = [name for name in docs.columns if name.lower() not in MIX_COLUMNS]
    # Names that no column of the documents has.
    prefix = "_" * (1 + max((len(name) - len(name.lstrip("_")) for name in docs.columns), default=0))
    taken = taken.withColumnsRenamed({name: prefix + name for name in taken.columns})
    placed = docs.select(*kept, block.alias("mix_block"))
    same = F.col(source_col).eqNullSafe(F.col(f"{prefix}mix_source")) & (F.col("mix_block") == F.col(f"{prefix}mix_block"))
    read_at = placed.join(taken, same).select(*kept, "mix_block", F.explode(f"{prefix}reads").alias(f"{prefix}read"))
    return read_at.select(*kept, F.col(f"{prefix}read.mix_pass").alias("mix_pass"), "mix_block", F.col(f"{prefix}read.mix_at").alias("mix_at"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in the mix, a row for each time one is read."""
    return mix_sources(table(spark, folder, "documents")).select("doc_id", "source", *MIX_COLUMNS)
