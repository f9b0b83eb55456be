"""Exact deduplication through an extendible-hash index kept on shared files.

The index holds one entry per distinct text: its hash key, the smallest document id, the number of
copies and the SHA-256. Keys are spread over buckets by their leading bits; a directory gives each
bucket's depth, and a bucket that holds too many entries is split by one more bit until all fit.
Entries are stored in key order, so each task owns a range of keys. Two texts with one key form a
chain: they are told apart by their bytes, never by the hash alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trailhead.llm.shared_files import table, written

#: Leading key bits by which the directory counts entries; the deepest bucket has this depth.
DIRECTORY_BITS = 16
BUCKET_ENTRIES = 65_536


def normalized_text(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space; null reads as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def directory(entries: DataFrame, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """Bucket of each leading-bits cell: ``cell, depth, bucket``.

    Starts with one bucket and doubles: cells whose bucket is overfull at one depth go on to the
    next, the rest keep theirs. Works on counts per cell, at most 2**DIRECTORY_BITS rows.
    """
    cells = entries.groupBy("cell").agg(F.count("*").alias("entries")).collect()
    open_cells = {row.cell: row.entries for row in cells}
    found: list[tuple[int, int, int]] = []
    for depth in range(DIRECTORY_BITS + 1):
        shift = DIRECTORY_BITS - depth
        load: dict[int, int] = {}
        for cell, count in open_cells.items():
            load[cell >> shift] = load.get(cell >> shift, 0) + count
        fits = {c for c in open_cells if load[c >> shift] <= bucket_entries or depth == DIRECTORY_BITS}
        found += [(c, depth, (c >> shift) << shift) for c in sorted(fits)]
        open_cells = {c: n for c, n in open_cells.items() if c not in fits}
    return entries.sparkSession.createDataFrame(found, "cell int, depth int, bucket int")


def text_index(rows: DataFrame, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """The stored index of ``rows`` (id, key, normal): one entry per distinct text.

    Copies are combined within each task before texts move, so a text that a third of all rows
    share travels once per task. ``chained`` counts the texts that share an entry's key.
    """
    entries = written(
        rows.groupBy("key", "normal")
        .agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
        .select(
            "key",
            F.shiftrightunsigned("key", 64 - DIRECTORY_BITS).cast("int").alias("cell"),
            "keep_id",
            "group_size",
            F.sha2(F.col("normal").cast("binary"), 256).alias("text_sha256"),
        ),
        "dedup-entries",
    )
    chained = F.count("*").over(Window.partitionBy("key")).alias("chained")
    return written(
        entries.join(F.broadcast(directory(entries, bucket_entries)), "cell")
        .select("bucket", "depth", "key", "keep_id", "group_size", "text_sha256", chained)
        .repartitionByRange("bucket", "key")
        .sortWithinPartitions("bucket", "key"),
        "dedup-index",
    )


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", key_bits: int = 64, bucket_entries: int = BUCKET_ENTRIES
) -> DataFrame:
    """One row per row of ``docs``: ``id_col, keep_id, group_size, kept, text_sha256``.

    Texts are equal when identical after white-space runs become one space. Null counts as empty,
    and all empty texts form one group. The smallest id of a group stays; rows that repeat both id
    and text are all marked alike. A null id never stays unless its whole group has none. Other
    columns of ``docs`` are ignored. An empty table gives an empty result. ``key_bits`` shortens
    the hash key, which only makes chains longer.
    """
    rows = docs.select(F.col(id_col).alias("id"), normalized_text(F.col(text_col)).alias("normal")).withColumn(
        "key", F.shiftright(F.xxhash64("normal"), 64 - key_bits) if key_bits < 64 else F.xxhash64("normal")
    )
    index = text_index(rows, bucket_entries)
    found = ["id", "keep_id", "group_size", "text_sha256"]
    plain = rows.select("id", "key").join(index.where("chained = 1"), "key").select(*found)
    chains = index.where("chained > 1")
    if not chains.isEmpty():
        # Texts of chained keys are compared in full.
        chained = rows.join(chains.select("key").distinct(), "key", "left_semi")
        heads = chained.groupBy("key", "normal").agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
        plain = plain.unionByName(
            chained.join(heads, ["key", "normal"]).select(
                "id", "keep_id", "group_size", F.sha2(F.col("normal").cast("binary"), 256).alias("text_sha256")
            )
        )
    return plain.select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stands for its text."""
    return exact_duplicates(table(spark, folder, "documents"))
