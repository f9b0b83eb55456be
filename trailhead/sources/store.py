"""The activity store: rows of all exports, from which those of superseded exports can be removed.

The store has one partition per source. Compaction writes the partitions of sources that hold superseded
rows anew and leaves the files of all others as they are.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailhead.sources.exports import EXPORT_COLUMNS


def replace_sources(rows: DataFrame, store: str) -> None:
    """Replace the partitions of the sources in ``rows``; all others stay. Spark swaps each one in when all are written."""
    rows.select("source", *EXPORT_COLUMNS).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("source").parquet(store)


def read_store(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(store).select("source", *EXPORT_COLUMNS)


def stored_exports(spark: SparkSession, store: str) -> dict[tuple[str, str], int]:
    """Rows of each (source, export_file) in the store: one entry for each export."""
    counts = read_store(spark, store).groupBy("source", "export_file").agg(F.count("*").alias("rows"))
    return {(r["source"], r["export_file"]): r["rows"] for r in counts.collect()}


def compact_store(spark: SparkSession, store: str) -> DataFrame:
    """Remove all rows of superseded exports from ``store``; the export whose name sorts last is each source's current one.

    Returns (source, export_file, superseded, stored_rows, kept_rows) for every export that was in the
    store. Compacting again finds nothing to remove and writes no file.
    """
    before = stored_exports(spark, store)
    latest: dict[str, str] = {}
    for source, export in before:
        latest[source] = max(export, latest.get(source, export))
    # Names are compared as UTF-8 text in Spark and by code point here, which is the same order.
    stale = sorted({source for source, export in before if export != latest[source]})
    if stale:
        current = [(F.col("source") == s) & (F.col("export_file") == latest[s]) for s in stale]
        replace_sources(read_store(spark, store).where(reduce(or_, current)), store)
    after = stored_exports(spark, store)
    report = [(s, e, e != latest[s], rows, after.get((s, e), 0)) for (s, e), rows in sorted(before.items())]
    return spark.createDataFrame(report, "source string, export_file string, superseded boolean, stored_rows bigint, kept_rows bigint")
