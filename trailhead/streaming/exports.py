"""Activity exports read as streams, and the current rows of a stored export history."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailhead.sources.exports import ACTIVITY_SOURCES, EXPORT_COLUMNS


def folder_exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def table_path(spark: SparkSession, folder: str, name: str) -> str:
    """Stream path of table ``name``: its folder of export files, or its single Parquet file."""
    base = f"{folder.rstrip('/')}/{name}.parquet"
    if folder_exists(spark, base):
        return base
    return f"{base[:-1]}[t]"  # a glob that matches the one file


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Table ``name`` of ``folder`` as a stream of its files, oldest first."""
    path = table_path(spark, folder, name)
    schema = spark.read.parquet(path).schema
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", False)
        .parquet(path)
    )


def stream_exports(spark: SparkSession, folder: str, sources=ACTIVITY_SOURCES, max_files_per_trigger: int = 1000) -> DataFrame:
    """The five activity exports as one stream with ``source`` naming the table."""
    parts = []
    for s in sources:
        df = stream_table(spark, folder, s.table, max_files_per_trigger)
        name = F.col("Events_Name") if s.has_event_name else F.lit(None).cast("string")
        parts.append(df.select(F.lit(s.table).alias("source"), "Student_ID", "Email", "Date", name.alias("Events_Name"), "export_file"))
    return reduce(DataFrame.unionByName, parts)


def record_exports(spark: SparkSession, folder: str, work: str, sources=ACTIVITY_SOURCES) -> DataFrame:
    """Names of all exports that have arrived, kept under ``work`` before any row is filtered."""
    names = stream_exports(spark, folder, sources).select("source", "export_file").dropDuplicates()
    query = (
        names.writeStream.format("parquet")
        .option("checkpointLocation", f"{work}/_names_checkpoint")
        .trigger(availableNow=True)
        .start(f"{work}/export_names")
    )
    query.awaitTermination()
    return spark.read.parquet(f"{work}/export_names")


def latest_per_source(rows: DataFrame, exports: DataFrame) -> DataFrame:
    """Rows of each source's latest export among ``exports`` (source, export_file).

    A latest export without usable rows leaves its source without rows.
    """
    latest = exports.groupBy("source").agg(F.max("export_file").alias("_latest"))
    return rows.join(
        F.broadcast(latest), (rows["source"] == latest["source"]) & (rows["export_file"] == latest["_latest"]), "left_semi"
    )


def merge_exports(spark: SparkSession, folder: str, history: str, checkpoint: str):
    """Append newly arrived export files of ``folder`` to the export history at ``history``.

    Files already added are remembered in ``checkpoint`` and never added
    twice. Returns the finished streaming query.
    """
    rows = stream_exports(spark, folder)
    query = (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("source")
        .trigger(availableNow=True)
        .start(history)
    )
    query.awaitTermination()
    return query


def current_activity(spark: SparkSession, history: str) -> DataFrame:
    """The history's rows of each source's latest export, repeats kept."""
    rows = spark.read.parquet(history)
    return latest_per_source(rows, rows).select("source", *EXPORT_COLUMNS)
