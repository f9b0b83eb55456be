"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailhead.plans.lineage import work_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the shared checkpoint folder, and read from there.

    Steps that use a table twice then share one computation, and the loss of an executor costs
    nothing that was already written.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Input table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")
