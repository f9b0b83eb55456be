"""Cutting lineage of iterative jobs with reliable checkpoints.

Iterative jobs (graph labels, matrix powers) checkpoint each round into the
cluster's shared checkpoint folder, named by the session's
``spark.checkpoint.dir``. Checkpoints survive the loss of an executor,
unlike cached or locally checkpointed data.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class CheckpointDirMissing(RuntimeError):
    """The session names no shared checkpoint folder."""


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set on the context or by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        raise CheckpointDirMissing("set spark.checkpoint.dir to a folder every executor can reach")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` materialized in the shared checkpoint folder, with its lineage cut."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def shared_folder(spark: SparkSession) -> str:
    """The library's folder under the shared checkpoint folder."""
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return f"{base.rstrip('/')}/trailhead"


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for the outputs of job ``name`` under the shared checkpoint folder."""
    return f"{shared_folder(spark)}/{name}/{uuid.uuid4().hex}"
