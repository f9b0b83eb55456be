"""From raw documents to training sequences: filter, deduplicate, mix and pack a corpus.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, folder)`` and returns a DataFrame
that is stored and read again as the next step's ``docs``; all but the last keep the columns of
``documents``. Ids may be repeated or null: deduplication decides on rows, by a key of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailhead.llm.exact_dedup import exact_duplicates
from trailhead.llm.mixing import mix_sources
from trailhead.llm.near_duplicates import near_duplicates
from trailhead.llm.packing import default_vocabulary, pack_documents
from trailhead.llm.shared_files import table, written
from trailhead.llm.toxicity import TOXIC_SCORE, toxicity_scores, trained_model


#: Key of each row while duplicates are removed.
ROW_KEY = "_row_key"


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` stored with a key for each row, so that it stays the same whenever they are read."""
    return written(docs.withColumn(ROW_KEY, F.monotonically_increasing_id()), "keyed-documents")


def one_of_each(keyed: DataFrame, groups: DataFrame) -> DataFrame:
    """``keyed`` without all but one row of each of ``groups`` (row key, group): that of smallest id, null last."""
    members = written(groups.join(keyed.select(ROW_KEY, "doc_id"), ROW_KEY), "document-groups")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", ROW_KEY)
    heads = members.groupBy("group").agg(F.min_by(ROW_KEY, order).alias(ROW_KEY))
    copies = members.select(ROW_KEY).join(heads.select(ROW_KEY), ROW_KEY, "left_anti")
    return keyed.join(copies, ROW_KEY, "left_anti").drop(ROW_KEY)


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below the toxic limit, by a model fitted to the labelled ones."""
    model = trained_model(docs, table(spark, folder, "labels"))
    return toxicity_scores(docs, model).where(F.col("score") < TOXIC_SCORE).select(*docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The row of smallest id for each distinct text."""
    keyed = with_row_keys(docs)
    copies = exact_duplicates(keyed, id_col=ROW_KEY).where("group_size > 1")
    return one_of_each(keyed, copies.select(ROW_KEY, F.col("keep_id").alias("group")))


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The row of smallest id for each group of near duplicates."""
    keyed = with_row_keys(docs)
    return one_of_each(keyed, near_duplicates(keyed, id_col=ROW_KEY).select(ROW_KEY, F.col("component_id").alias("group")))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document once, and those of rarer sources again as the mix asks."""
    return mix_sources(docs).select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_documents(docs, default_vocabulary())


STAGES = [
    ("toxicity", without_toxic),
    ("exact dedup", without_copies),
    ("near duplicates", without_near_copies),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, folder)
