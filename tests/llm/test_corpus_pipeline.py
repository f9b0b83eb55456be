"""Deduplication stages of the corpus pipeline on rows with repeated, shared and null ids."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline

LONG = " ".join(f"w{n}" for n in range(200))
NEAR = LONG.replace("w100 ", "changed ")


@pytest.mark.parametrize(
    ("stage", "copy"), [(corpus_pipeline.without_copies, LONG.replace(" ", "  ", 3)), (corpus_pipeline.without_near_copies, NEAR)]
)
def test_one_row_of_each_group_stays(spark, stage, copy):
    rows = [
        (5, LONG), (3, copy), (None, copy), (3, copy),
        # Shares its id with a copy, but not its text.
        (5, "a text of its own that no other row has"),
        (7, "repeated row of some words"), (7, "repeated row of some words"),
        (None, "without any id in the group"), (None, "without any id in the group"),
        (None, "alone and without an id"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = stage(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter(map(tuple, kept.collect())) == Counter([(3, copy), *{row for row in rows if row[1] not in (LONG, copy)}])
