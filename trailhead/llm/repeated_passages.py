"""Removing passages that occurred before, behind a count-min prefilter.

A passage is a window of consecutive words. Each window is represented by the least hash among its
shorter word runs: equal windows have equal representatives, and neighbouring windows mostly share
one, so a sketch of the representatives overestimates every window's count at a fraction of the
work. Only windows that it calls repeated are then grouped exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trailhead.llm.repeat_sketch import repeated_keys
from trailhead.llm.shared_files import table
from trailhead.llm.word_hashes import Words, gram_hashes, hashed_words

WINDOW_WORDS = 20
#: Words of the runs whose least hash represents a window.
RUN_WORDS = 8


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over each ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def representatives(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each window its first word and least run hash; and that hash once for each place it stands for."""
    run = min(RUN_WORDS, window)
    width = window - run + 1
    hashes = np.full(len(words.hashes), np.iinfo(np.uint64).max, np.uint64)
    found, at = gram_hashes(words, run)
    hashes[at] = found
    starts = np.flatnonzero(np.arange(len(hashes)) + window <= words.last())
    if not len(starts):
        return starts, hashes[:0], hashes[:0]
    least = np.zeros(len(hashes) + width - 1, np.uint64)
    least[starts + width - 1] = _sliding(hashes, width, np.minimum)[starts]
    # A run stands for a window when it is the least of one that holds it.
    chosen = (_sliding(least, width, np.maximum) == hashes) & (hashes < np.iinfo(np.uint64).max)
    return starts, least[starts + width - 1], hashes[chosen]


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_col, n_words, n_removed, kept_text``.

    A word goes when a window of ``window`` words that covers it also starts earlier: in a text of
    smaller id, or before in the same text. Windows are judged on the input. ``kept_text`` joins the
    words that stay by one space. Null and empty texts have no words; texts shorter than a window
    stay whole, and so do rows without an id, which have no order. Rows that repeat an id share
    their removals. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    named = rows.where("id is not null")

    def keys_of(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for words in hashed_words(batch["text"]):
            yield representatives(words, window)[2]

    sketch = repeated_keys(named.select("text"), keys_of)

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].to_numpy(zero_copy_only=False)
            found = [np.zeros((3, 0), np.int64)]
            for words in hashed_words(batch["text"]):
                starts, least, _ = representatives(words, window)
                starts = starts[sketch.may_repeat(least)]
                hashes, at = gram_hashes(words, window)
                text = np.searchsorted(words.first, starts, "right") - 1
                hashes = hashes[np.searchsorted(at, starts)].view(np.int64)
                found.append(np.stack([hashes, ids[words.first_text + text], starts - words.first[text]]))
            hashes, owners, at = np.concatenate(found, axis=1)
            order = np.lexsort((at, owners, hashes))
            hashes, owners, at = hashes[order], owners[order], at[order]
            again = np.zeros(len(hashes), bool)
            same = hashes[1:] == hashes[:-1]
            again[1:] = same & ((owners[1:] != owners[:-1]) | (at[1:] != at[:-1]))
            yield pa.record_batch(
                {"window": pa.array(hashes), "id": pa.array(owners), "at": pa.array(at.astype(np.int32)), "again": pa.array(again)}
            )

    windows = named.mapInArrow(suspects, "window long, id long, at int, again boolean")
    # What a batch saw before is settled there, so a window that all texts share comes once from each batch.
    earlier = F.min(F.struct("id", "at")).over(Window.partitionBy("window"))
    later = windows.where("not again").withColumn("first", earlier).where(F.struct("id", "at") > F.col("first"))
    removed = windows.where("again").select("id", "at").union(later.select("id", "at")).groupBy("id").agg(F.collect_list("at").alias("removed"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, counts, gone, kept = pc.fill_null(batch["removed"], []), [], [], []
            for words in hashed_words(batch["text"]):
                data = words.data.tobytes()
                for i, (begin, end) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
                    change = np.zeros(end - begin + 1, np.int32)
                    at = np.unique(removed[words.first_text + i].values.to_numpy(zero_copy_only=False))
                    at = at[at + window <= end - begin]
                    change[at] += 1
                    change[at + window] -= 1
                    stay = np.flatnonzero(np.cumsum(change[:-1]) == 0) + begin
                    counts.append(end - begin)
                    gone.append(end - begin - len(stay))
                    kept.append(b" ".join(data[a:b] for a, b in zip(words.starts[stay], words.ends[stay], strict=True)))
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "n_words": pa.array(counts, pa.int64()),
                    "n_removed": pa.array(gone, pa.int64()),
                    "kept_text": pa.array(kept, pa.binary()).cast(pa.string()),
                }
            )

    return (
        rows.join(removed, "id", "left")
        .select("id", "text", "removed")
        .mapInArrow(cut, "id long, n_words long, n_removed long, kept_text string")
        .withColumnRenamed("id", id_col)
    )


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document once passages of 20 words seen earlier are cut."""
    kept = remove_repeats(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
