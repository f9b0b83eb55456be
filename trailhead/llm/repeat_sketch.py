"""A count-min sketch that tells which keys may occur more than once in a table.

Each task counts the keys of its rows into cells, the tasks' counts are added cell by cell, and a
key may be repeated when its cell of every row holds at least two. Cells only ever count too much,
so no repeated key is missed. The sketch has a fixed size; on larger inputs more unique keys pass.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame

#: log2 of the cells in one row of the sketch; the merged sketch has one bit a cell.
CELL_BITS = 27
#: Odd multipliers, one for each row of the sketch.
ROW_FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
SEGMENT = 1 << 16


def _cells(keys: np.ndarray, row: int) -> np.ndarray:
    return (keys * np.uint64(ROW_FACTORS[row])) >> np.uint64(64 - CELL_BITS)


class RepeatedKeys:
    """The merged sketch, as one bit for each cell that counts two or more."""

    def __init__(self, bits: Broadcast):
        self.bits = bits

    def release(self) -> None:
        """Removes the sketch from all executors and from disk, once the tables made with it are stored."""
        self.bits.destroy()

    def may_repeat(self, keys: np.ndarray) -> np.ndarray:
        """True for each key that occurs at least twice, and for few others."""
        found = np.ones(len(keys), bool)
        for row in range(len(ROW_FACTORS)):
            cells = _cells(keys, row) + np.uint64(row << CELL_BITS)
            found &= (self.bits.value[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8)) & 1 == 1
        return found


def repeated_keys(df: DataFrame, keys_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]]) -> RepeatedKeys:
    """Counts the 64-bit keys that ``keys_of`` finds in the batches of ``df``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [keys for keys in keys_of(batch) if len(keys)]
            if not found:
                continue
            keys = np.concatenate(found)
            for row in range(len(ROW_FACTORS)):
                cells = np.sort(_cells(keys, row).astype(np.uint32))
                segments, starts = np.unique(cells // SEGMENT, return_index=True)
                low = (cells % SEGMENT).astype(np.uint16)
                yield pa.record_batch(
                    {
                        "segment": pa.array((segments + (row << CELL_BITS) // SEGMENT).astype(np.int32)),
                        "cells": pa.array([part.tobytes() for part in np.split(low, starts[1:])], pa.binary()),
                    }
                )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Adds up one segment after the other; rows come sorted by segment."""
        current, counts = None, np.zeros(SEGMENT, np.int64)

        def done() -> pa.RecordBatch:
            bits = zlib.compress(np.packbits(counts >= 2, bitorder="little").tobytes(), 1)
            return pa.record_batch({"segment": pa.array([current], pa.int32()), "bits": pa.array([bits], pa.binary())})

        for batch in batches:
            for segment, cells in zip(batch["segment"].to_pylist(), batch["cells"].to_pylist(), strict=True):
                if segment != current:
                    if current is not None:
                        yield done()
                    current, counts = segment, np.zeros(SEGMENT, np.int64)
                counts += np.bincount(np.frombuffer(cells, np.uint16), minlength=SEGMENT)
        if current is not None:
            yield done()

    merged = (
        df.mapInArrow(count, "segment int, cells binary")
        .repartition("segment")
        .sortWithinPartitions("segment")
        .mapInArrow(merge, "segment int, bits binary")
    )
    bits = np.zeros(len(ROW_FACTORS) << (CELL_BITS - 3), np.uint8)
    # At most as many bytes as the sketch has, in one job.
    for segment, packed in merged.collect():
        at = segment * SEGMENT // 8
        bits[at : at + SEGMENT // 8] = np.frombuffer(zlib.decompress(packed), np.uint8)
    return RepeatedKeys(df.sparkSession.sparkContext.broadcast(bits))
