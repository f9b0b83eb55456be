"""Gapless numbers within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Parts in which each group is numbered; none of them waits for another.
LANES = 256


def numbered(rows: DataFrame, group: Sequence[str], order: Sequence[str], name: str) -> DataFrame:
    """``rows`` with a column ``name`` that counts from 0 in each ``group``.

    A group is dealt over lanes by its ``order`` columns, numbered within each lane, and shifted by
    the rows of the lanes before. So one group may hold most rows. ``rows`` is read twice: pass a
    stored table. Groups and order columns may hold nulls.
    """
    lane = F.pmod(F.xxhash64(*order), F.lit(LANES)).cast("int")
    rows = rows.withColumn("_lane", lane)
    before = Window.partitionBy(*group).orderBy("_lane").rowsBetween(Window.unboundedPreceding, -1)
    lanes = rows.groupBy(*group, "_lane").count().withColumn("_before", F.coalesce(F.sum("count").over(before), F.lit(0)))
    keys = [*group, "_lane"]
    lanes = lanes.select(*[F.col(k).alias(f"_key_{i}") for i, k in enumerate(keys)], "_before")
    same = [F.col(k).eqNullSafe(F.col(f"_key_{i}")) for i, k in enumerate(keys)]
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        rows.withColumn("_place", place)
        .join(lanes, same)
        .withColumn(name, F.col("_before") + F.col("_place") - 1)
        .drop("_lane", "_place", "_before", *[f"_key_{i}" for i in range(len(keys))])
    )
